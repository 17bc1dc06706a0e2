"""Conversions between wide samples and long-form points, naming schemes,
and the line-protocol encoding of points.

Points are ``(measurement, device_id, field, ts, value)``; ``value`` is never
null, so conversions drop missing readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalytics.catalog import READINGS, SENSORS, generic_name, generic_name_col
from thermalytics.functions.numbers import plain_decimal
from thermalytics.functions.times import parse_log_date
from thermalytics.operators.logparse import device_of
from thermalytics.sources.points import POINT_KEY

MEASUREMENT = "gpu_metrics"


def wide_to_points(samples: DataFrame, fields: dict[str, str], keys: Sequence[str],
                   measurement: str = MEASUREMENT, second_precision: bool = True) -> DataFrame:
    """Unpivot chosen reading columns (column -> field name) into points,
    skipping null readings."""
    cols = list(fields)
    long = samples.select(*keys, *[F.col(c).cast("double").alias(fields[c]) for c in cols])
    long = long.unpivot(list(keys), [fields[c] for c in cols], "field", "value")
    long = long.filter(F.col("value").isNotNull())
    if second_precision and "ts" in keys:
        long = long.withColumn("ts", F.date_trunc("second", "ts"))
    return long.withColumn("measurement", F.lit(measurement))


def curated_points(samples: DataFrame, keys: Sequence[str] = ("device_id", "ts"),
                   measurement: str = MEASUREMENT) -> DataFrame:
    """Points under the live loader's curated names for the readings a wide
    sample carries (16 sensors in a full message; see :data:`SENSORS`)."""
    by_header = {h: c for h, c in SENSORS if c}
    fields = {col: by_header[h] for col, h in READINGS.items()
              if h in by_header and col in samples.columns}
    return wide_to_points(samples, fields, keys, measurement)


def record_points(records: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """Archived records (file_path, record_no, record) as points under the generic field name of each header.

    Only numbers count, and records without a valid ``Date`` give none.  ``source``
    orders the points for upserts: the greatest file, then its last record.
    """
    ts = parse_log_date(F.try_variant_get(F.col("record")["Date"], "$", "string"))
    # What holds for a whole record is worked out before its cells become rows.
    dated = records.select(device_of(F.col("file_path")).alias("device_id"), ts.alias("ts"),
                           F.struct("file_path", "record_no").alias("source"), "record").where("ts is not null")
    cells = dated.select("device_id", "ts", "source", F.explode("record").alias("name", "cell"))
    number = F.when(F.schema_of_variant("cell").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get("cell", "$", "double"))
    return cells.where(F.col("name") != "Date").select(
        F.lit(measurement).alias("measurement"), "device_id", generic_name_col(F.col("name")).alias("field"), "ts",
        number.alias("value"), "source").where("value is not null")


def canonical_fields(points: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Rename curated field names to the generic names of their sensors.

    ``catalog`` is the stored sensor catalog (``header_name``,
    ``curated_name``); it has one row per sensor, so it is broadcast.  Without
    it the built-in catalog is used.
    """
    if catalog is None:
        mapping = {c: generic_name(h) for h, c in SENSORS if c}
        f = F.col("field")
        for cur, gen in mapping.items():
            if cur != gen:
                f = F.when(F.col("field") == cur, F.lit(gen)).otherwise(f)
        return points.withColumn("field", f)
    names = (catalog.filter(F.col("curated_name").isNotNull())
             .select(F.col("curated_name").alias("_cur"),
                     generic_name_col(F.col("header_name")).alias("_gen"))
             .dropDuplicates(["_cur"]))
    joined = points.join(names, F.col("field") == F.col("_cur"), "left")
    return joined.withColumn("field", F.coalesce("_gen", "field")).drop("_cur", "_gen")


def resolve_latest(points: DataFrame, key: Sequence[str], order: Column | str,
                   keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row with the greatest ``order``.

    The order leads the struct that is compared, so that each row is sorted and
    shuffled with one copy of it, kept or not; it is never null.
    """
    o = F.col(order) if isinstance(order, str) else order
    agg = points.groupBy(*key).agg(F.max(F.struct(o.alias("_order"), *(c for c in keep if c != order))).alias("_r"))
    return agg.select(*key, *(F.col("_r")["_order" if c == order else c].alias(c) for c in keep))


def _escape_key(c: Column) -> Column:
    """Escape commas, spaces and equals signs in a tag value or field key."""
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def line_protocol(points: DataFrame, measurement: str = MEASUREMENT,
                  precision: str = "s") -> DataFrame:
    """One line per device and time: ``<measurement>,device_id=<d> <f=v,...> <t>``.

    Fields are sorted by name (byte order); a value is written as the shortest
    decimal that reads back as the same double, with at least one digit after
    the point; ``t`` is epoch seconds, or nanoseconds with ``precision="ns"``.
    The grouping holds one device-second, so it never grows with the data.
    """
    kv = F.concat(_escape_key(F.col("field")), F.lit("="), plain_decimal(F.col("value")))
    g = points.groupBy("device_id", "ts").agg(
        F.array_sort(F.collect_list(F.struct(F.col("field").alias("f"), kv.alias("kv")))).alias("_kv"))
    t = F.unix_seconds("ts") if precision == "s" else F.unix_micros("ts") * F.lit(1000)
    line = F.concat(
        F.lit(f"{measurement},device_id="), _escape_key(F.col("device_id")), F.lit(" "),
        F.array_join(F.transform("_kv", lambda x: x["kv"]), ","), F.lit(" "), t.cast("string"))
    return g.select(line.alias("line"))


__all__ = ["POINT_KEY", "MEASUREMENT", "wide_to_points", "curated_points", "record_points",
           "canonical_fields", "resolve_latest", "line_protocol"]
