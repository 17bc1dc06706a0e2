"""The point store: long-form ``(measurement, device_id, field, ts, value)`` rows.

Raw writes may repeat a point; a later write (higher ``write_seq``) to the same
measurement, device, field and second replaces the earlier one.
:func:`current_points` resolves the writes to the store's current content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.session import table_path

POINT_KEY = ["measurement", "device_id", "field", "ts"]


def read_point_writes(spark: SparkSession, root: str, table: str = "metric_points") -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def current_points(writes: DataFrame, order: str = "write_seq",
                   with_loader: bool = False) -> DataFrame:
    """One row per point key: the value (and, on request, the loader) of the
    write with the highest ``order`` value, and that value as ``write_seq``.

    A partial-then-final aggregation keyed by the full point key; no key holds
    more than the rewrites of one second, so no task sees a hot group.  Value
    and order are fixed-width, so Spark aggregates them in a hash map.
    """
    o = F.col(order)
    aggs = [F.max_by("value", o).alias("value")]
    if with_loader:
        aggs.append(F.max_by("loader", o).alias("loader"))
    aggs.append(F.max(o).alias("write_seq"))
    return writes.groupBy(*POINT_KEY).agg(*aggs)


def read_points(spark: SparkSession, root: str, table: str = "metric_points") -> DataFrame:
    """Current content of the point store kept as raw writes under ``root``."""
    return current_points(read_point_writes(spark, root, table))


def select_series(points: DataFrame, measurement: str | None = None,
                  fields: list[str] | None = None, tags: dict[str, str] | None = None) -> DataFrame:
    """Equality, or an OR of equalities, on measurement and field, and equality on tag columns such as the scenario."""
    out = points
    if measurement is not None:
        out = out.filter(F.col("measurement") == measurement)
    if fields is not None:
        out = out.filter(F.col("field").isin(list(fields)))
    for tag, value in (tags or {}).items():
        out = out.filter(F.col(tag) == value)
    return out


def time_range(df: DataFrame, start=None, stop=None, col: str = "ts") -> DataFrame:
    """Half-open range ``start <= ts < stop``, of columns or literals; either bound may be omitted.

    A store partitioned by ``date`` is read only for the days of the range.
    """
    bounds = [None if t is None else (t if isinstance(t, Column) else F.lit(t)).cast("timestamp") for t in (start, stop)]
    days = [col, "date"] if "date" in df.columns else [col]
    out = df
    if bounds[0] is not None:
        for c in days:
            out = out.filter(F.col(c) >= (bounds[0] if c == col else F.to_date(bounds[0])))
    if bounds[1] is not None:
        for c in days:
            out = out.filter(F.col(c) < bounds[1] if c == col else F.col(c) <= F.to_date(bounds[1]))
    return out
