"""Sample history: one wide row per sensor sample.

The stored history keeps the sample time as text and may hold NaN readings.
:func:`read_samples` returns the canonical ``samples`` shape: ``device_id,
session_id, seq, ts`` (a timestamp, null when unreadable) and the nine readings
with NaN turned into null.  Rows are never dropped here; time-based reports
drop rows without ``ts`` themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.catalog import READING_COLUMNS
from thermalytics.functions.numbers import nan_to_null
from thermalytics.functions.times import parse_iso
from thermalytics.session import table_path

KEY_COLUMNS = ["device_id", "session_id", "seq"]


def typed_samples(raw: DataFrame) -> DataFrame:
    """Stored history rows to typed samples (``ts`` parsed, NaN to null)."""
    present = set(raw.columns)
    cols = [F.col(c) for c in KEY_COLUMNS if c in present]
    ts = raw["ts"]
    ts_col = (parse_iso(ts) if dict(raw.dtypes)["ts"] == "string" else ts.cast("timestamp"))
    readings = [
        (nan_to_null(F.col(c)) if c in present else F.lit(None).cast("double")).alias(c)
        for c in READING_COLUMNS
    ]
    return raw.select(*cols, ts_col.alias("ts"), *readings)


def read_samples(spark: SparkSession, root: str, table: str = "gpu_samples") -> DataFrame:
    """The stored sample history under ``root`` as typed samples."""
    return typed_samples(spark.read.parquet(table_path(root, table)))


def read_live_history(spark: SparkSession, path: str) -> DataFrame:
    """The history that the live job appends, as typed samples.

    Messages have no number of their own; their offset and partition give one
    that grows with receipt order in each partition and never repeats.
    """
    raw = spark.read.parquet(path)
    return typed_samples(raw.withColumn("seq", F.col("offset") * 65536 + F.col("partition")))


def timed(samples: DataFrame) -> DataFrame:
    """Only samples whose time could be read."""
    return samples.filter(F.col("ts").isNotNull())
