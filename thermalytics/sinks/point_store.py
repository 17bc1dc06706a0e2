"""A point store on plain Parquet, partitioned by measurement and date.

Every load only adds its own rows.  A write to the same point key replaces the
earlier one when its ordering value is higher, and readers apply that rule, so
loading a batch twice, or replaying one, changes nothing.  Nothing stored is ever
rewritten: a small batch costs a small write, a load that stops half-way leaves
the store as it was, and several writers may load at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.operators.points import resolve_latest
from thermalytics.session import exists
from thermalytics.sources.points import POINT_KEY

PARTITIONS = ("measurement", "date")


def read_store(spark: SparkSession, store: str, key: Sequence[str] = POINT_KEY,
               order: str = "write_seq", combine: bool = True) -> DataFrame | None:
    """Current content: for each ``key`` the row with the greatest ``order``; None before the first load.

    The partition columns depend on the key, so filters on those that belong to
    it, and on ``date`` when a query adds one, skip whole folders.  Without ``combine``
    tasks pass on what they read as it comes: where few keys repeat, sorting it first would
    only take memory, and more of it the larger the files are.
    """
    if not exists(spark, store):
        return None
    try:
        writes = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # every load so far was empty
            return None
        raise
    keys = [*key, *(c for c in PARTITIONS if c in writes.columns and c not in key)]
    if not combine:
        writes = writes.repartition(*keys)
    return resolve_latest(writes, keys, order, [c for c in writes.columns if c not in keys])


def upsert_points(spark: SparkSession, batch: DataFrame, store: str,
                  key: Sequence[str] = POINT_KEY, order: str = "write_seq", resolved: bool = False,
                  measurement: str | None = None) -> None:
    """Load ``batch`` into the point store at ``store``; the greatest ``order`` wins.

    Name the ``measurement`` if the whole batch belongs to it.  Then all points of a device's
    day go to one task, which sorts them once, both to find the last writes and to write them.
    """
    if measurement is None:
        upsert_table(spark, batch, store, key, order, time_col="ts", partitions=PARTITIONS, resolved=resolved)
        return
    upsert_table(spark, latest_by_day(batch, measurement, key, order), store, key, order, time_col=None,
                 partitions=PARTITIONS, resolved=True, placed=True)


def latest_by_day(batch: DataFrame, measurement: str, key: Sequence[str], order: str) -> DataFrame:
    """The last write of each ``key``, with its ``date``; each task has whole days of a device, one day after the other."""
    # A constant among the keys, or another first key than the day, would have the points sorted again.
    keys = ["date", *(c for c in key if c != "measurement")]
    days = batch.drop("measurement").withColumn("date", F.to_date("ts")).repartition("date", "device_id")
    latest = resolve_latest(days, keys, order, [c for c in days.columns if c not in keys])
    return latest.withColumn("measurement", F.lit(measurement))


def upsert_table(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str],
                 order: str, time_col: str | None = "ts",
                 partitions: Sequence[str] = PARTITIONS, resolved: bool = False, placed: bool = False) -> None:
    """Add ``batch`` to the Parquet table at ``path``, one row per ``key``.

    With ``time_col`` a ``date`` column is derived from it; ``partitions`` must be
    functions of the key so that a key always lands in the same partition.  Rows
    are rebalanced by the partition columns, so that small partitions get one
    file and large ones several.  An empty batch adds nothing.  A ``resolved`` batch
    has one row per key already, as a grouping by the key makes it, and isn't sorted for it again.
    The rows of a ``placed`` batch are written by the tasks that have them.
    """
    if time_col is not None:
        batch = batch.withColumn("date", F.to_date(time_col))
    rows = batch if resolved else resolve_latest(batch, key, order, [c for c in batch.columns if c not in key])
    rows = rows.select(*batch.columns)
    (rows if placed else rows.hint("rebalance", *partitions)).write.mode("append").partitionBy(*partitions).parquet(path)
