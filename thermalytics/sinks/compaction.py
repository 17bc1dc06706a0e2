"""Upkeep of a point store: replaced writes of closed days go.

The compacted store is written beside the old one, which stays as it is.  A run
that stops half-way has changed nothing that anyone reads; readers move to the
new path once the run has ended, and the old store can then be retired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.operators.points import resolve_latest
from thermalytics.sinks.point_store import PARTITIONS
from thermalytics.sources.points import POINT_KEY


def compact_points(writes: DataFrame, target: str, order: str = "write_seq") -> DataFrame:
    """Write the store's ``writes`` to ``target`` without the replaced ones, and report each day.

    The latest day still receives writes and keeps them all, as do writes
    without a time.  Returned are date, closed, writes_before and writes_after.
    """
    dated = writes.withColumn("date", F.to_date("ts"))
    open_day = dated.agg(F.max("date")).first()[0]
    closed = F.coalesce(F.col("date") < F.lit(open_day).cast("date"), F.lit(False))
    key = [*POINT_KEY, "date"]
    latest = resolve_latest(dated.where(closed), key, order, [c for c in dated.columns if c not in key])
    (latest.select(*dated.columns).unionByName(dated.where(~closed)).hint("rebalance", *PARTITIONS)
     .write.partitionBy(*PARTITIONS).parquet(target))

    stored = writes.sparkSession.read.parquet(target) if open_day else dated
    counted = dated.select("date", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        stored.select("date", F.lit(0).alias("before"), F.lit(1).alias("after")))
    return counted.where("date is not null").groupBy("date").agg(
        F.first(closed).alias("closed"), F.sum("before").alias("writes_before"), F.sum("after").alias("writes_after"))
