"""Stored daily summaries, kept up with later writes to their days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.operators.summaries import SUMMARY_KEY, daily_summaries
from thermalytics.session import exists
from thermalytics.sinks.point_store import read_store, upsert_table
from thermalytics.sources.points import current_points


def read_summaries(spark: SparkSession, path: str) -> DataFrame | None:
    """The current summary of each series and day; None before the first."""
    return read_store(spark, path, SUMMARY_KEY, "write_seq")


def renew_summaries(spark: SparkSession, writes: DataFrame, path: str) -> list:
    """Summarise the days of ``writes`` that were written to since their summaries; return these days.

    Only these days' points are read in full.  A point's last write counts, however
    late it came, since it makes its whole day new.
    """
    dated = writes.withColumn("date", F.to_date("ts"))
    last = dated.groupBy("date").agg(F.max("write_seq").alias("written"))
    if exists(spark, path):
        known = read_summaries(spark, path).groupBy("date").agg(F.max("write_seq").alias("known"))
        last = last.join(known, "date", "left").where("known is null or written > known")
    days = sorted(r.date for r in last.where("date is not null").select("date").collect())  # one for each day at most
    if days:
        summaries = daily_summaries(current_points(dated.where(F.col("date").isin(days)).drop("date")))
        upsert_table(spark, summaries, path, SUMMARY_KEY, "write_seq", time_col=None, partitions=["date"])
    return days
