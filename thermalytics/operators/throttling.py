"""Throttling episodes: stretches where a busy GPU's clock drops while its
temperature or power is at its limit.

A sample throttles when the GPU is busy (load at or above ``busy_load``),
temperature is above ``temp_limit`` or board power above ``power_limit``, and
the GPU clock is at most ``clock_ratio`` of the device's reference clock (the
approximate 95th percentile of its clock while busy).  Throttling samples no
more than ``gap`` apart form one episode.  Episodes are found per device and day,
so a device that always throttles is spread over its days; only those that
touch midnight, two a day at most, are then joined across it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalytics.operators.reports import BY_DEVICE


def reference_clocks(samples: DataFrame, busy_load: float = 70.0,
                     by: Sequence[str] = BY_DEVICE) -> DataFrame:
    busy = samples.filter((F.col("gpu_load") >= busy_load) & F.col("gpu_clock").isNotNull())
    return busy.groupBy(*by).agg(
        F.percentile_approx("gpu_clock", 0.95, 10000).cast("double").alias("reference_clock"))


def _joined_at_midnight(parts: DataFrame, gap: str, by: Sequence[str]) -> DataFrame:
    """Episodes of single days, those less than ``gap`` apart across midnight made one."""
    wait = F.expr(f"INTERVAL {gap}")
    midnight = F.col("_day").cast("timestamp")
    touches = (F.col("started_at") < midnight + wait) | (F.col("ended_at") + wait > midnight + F.expr("INTERVAL 1 DAY"))
    order = Window.partitionBy(*by).orderBy("started_at")
    apart = F.coalesce(F.lag("ended_at").over(order) + wait <= F.col("started_at"), F.lit(True))
    edges = parts.where(touches).withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(order))
    how = {"started_at": F.min, "ended_at": F.max, "samples": F.sum, "min_gpu_clock": F.min, "reference_clock": F.min,
           "max_gpu_temp": F.max, "max_power_draw": F.max, "hot_samples": F.sum, "power_limited_samples": F.sum}
    joined = edges.groupBy(*by, "_run").agg(*[merge(c).alias(c) for c, merge in how.items()]).drop("_run")
    return parts.where(~touches).drop("_day").unionByName(joined)


def throttling_episodes(samples: DataFrame, temp_limit: float = 85.0, power_limit: float = 300.0,
                        busy_load: float = 70.0, clock_ratio: float = 0.9, gap: str = "30 seconds",
                        by: Sequence[str] = BY_DEVICE) -> DataFrame:
    rows = samples.filter(F.col("ts").isNotNull())
    ref = reference_clocks(rows, busy_load, by)
    at_limit = (F.coalesce(F.col("gpu_temperature") > temp_limit, F.lit(False))
                | F.coalesce(F.col("board_power_draw") > power_limit, F.lit(False)))
    slow = F.col("gpu_clock") <= F.col("reference_clock") * clock_ratio
    hits = (rows.join(ref, list(by))
            .filter((F.col("gpu_load") >= busy_load) & at_limit & F.coalesce(slow, F.lit(False))))
    hot, limited = F.col("gpu_temperature") > temp_limit, F.col("board_power_draw") > power_limit
    parts = hits.groupBy(*by, F.to_date("ts").alias("_day"), F.session_window("ts", gap).alias("_s")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("samples"),
        F.min("gpu_clock").alias("min_gpu_clock"),
        F.min("reference_clock").alias("reference_clock"),
        F.max("gpu_temperature").alias("max_gpu_temp"),
        F.max("board_power_draw").alias("max_power_draw"),
        F.count_if(hot).alias("hot_samples"),
        F.count_if(limited).alias("power_limited_samples"),
    ).drop("_s")
    ep = _joined_at_midnight(parts, gap, by)
    return ep.select(
        *by, "started_at", "ended_at",
        ((F.unix_seconds("ended_at") - F.unix_seconds("started_at")).cast("long")).alias("duration_s"),
        "samples", "reference_clock", "min_gpu_clock", "max_gpu_temp", "max_power_draw",
        "hot_samples", "power_limited_samples")
