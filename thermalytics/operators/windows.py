"""Event-time window operators shared by batch jobs and streams.

The same functions run on a static DataFrame (a batch rebuild from history) and
on a streaming one (after ``withWatermark``), so batch and live results agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.operators.reports import BY_DEVICE

WINDOW_METRIC_COLUMNS = [
    "window_start", "window_end", "avg_gpu_temp", "max_gpu_temp", "min_gpu_temp",
    "avg_hot_spot", "max_hot_spot", "avg_cpu_temp", "max_cpu_temp", "avg_gpu_load",
    "max_gpu_load", "avg_power_draw", "max_power_draw", "min_power_draw", "avg_memory_used",
    "max_memory_used", "avg_system_memory", "max_system_memory", "avg_gpu_clock",
    "avg_memory_clock", "record_count",
]


def windowed_metrics(samples: DataFrame, every: str = "30 seconds",
                     by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Nineteen aggregates per group and epoch-aligned tumbling window."""
    t, p = F.col("gpu_temperature"), F.col("board_power_draw")
    rows = samples.filter(F.col("ts").isNotNull())
    agg = rows.groupBy(*by, F.window("ts", every).alias("_w")).agg(
        F.avg(t).alias("avg_gpu_temp"),
        F.max(t).alias("max_gpu_temp"),
        F.min(t).alias("min_gpu_temp"),
        F.avg("hot_spot").alias("avg_hot_spot"),
        F.max("hot_spot").alias("max_hot_spot"),
        F.avg("cpu_temperature").alias("avg_cpu_temp"),
        F.max("cpu_temperature").alias("max_cpu_temp"),
        F.avg("gpu_load").alias("avg_gpu_load"),
        F.max("gpu_load").alias("max_gpu_load"),
        F.avg(p).alias("avg_power_draw"),
        F.max(p).alias("max_power_draw"),
        F.min(p).alias("min_power_draw"),
        F.avg("memory_used").alias("avg_memory_used"),
        F.max("memory_used").alias("max_memory_used"),
        F.avg("system_memory_used").alias("avg_system_memory"),
        F.max("system_memory_used").alias("max_system_memory"),
        F.avg("gpu_clock").alias("avg_gpu_clock"),
        F.avg("memory_clock").alias("avg_memory_clock"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return agg.select(*by, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *WINDOW_METRIC_COLUMNS[2:])


def window_last_values(samples: DataFrame, value: str = "gpu_temperature",
                       every: str = "30 seconds", by: Sequence[str] = BY_DEVICE,
                       order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Per group and window: the reading of the latest row that has one.

    Windows with no reading are absent, i.e. empty.
    """
    rows = samples.filter(F.col("ts").isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(*by, F.window("ts", every).alias("window")).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("last"))


def sustained_runs(last_values: DataFrame, above: float = 85.0, every_s: int = 30,
                   hold: int = 3, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Alerts for runs of ``hold`` consecutive windows whose last value is above
    ``above``, one per run.

    A sliding window of ``hold + 1`` evaluations (slide: one evaluation) sees a
    run start when its first evaluation is not hot (or empty) and the next
    ``hold`` are all hot.  Being an aggregation, it needs no per-device ordering,
    runs on streams in append mode after :func:`window_last_values`, and fires
    exactly once per run: ``run_start`` is the start of the run's first window,
    ``fired_at`` the end of its ``hold``-th.
    """
    span = f"{(hold + 1) * every_s} seconds"
    slide = f"{every_s} seconds"
    lw = last_values.select(
        *by,
        F.col("window.start").alias("_ws"),
        (F.col("last") > F.lit(float(above))).alias("_hot"),
        F.window(F.window_time("window"), span, slide).alias("_g"),
    )
    # Position of the evaluation inside the sliding group: 0 is the one before the run.
    lw = lw.withColumn("_pos", (F.unix_seconds("_ws") - F.unix_seconds("_g.start")) / every_s)
    g = lw.groupBy(*by, "_g").agg(
        F.count_if(F.col("_hot") & (F.col("_pos") > 0)).alias("_n_run"),
        F.count_if(F.col("_hot") & (F.col("_pos") == 0)).alias("_n_before"),
    )
    fired = g.filter((F.col("_n_run") == hold) & (F.col("_n_before") == 0))
    return fired.select(
        *by,
        (F.col("_g.start") + F.expr(f"INTERVAL {every_s} SECONDS")).alias("run_start"),
        F.col("_g.end").alias("fired_at"),
    )


def sustained_alerts(samples: DataFrame, above: float = 85.0, every_s: int = 30,
                     hold: int = 3, by: Sequence[str] = BY_DEVICE,
                     value: str = "gpu_temperature",
                     order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Fire when the last ``value`` of ``hold`` consecutive ``every_s``-second
    evaluations stays above ``above``; an empty window breaks a run."""
    last = window_last_values(samples, value, f"{every_s} seconds", by, order)
    return sustained_runs(last, above, every_s, hold, by)
