"""The nightly reports over sample history.

Every report is one grouped aggregation keyed by ``by`` (default: per device)
plus a time key, so Spark combines partial aggregates on the map side and a
device that holds a large share of the rows never lands whole in one task.
``by=()`` gives the single-device answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalytics.operators.alerts import default_rules

BY_DEVICE = ("device_id",)

# The six metrics the correlation report pairs up.
CORRELATION_METRICS = (
    "gpu_temperature",
    "cpu_temperature",
    "gpu_load",
    "board_power_draw",
    "memory_used",
    "gpu_clock",
)


def _c(name: str) -> Column:
    return F.col(name)


def summary_report(samples: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Overall temperature, load, power, clock and memory figures per group."""
    t, c, ld, p = _c("gpu_temperature"), _c("cpu_temperature"), _c("gpu_load"), _c("board_power_draw")
    return samples.groupBy(*by).agg(
        F.avg(t).alias("avg_gpu_temp"),
        F.max(t).alias("max_gpu_temp"),
        F.min(t).alias("min_gpu_temp"),
        F.avg(c).alias("avg_cpu_temp"),
        F.max(c).alias("max_cpu_temp"),
        F.min(c).alias("min_cpu_temp"),
        F.avg(ld).alias("avg_gpu_load"),
        F.max(ld).alias("max_gpu_load"),
        F.avg(p).alias("avg_power_draw"),
        F.max(p).alias("max_power_draw"),
        F.sum(p).alias("total_power_consumption"),
        F.avg("gpu_clock").alias("avg_gpu_clock"),
        F.avg("memory_clock").alias("avg_memory_clock"),
        F.avg("memory_used").alias("avg_gpu_memory"),
        F.max("memory_used").alias("max_gpu_memory"),
        F.count(F.lit(1)).alias("total_records"),
    )


def p95_load(exact: bool) -> Column:
    """95th percentile of the day's loads.

    Exact: the smallest load with at least 95% of loads at or below it
    (discrete percentile).  Approximate: Spark's streaming quantile sketch,
    within 1/10000 of the rank.
    """
    if exact:
        return F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY gpu_load)")
    return F.percentile_approx("gpu_load", 0.95, 10000).cast("double")


def daily_statistics(samples: DataFrame, by: Sequence[str] = BY_DEVICE,
                     exact: bool = True) -> DataFrame:
    """Per group and UTC date: temperature, load, power and memory statistics,
    the four alert counts and the sample count.  Rows without a time are left out."""
    t, c, ld, p = _c("gpu_temperature"), _c("cpu_temperature"), _c("gpu_load"), _c("board_power_draw")
    rows = samples.filter(_c("ts").isNotNull())
    return rows.groupBy(*by, F.to_date("ts").alias("date")).agg(
        F.avg(t).alias("avg_gpu_temp"),
        F.max(t).alias("max_gpu_temp"),
        F.min(t).alias("min_gpu_temp"),
        F.stddev_samp(t).alias("stddev_gpu_temp"),
        F.avg(c).alias("avg_cpu_temp"),
        F.max(c).alias("max_cpu_temp"),
        F.min(c).alias("min_cpu_temp"),
        F.avg(ld).alias("avg_gpu_load"),
        F.max(ld).alias("max_gpu_load"),
        p95_load(exact).alias("p95_gpu_load"),
        F.avg(p).alias("avg_power_draw"),
        F.max(p).alias("max_power_draw"),
        F.min(p).alias("min_power_draw"),
        F.sum(p).alias("total_power_consumption"),
        F.avg("memory_used").alias("avg_gpu_memory"),
        F.max("memory_used").alias("max_gpu_memory"),
        F.avg("system_memory_used").alias("avg_system_memory"),
        F.max("system_memory_used").alias("max_system_memory"),
        *[F.count_if(rule).alias(f"{name}_count") for name, rule in default_rules().items()],
        F.count(F.lit(1)).alias("record_count"),
    )


def hourly_patterns(samples: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Per group and hour of day (0-23, UTC), pooled over all dates."""
    rows = samples.filter(_c("ts").isNotNull())
    return rows.groupBy(*by, F.hour("ts").alias("hour")).agg(
        F.avg("gpu_temperature").alias("avg_gpu_temp"),
        F.avg("cpu_temperature").alias("avg_cpu_temp"),
        F.avg("gpu_load").alias("avg_gpu_load"),
        F.avg("board_power_draw").alias("avg_power_draw"),
        F.count(F.lit(1)).alias("record_count"),
    )


def metric_correlations(samples: DataFrame, metrics: Sequence[str] = CORRELATION_METRICS,
                        by: Sequence[str] = BY_DEVICE, nulls: str = "zero") -> DataFrame:
    """Pearson r for every ordered pair of metrics, rounded half-up to 4 places.

    ``nulls="zero"`` counts a missing reading as 0 (the original job's
    behaviour); ``"pairwise"`` uses the rows where both readings exist.  A
    metric with zero variance gives null, never a division error.  All pairs
    come from one aggregation, i.e. a single scan; each unordered pair is
    computed once and emitted in both orders.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError("nulls must be 'zero' or 'pairwise'")

    def val(m: str) -> Column:
        return F.coalesce(_c(m), F.lit(0.0)) if nulls == "zero" else _c(m)

    pairs = list(combinations(metrics, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = val(a), val(b)
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        aggs.append(F.round(r, 4).alias(f"_r{i}"))
    wide = samples.groupBy(*by).agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        for m1, m2 in ((a, b), (b, a)):
            rows.append(F.struct(F.lit(m1).alias("metric1"), F.lit(m2).alias("metric2"),
                                 _c(f"_r{i}").alias("correlation")))
    return wide.select(*by, F.inline(F.array(*rows)))


def top_correlations(correlations: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` strongest ordered pairs of a single-group correlation report.

    Ties (mirrored pairs always tie) break by metric names, so the ranking is
    total.  The input has one row per ordered pair (30 for six metrics).
    """
    order = [F.abs("correlation").desc_nulls_last(), F.col("metric1"), F.col("metric2")]
    top = correlations.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "metric1", "metric2", "correlation",
    )
