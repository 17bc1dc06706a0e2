"""Health checks, energy and period comparisons over sample history.

Percentiles are exact and interpolate linearly at rank q(n-1).  Spark's
``percentile`` keeps a count per distinct reading and merges those maps
partially on the map side, so a busy device's group is combined before the
shuffle; readings are quantised sensor values with few distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalytics.operators.reports import BY_DEVICE

ENERGY_RATE = 0.12  # currency per kWh


def _pcts(col: str, qs: Sequence[float]) -> Column:
    return F.percentile(F.col(col), list(qs))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def energy_cost(samples: DataFrame, rate: float = ENERGY_RATE, by: Sequence[str] = BY_DEVICE,
                period: str = "day") -> DataFrame:
    """Mean board power per group and UTC day (or 30-day month), the energy it
    implies over the period, and its cost at ``rate`` per kWh."""
    rows = samples.filter(F.col("ts").isNotNull())
    if period == "day":
        key, hours, names = F.to_date("ts").alias("date"), 24, ("daily_kwh", "daily_cost")
    elif period == "month":
        key, hours, names = (F.trunc(F.to_date("ts"), "month").alias("month"), 24 * 30,
                             ("monthly_kwh", "monthly_cost"))
    else:
        raise ValueError("period must be 'day' or 'month'")
    agg = rows.groupBy(*by, key).agg(F.avg("board_power_draw").alias("avg_power_w"))
    kwh = F.col("avg_power_w") / 1000 * hours
    return agg.withColumn(names[0], kwh).withColumn(names[1], F.col(names[0]) * rate)


def health_flags(samples: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Temperature, power and load percentiles with warning flags."""
    agg = samples.groupBy(*by).agg(
        _pcts("gpu_temperature", [0.5, 0.95]).alias("_t"),
        F.max("gpu_temperature").alias("max_gpu_temp"),
        F.percentile("board_power_draw", 0.5).alias("p50_power"),
        F.max("board_power_draw").alias("max_power"),
        F.percentile("gpu_load", 0.5).alias("p50_load"),
        F.min("gpu_load").alias("min_load"),
    )
    out = agg.select(
        *by,
        F.col("_t")[0].alias("p50_gpu_temp"),
        F.col("_t")[1].alias("p95_gpu_temp"),
        "max_gpu_temp",
        (F.col("_t")[1] - F.col("_t")[0]).alias("temp_spread"),
        "p50_power", "max_power", "p50_load", "min_load",
    )
    return out.withColumns({
        "hot_p95": _flag(F.col("p95_gpu_temp") > 85),
        "throttling_risk": _flag(F.col("max_gpu_temp") > 90),
        "critical_temp": _flag(F.col("max_gpu_temp") > 95),
        "warm_median": _flag(F.col("p50_gpu_temp") > 55),
        "high_median_power": _flag(F.col("p50_power") > 150),
        "power_peak": _flag(F.col("max_power") > 400),
        "busy_median": _flag(F.col("p50_load") > 30),
        "always_full_load": _flag(F.col("min_load") == 100),
        "spread_normal": _flag(F.col("temp_spread").between(20, 40)),
    })


def tracking_table(samples: DataFrame, by: Sequence[str] = BY_DEVICE,
                   grain: str = "day") -> DataFrame:
    """Per group and period: median and 95th percentile GPU temperature, mean
    power and percent of load samples at or above 70."""
    rows = samples.filter(F.col("ts").isNotNull())
    key = F.to_date(F.date_trunc(grain, "ts")).alias("date")
    ld = F.col("gpu_load")
    agg = rows.groupBy(*by, key).agg(
        _pcts("gpu_temperature", [0.5, 0.95]).alias("_t"),
        F.avg("board_power_draw").alias("avg_power_draw"),
        F.try_divide(100.0 * F.count_if(ld >= 70), F.count(ld)).alias("pct_under_load"),
    )
    return agg.select(*by, "date", F.col("_t")[0].alias("p50_gpu_temp"),
                      F.col("_t")[1].alias("p95_gpu_temp"), "avg_power_draw", "pct_under_load")


def compare_months(samples: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Month-over-month change of median, 95th percentile and maximum GPU
    temperature; the ``lag`` runs over one row per group and month."""
    rows = samples.filter(F.col("ts").isNotNull())
    agg = rows.groupBy(*by, F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        _pcts("gpu_temperature", [0.5, 0.95]).alias("_t"),
        F.max("gpu_temperature").alias("max_gpu_temp"),
    ).select(*by, "month", F.col("_t")[0].alias("p50_gpu_temp"),
             F.col("_t")[1].alias("p95_gpu_temp"), "max_gpu_temp")
    w = Window.partitionBy(*by).orderBy("month")
    return agg.withColumns({
        f"change_{k}": F.col(c) - F.lag(c).over(w)
        for k, c in (("p50", "p50_gpu_temp"), ("p95", "p95_gpu_temp"), ("max", "max_gpu_temp"))
    })


SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
           6: "summer", 7: "summer", 8: "summer", 9: "autumn", 10: "autumn", 11: "autumn"}


def compare_periods(samples: DataFrame, period: str = "month", by: Sequence[str] = BY_DEVICE
                    ) -> DataFrame:
    """Median, 95th percentile and maximum GPU temperature per group and
    period, with the change from the group's previous period with rows.

    ``period`` is 'month', 'season' (meteorological; December counts with the
    following winter) or 'week'.
    """
    rows = samples.filter(F.col("ts").isNotNull())
    if period == "month":
        key = F.trunc(F.to_date("ts"), "month")
    elif period == "week":
        key = F.trunc(F.to_date("ts"), "week")
    elif period == "season":
        # First day of the season: Dec-Feb winter starts on Dec 1, and so on.
        start = F.add_months(F.trunc(F.to_date("ts"), "month"), -((F.month("ts") % 12) % 3))
        key = start
    else:
        raise ValueError("period must be 'month', 'season' or 'week'")
    agg = rows.groupBy(*by, key.alias("period_start")).agg(
        _pcts("gpu_temperature", [0.5, 0.95]).alias("_t"),
        F.max("gpu_temperature").alias("max_gpu_temp"),
    ).select(*by, "period_start", F.col("_t")[0].alias("p50_gpu_temp"),
             F.col("_t")[1].alias("p95_gpu_temp"), "max_gpu_temp")
    w = Window.partitionBy(*by).orderBy("period_start")
    out = agg.withColumns({
        f"change_{k}": F.col(c) - F.lag(c).over(w)
        for k, c in (("p50", "p50_gpu_temp"), ("p95", "p95_gpu_temp"), ("max", "max_gpu_temp"))
    })
    if period == "season":
        names = F.create_map(*[x for m, n in SEASONS.items() for x in (F.lit(m), F.lit(n))])
        out = out.withColumn("season", names[F.month("period_start")])
    return out


def compare_weekday_weekend(samples: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Weekday (Monday-Friday) against weekend temperature, load and power."""
    rows = samples.filter(F.col("ts").isNotNull())
    period = F.when(F.dayofweek("ts").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    agg = rows.groupBy(*by, period.alias("period")).agg(
        _pcts("gpu_temperature", [0.5, 0.95]).alias("_t"),
        F.max("gpu_temperature").alias("max_gpu_temp"),
        F.avg("gpu_load").alias("avg_gpu_load"),
        F.avg("board_power_draw").alias("avg_power_draw"),
        F.count(F.lit(1)).alias("samples"),
    )
    return agg.select(*by, "period", F.col("_t")[0].alias("p50_gpu_temp"),
                      F.col("_t")[1].alias("p95_gpu_temp"), "max_gpu_temp", "avg_gpu_load",
                      "avg_power_draw", "samples")


def compare_before_after(samples: DataFrame, cut: str, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """GPU temperature percentiles before and after ``cut`` in one pass."""
    rows = samples.filter(F.col("ts").isNotNull())
    before = F.col("ts") < F.lit(cut).cast("timestamp")
    t = F.col("gpu_temperature")
    tb, ta = F.when(before, t), F.when(~before, t)
    agg = rows.groupBy(*by).agg(
        F.percentile(tb, [0.5, 0.95]).alias("_b"),
        F.percentile(ta, [0.5, 0.95]).alias("_a"),
        F.max(tb).alias("max_before"),
        F.max(ta).alias("max_after"),
    )
    out = agg.select(
        *by,
        F.col("_b")[0].alias("p50_before"), F.col("_a")[0].alias("p50_after"),
        F.col("_b")[1].alias("p95_before"), F.col("_a")[1].alias("p95_after"),
        "max_before", "max_after",
    )
    return out.withColumns({
        "change_p50": F.col("p50_after") - F.col("p50_before"),
        "change_p95": F.col("p95_after") - F.col("p95_before"),
        "change_max": F.col("max_after") - F.col("max_before"),
    })


def fleet_comparison(samples: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Each device's median GPU temperature per load band against the median device's.

    Every device weighs the same in the fleet's median, however many samples it
    sent.  Samples without load or temperature are left out.
    """
    load = F.col("gpu_load")
    band = F.when(load < 10, "idle").when(load >= 70, "under_load").otherwise("medium")
    devices = (samples.dropna(subset=["gpu_load", "gpu_temperature"]).groupBy(*by, band.alias("load_band"))
               .agg(F.count(F.lit(1)).alias("samples"), F.median("gpu_temperature").alias("p50_gpu_temp")))
    fleet = devices.groupBy("load_band").agg(F.median("p50_gpu_temp").alias("fleet_p50"))
    return devices.join(fleet, "load_band").select(
        *by, "load_band", "samples", "p50_gpu_temp", "fleet_p50",
        (F.col("p50_gpu_temp") - F.col("fleet_p50")).alias("difference"))
