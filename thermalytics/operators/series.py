"""Operators on point series, as a time-series dashboard queries them.

A series is ``(device_id, field)``.  Every operator is a grouped aggregation
keyed by the series (and a window or bucket where the query has one), so
partial aggregates combine on the map side; per-series orderings use a window
with a row limit, which Spark pre-filters per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalytics.functions import bands as B
from thermalytics.operators.sessions import bucket_of
from thermalytics.sources.points import current_points, select_series, time_range

SERIES = ("device_id", "field")


def _field_width(widths: dict[str, float]) -> Column:
    out = F.lit(None).cast("double")
    for f, w in widths.items():
        out = F.when(F.col("field") == f, F.lit(float(w))).otherwise(out)
    return out


def downsample(points: DataFrame, every: str = "1 minute", series: Sequence[str] = SERIES,
               stamp: str = "end", stop=None, create_empty: bool = False, start=None) -> DataFrame:
    """Mean per series in epoch-aligned tumbling windows holding points.

    ``stamp="end"`` stamps a window with its end (clipped to ``stop`` when
    given), ``"start"`` with its start.  Empty windows give no row unless
    ``create_empty``: then every window from the one holding ``start`` up to
    ``stop`` is returned for every series, with a null mean where it is empty.
    """
    agg = points.groupBy(*series, F.window("ts", every).alias("_w")).agg(
        F.avg("value").alias("value"))
    if create_empty:
        if start is None or stop is None:
            raise ValueError("create_empty needs start and stop")
        first = F.window(F.lit(start).cast("timestamp"), every)["start"]
        last = F.lit(stop).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
        step = F.expr(f"INTERVAL {every}")
        # Each series row expands into its own windows: a generator, not a join of all pairs.
        grid = points.select(*series).distinct().select(
            *series, F.explode(F.sequence(first, last, step)).alias("_ws"))
        agg = grid.join(agg.withColumn("_ws", F.col("_w.start")), [*series, "_ws"], "left").select(
            *series, "value", F.col("_ws"), (F.col("_ws") + step).alias("_we"))
        ws, we = F.col("_ws"), F.col("_we")
    else:
        ws, we = F.col("_w.start"), F.col("_w.end")
    ts = we if stamp == "end" else ws
    if stop is not None and stamp == "end":
        ts = F.least(ts, F.lit(stop).cast("timestamp"))
    return agg.select(*series, ts.alias("ts"), "value")


def latest_value(points: DataFrame, series: Sequence[str] = SERIES,
                 order: Sequence[str] = ("ts",)) -> DataFrame:
    """Time and value of each series' most recent point.

    Raw writes need no merging first when ``order`` ends with what decides
    between writes of one point.
    """
    agg = points.groupBy(*series).agg(
        F.max_by(F.struct("ts", "value"), F.struct(*order)).alias("_l"))
    return agg.select(*series, "_l.ts", "_l.value")


LATEST_BANDS = {
    "gpu_load": B.LATEST_GPU_LOAD,
    "board_power_draw": B.LATEST_POWER,
    "cpu_temperature": B.LATEST_CPU_TEMPERATURE,
    "gpu_temperature": B.GPU_TEMPERATURE,
}

MEAN_BANDS = {
    "gpu_temperature": B.MEAN_GPU_TEMPERATURE,
    "board_power_draw": B.MEAN_POWER,
    "gpu_load": B.MEAN_GPU_LOAD,
}


def latest_value_bands(points: DataFrame, steps: dict[str, B.Steps] | None = None,
                       order: Sequence[str] = ("ts",)) -> DataFrame:
    """Gauge values: the latest point of chosen fields with its colour band."""
    steps = steps or LATEST_BANDS
    latest = latest_value(points.filter(F.col("field").isin(list(steps))), order=order)
    return latest.withColumn("band", B.band_by_key(F.col("field"), F.col("value"), steps))


def series_mean_bands(points: DataFrame, steps: dict[str, B.Steps] | None = None) -> DataFrame:
    """Per-point mean of chosen fields over the whole range, with its band."""
    steps = steps or MEAN_BANDS
    agg = points.filter(F.col("field").isin(list(steps))).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("points"), F.avg("value").alias("mean"))
    return agg.withColumn("band", B.band_by_key(F.col("field"), F.col("mean"), steps))


def series_mean(points: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Mean of each series over the range, weighted by point rather than time."""
    return points.groupBy(*series).agg(F.count(F.lit(1)).alias("points"), F.avg("value").alias("mean"))


def series_stats(points: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Rows 'Min', 'Avg' and 'Max' per series; extremes keep the earliest time
    that holds them."""
    micros = F.unix_micros("ts")
    agg = points.groupBy(*series).agg(
        F.min(F.struct(F.col("value").alias("v"), micros.alias("t"))).alias("_min"),
        F.max(F.struct(F.col("value").alias("v"), (-micros).alias("t"))).alias("_max"),
        F.avg("value").alias("_avg"),
    )
    rows = F.array(
        F.struct(F.lit("Min").alias("stat"), F.timestamp_micros(F.col("_min.t")).alias("ts"),
                 F.col("_min.v").alias("value")),
        F.struct(F.lit("Avg").alias("stat"), F.lit(None).cast("timestamp").alias("ts"),
                 F.col("_avg").alias("value")),
        F.struct(F.lit("Max").alias("stat"), F.timestamp_micros(-F.col("_max.t")).alias("ts"),
                 F.col("_max.v").alias("value")),
    )
    return agg.select(*series, F.inline(rows))


PERCENTILE_FIELDS = ("gpu_temperature", "hot_spot", "hot_spot_temperature",
                     "board_power_draw", "gpu_load")
NO_P99 = ("board_power_draw", "gpu_load")


def percentile_table(points: DataFrame, fields: Sequence[str] = PERCENTILE_FIELDS,
                     exact: bool = True, no_p99: Sequence[str] = NO_P99) -> DataFrame:
    """Rows 'Min', 'P50 (Median)', 'Mean', 'P95', 'P99', 'Max' per series.

    Exact percentiles interpolate linearly at rank q(n-1); approximate ones use
    Spark's quantile sketch (a value of the series within 1/10000 of the rank).
    Power and load have no 'P99' row.
    """
    qs = [0.5, 0.95, 0.99]
    v = F.col("value")
    pct = F.percentile(v, qs) if exact else F.percentile_approx(v, qs, 10000)
    agg = points.filter(F.col("field").isin(list(fields))).groupBy(*SERIES).agg(
        F.min(v).alias("_min"), pct.alias("_p"), F.avg(v).alias("_mean"), F.max(v).alias("_max"))
    rows = F.array(*[
        F.struct(F.lit(name).alias("stat"), val.cast("double").alias("value"))
        for name, val in (("Min", F.col("_min")), ("P50 (Median)", F.col("_p")[0]),
                          ("Mean", F.col("_mean")), ("P95", F.col("_p")[1]),
                          ("P99", F.col("_p")[2]), ("Max", F.col("_max")))
    ])
    out = agg.select(*SERIES, F.inline(rows))
    return out.filter(~((F.col("stat") == "P99") & F.col("field").isin(list(no_p99))))


TEMPERATURE_BOUNDS = [float(b) for b in range(30, 95, 5)]
LOAD_BOUNDS = [float(b) for b in range(0, 110, 10)]


def cumulative_histogram(points: DataFrame, bounds: dict[str, Sequence[float]] | None = None
                         ) -> DataFrame:
    """Per series and upper bound ``le``: points at or below it (cumulative)
    and points in ``(previous bound, le]`` (per bin); zero counts included and
    values above the last bound not counted.

    One aggregation counts every field's bounds; each series then keeps the
    bounds of its own field.
    """
    bounds = bounds or {"gpu_temperature": TEMPERATURE_BOUNDS, "gpu_load": LOAD_BOUNDS}
    fields = {f: sorted(float(b) for b in bs) for f, bs in bounds.items()}
    v, f = F.col("value"), F.col("field")
    aggs = [F.count_if(v <= b).alias(f"_c_{i}_{j}")
            for i, bs in enumerate(fields.values()) for j, b in enumerate(bs)]
    agg = points.filter(f.isin(list(fields))).groupBy(*SERIES).agg(*aggs)
    rows = F.lit(None)
    for i, (name, bs) in enumerate(fields.items()):
        arr = F.array(*[
            F.struct(F.lit(b).alias("le"), F.col(f"_c_{i}_{j}").alias("cumulative_count"),
                     (F.col(f"_c_{i}_{j}") - (F.col(f"_c_{i}_{j - 1}") if j else F.lit(0)))
                     .alias("bin_count"))
            for j, b in enumerate(bs)])
        rows = F.when(f == name, arr).otherwise(rows)
    return agg.select(*SERIES, F.inline(rows))


def value_histogram(points: DataFrame, widths: dict[str, float] | None = None) -> DataFrame:
    """Count of points per series and fixed-width bucket ``floor(v / w) * w``."""
    widths = widths or {"gpu_temperature": 2.0, "gpu_load": 5.0}
    pts = points.filter(F.col("field").isin(list(widths)))
    return (pts.select(*SERIES, bucket_of(F.col("value"), _field_width(widths)).alias("bucket"))
            .groupBy(*SERIES, "bucket").agg(F.count(F.lit(1)).alias("count")))


SMOOTHED_WIDTHS = {
    "gpu_temperature": 1.0, "gpu_load": 5.0, "board_power_draw": 10.0, "memory_used": 200.0,
    "gpu_memory_used": 200.0, "hot_spot": 1.0, "hot_spot_temperature": 1.0, "gpu_clock": 50.0,
}


def smoothed_histogram(points: DataFrame, widths: dict[str, float] | None = None,
                       every: str = "1 minute") -> DataFrame:
    """Histogram of per-window means: how many windows fall in each bucket."""
    widths = widths or SMOOTHED_WIDTHS
    means = downsample(points.filter(F.col("field").isin(list(widths))), every)
    # A mean's last bits depend on summation order; rounding to 9 places keeps
    # a mean that sits on a bucket edge in the same bucket on every run.
    mean = F.round(F.col("value"), 9)
    return (means.select(*SERIES, bucket_of(mean, _field_width(widths)).alias("bucket"))
            .groupBy(*SERIES, "bucket").agg(F.count(F.lit(1)).alias("windows")))


def duty_cycle(points: DataFrame, idle_below: float = 10.0, busy_from: float = 70.0) -> DataFrame:
    """Share of load samples idle (< 10), under load (>= 70) and in between.

    Counts samples, not seconds.
    """
    v = F.col("value")
    agg = points.filter(F.col("field") == "gpu_load").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(v < idle_below).alias("_idle"),
        F.count_if(v >= busy_from).alias("_busy"),
    )
    out = agg.select(
        "device_id", "samples",
        (100.0 * F.col("_idle") / F.col("samples")).alias("pct_idle"),
        (100.0 * F.col("_busy") / F.col("samples")).alias("pct_under_load"),
    )
    out = out.withColumn("pct_medium", 100.0 - F.col("pct_idle") - F.col("pct_under_load"))
    return out.select(
        "device_id", "samples", "pct_idle", "pct_medium", "pct_under_load",
        B.band(F.col("pct_idle"), B.PERCENT_IDLE).alias("idle_band"),
        B.band(F.col("pct_under_load"), B.PERCENT_UNDER_LOAD).alias("load_band"),
    )


def series_legend(points: DataFrame, every: str = "10 minutes") -> DataFrame:
    """Last, mean, min, max and count of each series' window means."""
    means = downsample(points, every, stamp="start")
    return means.groupBy(*SERIES).agg(
        F.max_by("value", "ts").alias("last"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count(F.lit(1)).alias("windows"),
    )


def series_head(points: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` earliest points of every series, numbered 1..n by time.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per series
    in each partition before the shuffle, so a long series moves n rows, not
    all of them.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts")
    ranked = points.select(*SERIES, "ts", "value", F.row_number().over(w).alias("n"))
    return ranked.filter(F.col("n") <= n)


def recent_panel(points: DataFrame, span: str = "5 minutes", every: str = "1 second",
                 resolve: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per device: the window means of the ``span`` ending one second after its
    latest point, stamped at the window end.

    The per-device stop is an aggregate with one row per device, joined back
    by device id; the adaptive planner broadcasts it when its measured size
    allows.  ``points`` may be raw writes if ``resolve`` merges them: only those
    of the span are then merged.
    """
    stops = points.groupBy("device_id").agg(
        (F.max("ts") + F.expr("INTERVAL 1 SECOND")).alias("_stop"))
    recent = points.join(stops, "device_id").filter(
        (F.col("ts") >= F.col("_stop") - F.expr(f"INTERVAL {span}")) & (F.col("ts") < F.col("_stop")))
    recent = recent.drop("_stop")
    return downsample(resolve(recent) if resolve else recent, every)


def hourly_rollup(points: DataFrame, fields: Sequence[str] | None = None,
                  aliases: dict[str, str] | None = None) -> DataFrame:
    """Hourly means of the core metrics per device and UTC hour, tagged with
    the hour's date; no empty hours."""
    fields = list(fields or ["gpu_temperature", "cpu_temperature", "gpu_load",
                             "board_power_draw", "gpu_clock", "memory_used"])
    aliases = aliases if aliases is not None else {"gpu_memory_used": "memory_used"}
    pts = points.filter(F.col("field").isin(fields + list(aliases)))
    f = F.col("field")
    for old, new in aliases.items():
        f = F.when(F.col("field") == old, F.lit(new)).otherwise(f)
    means = downsample(pts.withColumn("field", f), "1 hour", stamp="start")
    return means.select("device_id", F.date_format("ts", "yyyy-MM-dd").alias("date"),
                        "field", "ts", "value")


def panel_range(writes: DataFrame, now, look_back: str, sensors: dict[str, Sequence[str]], every: str = "10 minutes",
                measurement: str = "gpu_metrics") -> DataFrame:
    """Means of chosen sensors over the ``look_back`` before ``now``, stamped at the window end.

    ``sensors`` maps a sensor to the spellings it is stored under; the latest
    write over all spellings counts.  The range and the selection are applied to
    the raw writes, so other days and series are never read or shuffled.
    """
    stop = F.lit(now).cast("timestamp")
    chosen = select_series(time_range(writes, stop - F.expr(f"INTERVAL {look_back}"), stop), measurement,
                           [name for names in sensors.values() for name in names])
    sensor = F.coalesce(*[F.when(F.col("field").isin(list(names)), F.lit(name)) for name, names in sensors.items()])
    return downsample(current_points(chosen.withColumn("field", sensor)), every)
