"""Session labels: idle or gaming, load tiers, workload profiles, and the
points and distributions tagged with them.

A session is every sample of one sensor log, keyed by ``(device_id,
session_id)``.  Labels come from one grouped aggregation per session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalytics.operators.alerts import critical_rule

SESSION_KEY = ("device_id", "session_id")

# Load tiers on the mean non-zero load, checked top down (strictly above).
DEFAULT_TIERS: Sequence[tuple[float, str]] = [
    (50, "heavy_gaming"),
    (20, "light_gaming"),
    (5, "video"),
]

# Workload profiles as inclusive (load, GPU temperature, power) ranges of the
# session means; the first match wins.
WORKLOAD_PROFILES: Sequence[tuple[str, tuple[float, float], tuple[float, float], tuple[float, float]]] = [
    ("esports", (30, 50), (50, 65), (100, 150)),
    ("aaa", (80, 100), (70, 85), (250, 350)),
    ("streaming", (60, 80), (70, 75), (200, 250)),
]

SESSION_FIELDS = ["gpu_load", "gpu_temperature", "board_power_draw", "gpu_clock"]


def nonzero_load_mean(ignore_zero: bool = True) -> Column:
    """Mean of the non-null loads, leaving out loads of exactly 0 by default."""
    ld = F.col("gpu_load")
    return F.avg(F.when(ld != 0, ld)) if ignore_zero else F.avg(ld)


def scenario_of(avg_load: Column, threshold: float = 30.0) -> Column:
    """'gaming' above the threshold, 'idle' at or below it, 'unknown' without loads."""
    return (F.when(avg_load.isNull(), F.lit("unknown"))
            .when(avg_load > threshold, F.lit("gaming"))
            .otherwise(F.lit("idle")))


def tier_of(avg_load: Column, tiers: Sequence[tuple[float, str]] = DEFAULT_TIERS,
            base: str = "idle") -> Column:
    out = F.when(avg_load.isNull(), F.lit("unknown"))
    for bound, name in tiers:
        out = out.when(avg_load > bound, F.lit(name))
    return out.otherwise(F.lit(base))


def profile_of(load: Column, temp: Column, power: Column) -> Column:
    out = None
    for name, (l0, l1), (t0, t1), (p0, p1) in WORKLOAD_PROFILES:
        cond = load.between(l0, l1) & temp.between(t0, t1) & power.between(p0, p1)
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("other"))


def classify_sessions(samples: DataFrame, by: Sequence[str] = SESSION_KEY,
                      threshold: float = 30.0, ignore_zero: bool = True) -> DataFrame:
    """``avg_nonzero_load`` and ``scenario`` per session."""
    agg = samples.groupBy(*by).agg(nonzero_load_mean(ignore_zero).alias("avg_nonzero_load"))
    return agg.withColumn("scenario", scenario_of(F.col("avg_nonzero_load"), threshold))


def classify_session_tiers(samples: DataFrame, by: Sequence[str] = SESSION_KEY,
                           tiers: Sequence[tuple[float, str]] = DEFAULT_TIERS) -> DataFrame:
    """``avg_nonzero_load`` and a load ``tier`` per session."""
    agg = samples.groupBy(*by).agg(nonzero_load_mean().alias("avg_nonzero_load"))
    return agg.withColumn("tier", tier_of(F.col("avg_nonzero_load"), tiers))


def workload_profiles(samples: DataFrame, by: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Session means of load, GPU temperature and power, and the matching profile."""
    agg = samples.groupBy(*by).agg(
        F.avg("gpu_load").alias("avg_load"),
        F.avg("gpu_temperature").alias("avg_gpu_temp"),
        F.avg("board_power_draw").alias("avg_power"),
    )
    return agg.withColumn("profile", profile_of(F.col("avg_load"), F.col("avg_gpu_temp"),
                                                F.col("avg_power")))


def session_report(samples: DataFrame, by: Sequence[str] = SESSION_KEY) -> DataFrame:
    """One line per session: span, size, scenario, tier, profile, peak
    temperature and critical samples, from a single aggregation."""
    agg = samples.groupBy(*by).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("samples"),
        nonzero_load_mean().alias("_nz"),
        F.avg("gpu_load").alias("_load"),
        F.avg("gpu_temperature").alias("_temp"),
        F.avg("board_power_draw").alias("_power"),
        F.max("gpu_temperature").alias("max_gpu_temp"),
        F.count_if(critical_rule()).alias("critical_samples"),
    )
    return agg.select(
        *by, "started_at", "ended_at", "samples",
        scenario_of(F.col("_nz")).alias("scenario"),
        tier_of(F.col("_nz")).alias("tier"),
        profile_of(F.col("_load"), F.col("_temp"), F.col("_power")).alias("profile"),
        "max_gpu_temp", "critical_samples",
    )


def tag_sessions(samples: DataFrame, labels: DataFrame,
                 fields: Sequence[str] = SESSION_FIELDS,
                 measurement: str = "gpu_sessions") -> DataFrame:
    """Scenario-tagged points of each session's samples, as the point store
    keeps them: one row per ``(device_id, scenario, field, ts)``, the value
    from the sample with the highest ``seq``.

    ``labels`` has one row per session; Spark's adaptive planner broadcasts it
    when its measured size allows and shuffles otherwise.
    """
    rows = samples.filter(F.col("ts").isNotNull()).select(*SESSION_KEY, "seq", "ts", *fields)
    tagged = rows.join(labels.select(*SESSION_KEY, "scenario"), list(SESSION_KEY), "inner")
    # A row holds all readings of its time until the last ones are found, so that tasks keep few keys.
    last = tagged.groupBy("device_id", "scenario", "ts").agg(*(
        F.struct(F.lit(f).alias("field"), F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias("value"),
                 F.max(F.col(f).isNotNull()).alias("known")).alias(f) for f in fields))
    store = last.select("device_id", "scenario", "ts", F.inline(F.array(*fields))).where("known")
    return store.select(F.lit(measurement).alias("measurement"), "device_id", "scenario",
                        "field", "ts", "value")


def bucket_of(value: Column, width: Column | float) -> Column:
    w = width if isinstance(width, Column) else F.lit(float(width))
    return (F.floor(value / w) * w).cast("double")


def scenario_distribution(session_points: DataFrame,
                          widths: dict[str, float] | None = None) -> DataFrame:
    """Histograms per scenario and field, idle against gaming ('unknown' left out)."""
    widths = widths or {"gpu_temperature": 5.0, "board_power_draw": 25.0}
    pts = session_points.filter(F.col("scenario").isin("idle", "gaming")
                                & F.col("field").isin(list(widths)))
    width = F.lit(None).cast("double")
    for f, w in widths.items():
        width = F.when(F.col("field") == f, F.lit(float(w))).otherwise(width)
    return (pts.select("scenario", "field", bucket_of(F.col("value"), width).alias("bucket"))
            .groupBy("scenario", "field", "bucket").agg(F.count(F.lit(1)).alias("count")))


def scenario_stats(session_points: DataFrame) -> DataFrame:
    """Count, mean, min, max and median of session points per scenario and field."""
    return session_points.groupBy("scenario", "field").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile("value", 0.5).alias("median"),
    )


def session_spans(samples: DataFrame) -> DataFrame:
    """Per session: its first and last time, started_at and ended_at, and its scenario."""
    spans = samples.groupBy(*SESSION_KEY).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                                              nonzero_load_mean().alias("load"))
    return spans.where("started_at is not null").withColumn("scenario", scenario_of(F.col("load"))).drop("load")


def tag_by_time(samples: DataFrame, spans: DataFrame, bucket: int = 3600) -> DataFrame:
    """Give samples without a session that of ``spans`` which holds their time: device_id, seq, ts, session_id, scenario.

    Of several sessions the one that began last counts, then the greatest id; samples
    outside every session have nulls, and rows that repeat a sample are one.  Sessions
    are listed under each ``bucket`` of seconds that they touch, so a sample only meets
    those around its time.
    """
    start, end = (F.floor(F.unix_seconds(c) / bucket) for c in ("started_at", "ended_at"))
    listed = spans.withColumn("bucket", F.explode(F.sequence(start, end))).withColumnRenamed("device_id", "of_device")
    timed = samples.where("ts is not null").select("device_id", "seq", "ts").distinct()
    inside = (F.col("device_id").eqNullSafe(F.col("of_device")) & (F.floor(F.unix_seconds("ts") / bucket) == F.col("bucket"))
              & F.col("ts").between(F.col("started_at"), F.col("ended_at")))
    return timed.join(listed, inside, "left").groupBy("device_id", "seq", "ts").agg(
        F.max(F.struct("started_at", "session_id", "scenario")).alias("last")).select(
        "device_id", "seq", "ts", "last.session_id", "last.scenario")
