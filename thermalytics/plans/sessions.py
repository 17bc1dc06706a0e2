"""Session labels and scenario-tagged points over the sample history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.operators import sessions
from thermalytics.operators.shaping import filter_values, shape_result
from thermalytics.session import run_folder, use_utc
from thermalytics.sinks.point_store import read_store, upsert_points, upsert_table
from thermalytics.sources.points import select_series, time_range
from thermalytics.sources.samples import read_samples


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_samples(spark, root)


def classify_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Idle, gaming or unknown per log session."""
    return sessions.classify_sessions(_samples(spark, root))


def session_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Heavy gaming, light gaming, video or idle per session."""
    return sessions.classify_session_tiers(_samples(spark, root))


def workload_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Esports, AAA, streaming or other per session."""
    return sessions.workload_profiles(_samples(spark, root))


def session_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary line per session."""
    return sessions.session_report(_samples(spark, root))


def session_points(spark: SparkSession, root: str) -> DataFrame:
    """Scenario-tagged session points, the input of the scenario panels."""
    s = _samples(spark, root)
    return sessions.tag_sessions(s, sessions.classify_sessions(s))


def tag_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Scenario-tagged points of load, temperature, power and clock, as the point store then holds them.

    A later run replaces the same points.
    """
    store = run_folder(spark, "session-points")
    key = ["measurement", "device_id", "scenario", "field", "ts"]
    points = session_points(spark, root)
    upsert_points(spark, points.withColumn("written_at", F.current_timestamp()), store, key, "written_at", resolved=True)
    return read_store(spark, store, key, "written_at", combine=False).select(*points.columns)


def scenario_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and power histograms, idle against gaming."""
    return sessions.scenario_distribution(session_points(spark, root))


def scenario_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min, max and median of session points per scenario."""
    return sessions.scenario_stats(session_points(spark, root))


def tag_samples_by_time(spark: SparkSession, root: str) -> DataFrame:
    """The session and scenario that every sample falls into by device and time alone."""
    samples = _samples(spark, root)
    return sessions.tag_by_time(samples.drop("session_id"), sessions.session_spans(samples))


TAGGED_KEY = ("measurement", "device_id", "scenario", "field", "ts")


def store_tagged_points(spark: SparkSession, points: DataFrame, store: str) -> None:
    """Store session points in one folder for each scenario and day, so that selections read only theirs.

    ``points`` has one row per key, as tagging makes them.
    """
    upsert_table(spark, points.withColumn("written_at", F.current_timestamp()), store, TAGGED_KEY, "written_at",
                 partitions=["scenario", "date"], resolved=True)


def hot_days(points: DataFrame, scenario: str, field: str, limit: float, now: str, days: int,
             names: dict[str, str] | None = None) -> DataFrame:
    """Days on which readings of one scenario and field were above ``limit``, in the ``days`` before ``now``.

    Per device and UTC date: hot_points, max_value, first_ts and last_ts, or what ``names`` calls them.
    """
    end = F.lit(now).cast("timestamp")
    chosen = time_range(select_series(points, fields=[field], tags={"scenario": scenario}), end - F.make_dt_interval(F.lit(days)), end)
    found = filter_values(chosen, ">", limit).groupBy("device_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hot_points"), F.max("value").alias("max_value"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    return shape_result(found, rename=names)


def hot_gaming_days(spark: SparkSession, root: str) -> DataFrame:
    """The days of the last month on which gaming sessions ran above 85 degrees."""
    store = run_folder(spark, "tagged-points")
    store_tagged_points(spark, session_points(spark, root), store)
    points = read_store(spark, store, TAGGED_KEY, "written_at", combine=False)
    return hot_days(points, "gaming", "gpu_temperature", 85, "2024-04-01 00:00:00", 30, {"max_value": "max_temperature"})
