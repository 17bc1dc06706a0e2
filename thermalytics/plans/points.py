"""Dashboard queries over the point store (``metric_points`` raw writes).

Every query starts from the store's current content: the raw writes reduced
to the latest write per point key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.operators import points as P
from thermalytics.operators import series as S
from thermalytics.operators.summaries import summarised
from thermalytics.operators.wear import hardware_wear as wear
from thermalytics.session import run_folder, table_path, use_utc
from thermalytics.sinks.compaction import compact_points
from thermalytics.sinks.exports import read_csv_table, write_csv_table
from thermalytics.sinks.point_store import read_store, upsert_points
from thermalytics.sinks.summaries import read_summaries, renew_summaries
from thermalytics.sources.points import current_points, read_point_writes, select_series

PANEL_SENSORS = {"gpu_temperature": ["gpu_temperature"], "hot_spot": ["hot_spot", "hot_spot_temperature"]}


def _writes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_point_writes(spark, root)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return current_points(_writes(spark, root))


def points_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the raw writes to a Parquet point store and return its content.

    The bulk loader's writes and the live loader's writes arrive as two
    batches, and the first is then replayed; the merge keeps the highest
    ``write_seq`` per key, so order and replays do not matter.
    """
    use_utc(spark)
    writes = read_point_writes(spark, root).select(
        "measurement", "device_id", "field", "ts", "value", "loader", "write_seq")
    store = run_folder(spark, "point-store")
    bulk = writes.filter(F.col("loader") == "bulk")
    other = writes.filter((F.col("loader") != "bulk") | F.col("loader").isNull())
    for batch in (bulk, other, bulk):
        upsert_points(spark, batch, store)
    return read_store(spark, store).select(
        "measurement", "device_id", "field", "ts", "value", "loader", "write_seq")


def canonical_points(spark: SparkSession, root: str) -> DataFrame:
    """Both naming schemes merged under the generic sensor names."""
    pts = _points(spark, root)
    catalog = spark.read.parquet(table_path(root, "sensor_catalog"))
    renamed = P.canonical_fields(pts, catalog)
    return P.resolve_latest(renamed, ["device_id", "field", "ts"], "write_seq",
                            ["value", "write_seq"])


def downsample_series(spark: SparkSession, root: str) -> DataFrame:
    """One-minute means of every series, stamped at the window end."""
    return S.downsample(_points(spark, root), "1 minute")


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of six core metrics per device, kept in the store as ``gpu_metrics_daily``.

    A later run replaces the same hours; returned is what the store then holds.
    """
    store = run_folder(spark, "hourly-rollup")
    means = S.hourly_rollup(_points(spark, root)).select(
        F.lit("gpu_metrics_daily").alias("measurement"), "device_id", "field", "ts", "value",
        F.current_timestamp().alias("written_at"))
    upsert_points(spark, means, store, order="written_at")
    return read_store(spark, store, order="written_at").select(
        "device_id", F.date_format("ts", "yyyy-MM-dd").alias("date"), "field", "ts", "value")


def latest_value(spark: SparkSession, root: str) -> DataFrame:
    """Most recent reading of every series."""
    return S.latest_value(_writes(spark, root), order=("ts", "write_seq"))


def latest_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Latest load, power and temperatures with their colour band."""
    return S.latest_value_bands(_writes(spark, root), order=("ts", "write_seq"))


def series_mean_bands(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature, power and load over the whole range, with band."""
    return S.series_mean_bands(_points(spark, root))


def series_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, mean and max of every series with the time of the extremes."""
    return S.series_stats(_points(spark, root))


def percentile_table(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentile table per series."""
    return S.percentile_table(_points(spark, root), exact=True)


def percentile_table_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentile table per series."""
    return S.percentile_table(_points(spark, root), exact=False)


def cumulative_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative and per-bin counts of temperature and load."""
    return S.cumulative_histogram(_points(spark, root))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width histogram of raw temperature and load readings."""
    return S.value_histogram(_points(spark, root))


def smoothed_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of one-minute means for the dashboard's sensors."""
    return S.smoothed_histogram(_points(spark, root))


def duty_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Share of idle, medium and loaded samples per device."""
    return S.duty_cycle(_points(spark, root))


def series_legend(spark: SparkSession, root: str) -> DataFrame:
    """Legend figures of the 10-minute downsampled series."""
    return S.series_legend(_points(spark, root))


def series_head(spark: SparkSession, root: str) -> DataFrame:
    """First 100 readings of every series."""
    return S.series_head(_points(spark, root), 100)


def recent_panel(spark: SparkSession, root: str) -> DataFrame:
    """One-second series of the five minutes ending at each device's latest point."""
    return S.recent_panel(_writes(spark, root), resolve=current_points)


def export_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Export the store as line protocol text files and read them back."""
    lines = P.line_protocol(_points(spark, root))
    out = run_folder(spark, "line-protocol")
    lines.write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def export_percentiles_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the exact percentile table as CSV with a header and read it back."""
    table = S.percentile_table(_points(spark, root), exact=True)
    out = run_folder(spark, "percentiles-csv")
    write_csv_table(table, out)
    return read_csv_table(spark, out, "device_id string, field string, stat string, value double")


def downsample_series_10m(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute means of every series, stamped at the window end (long-term panels)."""
    return S.downsample(_points(spark, root), "10 minutes")


def downsample_series_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of every series, stamped at the window end (moving-average panels)."""
    return S.downsample(_points(spark, root), "1 hour")


def panel_range(spark: SparkSession, root: str, now: str = "2024-03-01 00:00:00", look_back: str = "30 days",
                every: str = "10 minutes") -> DataFrame:
    """Ten-minute means of the GPU's temperatures over a look-back range up to a given time."""
    return S.panel_range(_writes(spark, root), now, look_back, PANEL_SENSORS, every)


def hardware_wear(spark: SparkSession, root: str) -> DataFrame:
    """Trend of temperature, power and fan speed under load per device, to find cards that wear out."""
    return wear(select_series(_writes(spark, root), "gpu_metrics"))


def compact_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the points without the replaced writes of closed days; per day how far it shrank."""
    return compact_points(_writes(spark, root), run_folder(spark, "compacted-points"))


LONG_RANGES = (7, 30, 90)
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def percentile_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of every series over a week, a month and a quarter, from stored daily summaries."""
    path = run_folder(spark, "daily-summaries")
    renew_summaries(spark, select_series(_writes(spark, root), measurement="gpu_metrics"), path)
    return summarised(read_summaries(spark, path), LONG_RANGES, "2024-04-01 00:00:00", QUANTILES)
