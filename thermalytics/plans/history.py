"""Reports over the sample history table (``gpu_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.operators import alerts, reports, spikes, windows
from thermalytics.session import use_utc
from thermalytics.sources.samples import read_samples


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_samples(spark, root)


def daily_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC day: statistics, alert counts, exact 95th percentile load."""
    return reports.daily_statistics(_samples(spark, root), exact=True)


def daily_statistics_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics with Spark's approximate 95th percentile of load."""
    return reports.daily_statistics(_samples(spark, root), exact=False)


def hourly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Per device and hour of day, pooled over all dates."""
    return reports.hourly_patterns(_samples(spark, root))


def flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The four alert flags of every stored sample."""
    s = _samples(spark, root).select("device_id", "seq", "gpu_temperature", "cpu_temperature",
                                     "board_power_draw", "gpu_load")
    return alerts.flag_anomalies(s).select("device_id", "seq", *alerts.ALERT_COLUMNS)


def critical_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The critical flag of every stored sample."""
    s = _samples(spark, root).select("device_id", "seq", "gpu_temperature", "board_power_draw")
    return alerts.critical_alerts(s).select("device_id", "seq", "critical_alert")


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per device Pearson r of six metrics, missing readings counted as 0."""
    return reports.metric_correlations(_samples(spark, root), nulls="zero")


def metric_correlations_pairwise(spark: SparkSession, root: str) -> DataFrame:
    """Per device Pearson r of six metrics over rows where both readings exist."""
    return reports.metric_correlations(_samples(spark, root), nulls="pairwise")


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 strongest fleet-wide metric pairs."""
    corr = reports.metric_correlations(_samples(spark, root), by=(), nulls="zero")
    return reports.top_correlations(corr, 20)


def temperature_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Rises of more than 5 degrees since the device's previous sample."""
    return spikes.temperature_spikes(_samples(spark, root), threshold=5.0)


def temperature_spikes_gapped(spark: SparkSession, root: str) -> DataFrame:
    """Rises of more than 10 degrees between samples at most an hour apart."""
    return spikes.temperature_spikes(_samples(spark, root), threshold=10.0, max_gap="1 HOUR")


def windowed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Batch rebuild of the live 30-second window metrics."""
    return windows.windowed_metrics(_samples(spark, root))


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    """GPU temperature above 85 for three consecutive 30-second evaluations."""
    return windows.sustained_alerts(_samples(spark, root))


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device summary over all samples."""
    return reports.summary_report(_samples(spark, root))


def history_projection(samples: DataFrame) -> DataFrame:
    """The flagged history shape: time, eight readings and four flags."""
    flagged = alerts.flag_anomalies(samples)
    return flagged.select("device_id", "ts", F.to_date("ts").alias("date"),
                          "gpu_temperature", "cpu_temperature", "gpu_load", "board_power_draw",
                          "memory_used", "system_memory_used", "gpu_clock", "memory_clock",
                          *alerts.ALERT_COLUMNS)


def nightly_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Nightly batch: overwrite the four reports and the summary, return the summary."""
    from thermalytics.session import run_folder
    from thermalytics.sinks.reports import write_reports

    return write_reports(_samples(spark, root), run_folder(spark, "nightly-reports"))
