"""Health checks, energy and period comparisons over the sample history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermalytics.operators import energy, health
from thermalytics.operators.forecast import forecast_temperature, minute_features, recent_features
from thermalytics.session import run_folder, use_utc
from thermalytics.sources.samples import read_samples

# Cut-over date of the before/after comparison.
CUT_OVER = "2024-02-15 00:00:00"


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_samples(spark, root)


def energy_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean power, energy over 24 hours and its cost."""
    return health.energy_cost(_samples(spark, root), period="day")


def monthly_energy_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean power, energy over a 30-day month and its cost."""
    return health.energy_cost(_samples(spark, root), period="month")


def health_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per device percentiles and warning flags."""
    return health.health_flags(_samples(spark, root))


def tracking_table(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day tracking row."""
    return health.tracking_table(_samples(spark, root))


def compare_months(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of GPU temperature percentiles."""
    return health.compare_months(_samples(spark, root))


def compare_weekday_weekend(spark: SparkSession, root: str) -> DataFrame:
    """Weekday against weekend figures per device."""
    return health.compare_weekday_weekend(_samples(spark, root))


def compare_before_after(spark: SparkSession, root: str) -> DataFrame:
    """GPU temperature percentiles before and after the cut-over date."""
    return health.compare_before_after(_samples(spark, root), CUT_OVER)


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """GPU temperature per device and minute, predicted from the load and power of the minutes before."""
    # One-minute features are a sixtieth of the samples; written once, they are not computed for every use.
    table = run_folder(spark, "forecast-features")
    recent_features(minute_features(_samples(spark, root))).write.parquet(table)
    return forecast_temperature(spark.read.parquet(table))


def fleet_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Devices against their peers: median GPU temperature at idle, medium and heavy load."""
    return health.fleet_comparison(_samples(spark, root))


def throttling_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stretches where a busy GPU's clock drops while temperature or power is at its limit."""
    from thermalytics.operators.throttling import throttling_episodes as episodes

    return episodes(_samples(spark, root))


def compare_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season-over-season change of GPU temperature percentiles per device."""
    return health.compare_periods(_samples(spark, root), "season")


def energy_used(spark: SparkSession, root: str) -> DataFrame:
    """Energy per device and day from every power reading and the time it held."""
    return energy.energy_used(_samples(spark, root))
