"""Per-sample alert flags.

A rule is any boolean column; a null reading never raises an alert, so flags
are never null.  Readings must already have NaN turned into null (Spark orders
NaN above every number).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The live job's four alerts as (column, reading, strict lower limit).
DEFAULT_LIMITS: list[tuple[str, str, float]] = [
    ("high_temp_alert", "gpu_temperature", 85.0),
    ("high_cpu_temp_alert", "cpu_temperature", 80.0),
    ("high_power_alert", "board_power_draw", 300.0),
    ("high_load_alert", "gpu_load", 95.0),
]
ALERT_COLUMNS: list[str] = [name for name, _, _ in DEFAULT_LIMITS]


def default_rules() -> dict[str, Column]:
    return {name: F.col(reading) > limit for name, reading, limit in DEFAULT_LIMITS}


def critical_rule() -> Column:
    """GPU above 90 degrees or board power above 350 W."""
    return (F.col("gpu_temperature") > 90) | (F.col("board_power_draw") > 350)


def never_null(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def flag_anomalies(samples: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Add one boolean column per rule (default: the four live-job alerts)."""
    rules = default_rules() if rules is None else rules
    return samples.withColumns({name: never_null(rule) for name, rule in rules.items()})


def critical_alerts(samples: DataFrame) -> DataFrame:
    """Add ``critical_alert``: GPU temperature > 90 or board power > 350."""
    return samples.withColumn("critical_alert", never_null(critical_rule()))
