"""Signs of hardware wear: how readings under load change from day to day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEAR_FIELDS = ("gpu_temperature", "board_power_draw", "fan_1_speed_rpm", "fan_2_speed_rpm")


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def hardware_wear(writes: DataFrame, fields: Sequence[str] = WEAR_FIELDS, load_field: str = "gpu_load",
                  busy_load: float = 70.0) -> DataFrame:
    """Per device and field the mean under load and its trend, from raw point writes.

    A second counts when the device's load is at least ``busy_load``.  The trend
    is the least-squares slope through the daily means, per 30 days; it is null
    for a single day.  The latest write of each second is found in the same
    aggregation that brings load and readings together, so there is one large
    shuffle, keyed by device and second.
    """
    wanted = [load_field, *fields]
    latest = [F.max_by("value", F.when(F.col("field") == name, F.col("write_seq"))).alias(name) for name in wanted]
    seconds = writes.where(F.col("field").isin(wanted)).groupBy("device_id", "ts").agg(*latest)
    busy = seconds.where(_finite(F.col(load_field)) & (F.col(load_field) >= busy_load))
    points = busy.select("device_id", F.to_date("ts").alias("date"), *fields).unpivot(
        ["device_id", "date"], list(fields), "field", "value").where(_finite(F.col("value")))
    days = points.groupBy("device_id", "field", "date").agg(F.avg("value").alias("value"))
    return days.groupBy("device_id", "field").agg(
        F.count(F.lit(1)).alias("days"), F.avg("value").alias("mean_value"),
        (F.regr_slope("value", F.unix_date("date").cast("double")) * 30).alias("change_per_30_days"))
