"""Daily summaries of every series, from which any range of days is answered.

A summary holds a day's count, minimum, maximum and a quantile sketch.  Sketches of
several days merge into the one of the whole range, so a panel over months reads a row
per series and day instead of every point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.functions.numbers import finite_or_null

#: Size of a sketch; ranks are then off by about 0.2 percent, and small days are exact.
SKETCH = 2000
SUMMARY_KEY = ("device_id", "field", "date")


def daily_summaries(points: DataFrame) -> DataFrame:
    """Per series and UTC day: points, min_value, max_value, sketch, and write_seq, the day's last write.

    ``points`` are the store's current ones.  A day whose values are all infinite or
    NaN has a summary without points, which takes the place of an earlier one.
    """
    value = finite_or_null(F.col("value"))
    return points.groupBy("device_id", "field", F.to_date("ts").alias("date")).agg(
        F.count(value).alias("points"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.kll_sketch_agg_double(value, F.lit(SKETCH)).alias("sketch"), F.max("write_seq").alias("write_seq"))


def summarised(summaries: DataFrame, ranges: Sequence[int], now: str, shares: dict[str, float]) -> DataFrame:
    """Per series and number of ``days`` before ``now``: points, min_value, max_value and a quantile for each share.

    ``now`` is the start of a day, which is not part of the ranges.  A summary counts
    in every range that holds its day.
    """
    end = F.lit(now).cast("timestamp").cast("date")
    days = F.explode(F.filter(F.array(*map(F.lit, ranges)), lambda n: F.col("date") >= F.date_sub(end, n)))
    inside = summaries.where((F.col("date") < end) & (F.col("date") >= F.date_sub(end, max(ranges))) & (F.col("points") > 0))
    merged = inside.withColumn("days", days).groupBy("device_id", "field", "days").agg(
        F.sum("points").alias("points"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    return merged.select("device_id", "field", "days", "points", "min_value", "max_value", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()))
