"""Energy that devices used, from their power readings and the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.functions.numbers import finite_or_null
from thermalytics.functions.times import seconds_between
from thermalytics.operators.spikes import with_previous


def energy_used(samples: DataFrame, price: float = 0.12, longest_gap: int = 60) -> DataFrame:
    """Per device and UTC day: measured_hours, kwh and cost at ``price`` per kWh.

    A reading holds until the device's next one.  If that is more than ``longest_gap``
    seconds away, the device counts as off in between.  A stretch over midnight is split.
    """
    read = samples.withColumn("watts", finite_or_null(F.col("board_power_draw"))).where("watts is not null")
    stretch = with_previous(read.select("device_id", "seq", "ts", "watts"), ["watts"])
    counts = F.coalesce(seconds_between(F.col("ts"), F.col("prev_ts")) <= longest_gap, F.lit(False))
    midnight = F.date_trunc("day", "ts")
    hours = [F.when(counts, F.greatest(seconds_between(to, since), F.lit(0.0)) / 3600).otherwise(0.0) for since, to in (
        (F.greatest("prev_ts", midnight), F.col("ts")), (F.col("prev_ts"), F.least(midnight, "ts")))]
    # The part before midnight belongs to the day of the reading before, which has a row of its own.
    parts = F.inline(F.array(*(F.struct(F.to_date(day).alias("date"), part.alias("hours")) for day, part in zip(
        (F.col("ts"), F.coalesce("prev_ts", "ts")), hours, strict=True))))
    used = stretch.select("device_id", "prev_watts", parts).groupBy("device_id", "date").agg(
        F.sum("hours").alias("measured_hours"),
        F.coalesce(F.sum(F.col("hours") * F.col("prev_watts") / 1000), F.lit(0.0)).alias("kwh"))
    return used.withColumn("cost", F.col("kwh") * price)
