"""Temperature spikes: rises since a device's previous sample.

A plain ``lag`` over ``partitionBy(device)`` would send all of a device's
history to one task; one busy device can hold a large share of the fleet's rows.
Instead the window runs per device *and day*, which bounds a partition by one
day of samples whatever the data volume, and each day's first sample gets its
predecessor from a small carry table: the last sample of the device's previous
non-empty day.  The carry rows join the same shuffle as the samples (a union,
not a join), so the plan has one large exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalytics.operators.reports import BY_DEVICE

SPIKE_COLUMNS = [
    "seq", "ts", "gpu_temperature", "prev_gpu_temp", "gpu_temp_change",
    "cpu_temperature", "prev_cpu_temp", "cpu_temp_change", "gpu_load", "board_power_draw",
]


def with_previous(samples: DataFrame, cols: Sequence[str], by: Sequence[str] = BY_DEVICE,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_ts`` and ``prev_<c>``: the values of the row just before in
    ``(ts, seq)`` order within each ``by`` group.  Rows without a time are dropped.
    """
    keep = list(dict.fromkeys(["seq", "ts", *cols]))
    rows = (samples.filter(F.col("ts").isNotNull())
            .select(*by, *keep, *[c for c in samples.columns if c not in (*by, *keep)])
            .withColumn("_day", F.to_date("ts"))
            .withColumn("_carry", F.lit(False)))
    carried = ["ts", *cols]

    # Last row of each (group, day), moved to the group's next non-empty day.
    tails = rows.groupBy(*by, "_day").agg(
        F.max_by(F.struct(*carried), F.struct("ts", "seq")).alias("_tail"))
    next_day = F.lead("_day").over(Window.partitionBy(*by).orderBy("_day"))
    carry = (tails.select(*by, next_day.alias("_day"), "_tail.*")
             .filter(F.col("_day").isNotNull())
             .withColumn("_carry", F.lit(True)))

    both = rows.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*by, "_day").orderBy("ts", "seq")
    prev = F.lag(F.struct(*carried)).over(w)
    out = both.withColumn("_prev", prev).filter(~F.col("_carry"))
    return out.select(
        *[c for c in out.columns if not c.startswith("_")],
        *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in carried],
    )


def temperature_spikes(samples: DataFrame, threshold: float = 10.0,
                       by: Sequence[str] = BY_DEVICE, max_gap: str | None = None) -> DataFrame:
    """Rows where GPU or CPU temperature rose by more than ``threshold`` since
    the group's previous sample (strictly; falls are never spikes).

    ``max_gap`` (e.g. ``"1 hour"``) ignores a predecessor further back than
    that; by default any gap counts.  A null on either side gives no change.
    """
    cols = ["gpu_temperature", "cpu_temperature"]
    prev = with_previous(samples.select(*by, "seq", "ts", *cols, "gpu_load", "board_power_draw"),
                         cols, by)
    if max_gap is not None:
        near = F.col("prev_ts") >= F.col("ts") - F.expr(f"INTERVAL {max_gap}")
        prev = prev.withColumns({f"prev_{c}": F.when(near, F.col(f"prev_{c}")) for c in cols})
    prev = prev.withColumns({
        "prev_gpu_temp": F.col("prev_gpu_temperature"),
        "prev_cpu_temp": F.col("prev_cpu_temperature"),
    })
    prev = prev.withColumns({
        "gpu_temp_change": F.col("gpu_temperature") - F.col("prev_gpu_temp"),
        "cpu_temp_change": F.col("cpu_temperature") - F.col("prev_cpu_temp"),
    })
    rise = (F.coalesce(F.col("gpu_temp_change") > threshold, F.lit(False))
            | F.coalesce(F.col("cpu_temp_change") > threshold, F.lit(False)))
    return prev.filter(rise).select(*by, *SPIKE_COLUMNS)
