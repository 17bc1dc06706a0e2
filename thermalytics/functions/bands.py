"""Threshold colour bands, as gauge and stat panels colour a value.

A value gets the colour of the highest step at or below it; below the first
step it is green.  A null value has no band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Steps = Sequence[tuple[float, str]]

# Colour steps per use, as (lower bound, colour) in ascending order.
LATEST_GPU_LOAD: Steps = [(70, "yellow"), (90, "red")]
LATEST_POWER: Steps = [(250, "yellow"), (350, "red")]
LATEST_CPU_TEMPERATURE: Steps = [(70, "yellow"), (85, "red")]
GPU_TEMPERATURE: Steps = [(80, "red")]
MEAN_GPU_TEMPERATURE: Steps = [(60, "yellow"), (80, "red")]
MEAN_POWER: Steps = [(200, "yellow"), (300, "red")]
MEAN_GPU_LOAD: Steps = [(50, "yellow"), (80, "red")]
PERCENT_IDLE: Steps = [(20, "yellow"), (70, "red")]
PERCENT_UNDER_LOAD: Steps = [(10, "yellow"), (30, "red")]
HOT_SPOT: Steps = [(70, "yellow"), (90, "red")]


def band(value: Column, steps: Steps, base: str = "green") -> Column:
    """Colour of the highest step at or below ``value``."""
    out = F.when(value.isNotNull(), F.lit(base))
    for bound, colour in steps:
        out = F.when(value >= F.lit(float(bound)), F.lit(colour)).otherwise(out)
    return out


def band_by_key(key: Column, value: Column, steps_by_key: dict[str, Steps]) -> Column:
    """Band with steps chosen by a key column, e.g. the field of a series."""
    out = F.lit(None).cast("string")
    for k, steps in steps_by_key.items():
        out = F.when(key == F.lit(k), band(value, steps)).otherwise(out)
    return out
