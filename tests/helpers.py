"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from thermalytics.catalog import READING_COLUMNS

SAMPLE_SCHEMA = ("device_id string, session_id string, seq long, ts timestamp, "
                 + ", ".join(f"{c} double" for c in READING_COLUMNS))
POINT_SCHEMA = "measurement string, device_id string, field string, ts timestamp, value double, write_seq long"

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def samples(spark, rows: list[dict]):
    """Wide samples; unspecified columns are null, ``ts`` defaults to one per second."""
    full = []
    for i, r in enumerate(rows):
        base = {"device_id": "dev-a", "session_id": "s1", "seq": i, "ts": at(i)}
        base.update({c: None for c in READING_COLUMNS})
        base.update(r)
        full.append(tuple(base[k] for k in ["device_id", "session_id", "seq", "ts", *READING_COLUMNS]))
    return spark.createDataFrame(full, SAMPLE_SCHEMA)


def points(spark, field: str, values: list[float], device: str = "dev-a", start: float = 0.0):
    rows = [("gpu_metrics", device, field, at(start + i), float(v), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, POINT_SCHEMA)
