"""Forecast accuracy on held-out time and throttling episodes against a
brute-force scan; the samples are built here."""

import datetime as dt
import math

import pytest

from thermalytics.operators.forecast import (
    forecast_temperature,
    minute_features,
    recent_features,
    temperature_forecast,
)
from thermalytics.operators.throttling import throttling_episodes

from .helpers import samples

T0 = dt.datetime(2024, 3, 1)


def test_forecast_recovers_linear_relation(spark):
    rows = []
    for i in range(6000):
        load = float((i * 7) % 101)
        power = float(50 + (i * 13) % 300)
        temp = 30.0 + 0.2 * load + 0.05 * power + 0.5 * math.sin(i)
        rows.append({"seq": i, "ts": T0 + dt.timedelta(seconds=10 * i), "gpu_load": load,
                     "board_power_draw": power, "gpu_temperature": temp})
    out = temperature_forecast(samples(spark, rows)).collect()[0]
    assert out.coef_load == pytest.approx(0.2, abs=0.02)
    assert out.coef_power == pytest.approx(0.05, abs=0.01)
    assert out.test_minutes > 0 and out.mae < out.baseline_mae / 3


def test_forecast_from_earlier_minutes_beats_the_last_value(spark):
    rows = []
    for i in range(600):
        before = [((i - k) * 37) % 101 for k in range(1, 6)]
        rows.append({"seq": i, "ts": T0 + dt.timedelta(minutes=i), "gpu_load": float((i * 37) % 101),
                     "board_power_draw": float(50 + (i * 91) % 200), "gpu_temperature": 30.0 + 0.5 * sum(before) / 5})
    out = forecast_temperature(recent_features(minute_features(samples(spark, rows)))).collect()
    truth = {r["ts"]: r["gpu_temperature"] for r in rows}
    measured = [r for r in out if r.gpu_temperature is not None]
    error = sum(abs(r.predicted_gpu_temperature - truth[r.ts]) for r in measured)
    last_value = sum(abs(truth[r.ts - dt.timedelta(minutes=1)] - truth[r.ts]) for r in measured)
    assert 100 < len(measured) < 130 and error < last_value / 5
    assert len(out) == len(measured) + 5  # the minutes to come


def test_an_episode_across_midnight_is_one(spark):
    start = T0 - dt.timedelta(seconds=50)
    rows = []
    for i in range(400):
        hot = i < 100 or 200 <= i < 220
        rows.append({"seq": i, "ts": start + dt.timedelta(seconds=i), "gpu_load": 90.0, "gpu_temperature": 88.0,
                     "gpu_clock": 1500.0 if hot else 2000.0, "board_power_draw": 250.0})
    got = throttling_episodes(samples(spark, rows)).orderBy("started_at").collect()
    assert [(r.started_at, r.duration_s, r.samples) for r in got] == [
        (start, 99, 100), (start + dt.timedelta(seconds=200), 19, 20)]


def test_throttling_episodes_match_brute_force(spark):
    rows = []
    for i in range(400):
        busy = 100 <= i < 130 or 200 <= i < 205 or 300 <= i < 360
        hot = busy and not (210 <= i)
        rows.append({"seq": i, "ts": T0 + dt.timedelta(seconds=i), "gpu_load": 90.0 if busy or i % 2 else 20.0,
                     "gpu_clock": 1500.0 if hot else 2000.0, "gpu_temperature": 88.0 if hot else 70.0,
                     "board_power_draw": 250.0})
    got = throttling_episodes(samples(spark, rows)).orderBy("started_at").collect()
    # Brute force: consecutive hot samples, gaps up to 30 s joined.
    hits = [r for r in rows if r["gpu_load"] >= 70 and r["gpu_temperature"] > 85 and r["gpu_clock"] <= 1800]
    episodes, cur = [], []
    for r in hits:
        if cur and (r["ts"] - cur[-1]["ts"]).total_seconds() >= 30:
            episodes.append(cur)
            cur = []
        cur.append(r)
    if cur:
        episodes.append(cur)
    assert [(g.started_at, g.samples) for g in got] == [(e[0]["ts"], len(e)) for e in episodes]
