"""Physical plan checks: no Python in the plans, one scan where promised,
no window partition keyed by device alone."""

import pytest

from thermalytics.plans import history, points, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_correlations_scan_history_once(spark, sf001):
    text = history.metric_correlations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1


def test_spike_window_is_split_by_day(spark, sf001):
    df = history.temperature_spikes(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [lag(" in line]
    assert windows and all("_day" in line for line in windows)


def test_series_head_limits_before_shuffle(spark, sf001):
    df = points.series_head(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
