"""Edge vectors for the operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermalytics.operators import alerts, health, ledger, reports, series, sessions, spikes, windows
from thermalytics.sources.points import time_range

from .helpers import at, points, samples


def test_alert_flags_are_strict_and_never_null(spark):
    df = samples(spark, [{"gpu_temperature": 85.0}, {"gpu_temperature": 85.25}, {}])
    got = [r.high_temp_alert for r in alerts.flag_anomalies(df).orderBy("seq").collect()]
    assert got == [False, True, False]


def test_critical_alert_compound_rule(spark):
    df = samples(spark, [{"board_power_draw": 351.0}, {"board_power_draw": 100.0},
                         {"gpu_temperature": 90.0, "board_power_draw": 350.0}])
    got = [r.critical_alert for r in alerts.critical_alerts(df).orderBy("seq").collect()]
    assert got == [True, False, False]


def test_spikes_only_strict_rises(spark):
    temps = [50.0, 55.0, 61.0, 40.0, None, 70.0]
    df = samples(spark, [{"gpu_temperature": t, "cpu_temperature": 40.0} for t in temps])
    got = spikes.temperature_spikes(df, threshold=5.0).collect()
    assert [(r.gpu_temperature, r.prev_gpu_temp) for r in got] == [(61.0, 55.0)]


def test_spikes_carry_across_empty_days_and_respect_gap(spark):
    day = 86400
    df = samples(spark, [{"gpu_temperature": 50.0, "ts": at(0)},
                         {"gpu_temperature": 60.0, "ts": at(2 * day)}])
    assert spikes.temperature_spikes(df, threshold=5.0).count() == 1
    assert spikes.temperature_spikes(df, threshold=5.0, max_gap="1 HOUR").count() == 0


def test_spikes_match_plain_window_on_many_days(spark):
    """The per-day split gives the same previous row as one window per device."""
    from pyspark.sql import Window

    rows = [{"device_id": f"d{i % 3}", "seq": i, "ts": at(i * 5000),
             "gpu_temperature": float((i * 37) % 23), "cpu_temperature": float((i * 11) % 17)}
            for i in range(400)]
    df = samples(spark, rows)
    got = spikes.with_previous(df, ["gpu_temperature"]).select("seq", "prev_gpu_temperature")
    w = Window.partitionBy("device_id").orderBy("ts", "seq")
    plain = df.select("seq", F.lag("gpu_temperature").over(w).alias("prev_gpu_temperature"))
    assert sorted(got.collect()) == sorted(plain.collect())


def test_daily_stddev_null_for_one_sample(spark):
    df = samples(spark, [{"gpu_temperature": 50.0}])
    row = reports.daily_statistics(df).collect()[0]
    assert row.stddev_gpu_temp is None and row.record_count == 1


@pytest.mark.parametrize("mode,expected", [("zero", 0.8572), ("pairwise", 0.9631)])
def test_correlation_null_modes(spark, mode, expected):
    xs, ys = [1.0, 2.0, 3.0, 4.0], [2.0, None, 5.0, 9.0]
    df = samples(spark, [{"gpu_temperature": x, "cpu_temperature": y} for x, y in zip(xs, ys)])
    out = reports.metric_correlations(df, ["gpu_temperature", "cpu_temperature"], nulls=mode)
    got = {(r.metric1, r.metric2): r.correlation for r in out.collect()}
    assert got[("gpu_temperature", "cpu_temperature")] == pytest.approx(expected, abs=1e-4)
    assert got[("cpu_temperature", "gpu_temperature")] == got[("gpu_temperature", "cpu_temperature")]


def test_correlation_constant_column_is_null(spark):
    df = samples(spark, [{"gpu_temperature": float(x), "gpu_load": 7.0} for x in range(5)])
    out = reports.metric_correlations(df, ["gpu_temperature", "gpu_load"])
    assert all(r.correlation is None for r in out.collect())


def test_session_scenarios(spark):
    rows = []
    for sid, loads in [("a", [0, 0, 0, 40]), ("b", [30, 30]), ("c", [0, 0]), ("d", [None])]:
        rows += [{"session_id": sid, "gpu_load": None if v is None else float(v)} for v in loads]
    got = {r.session_id: r.scenario for r in sessions.classify_sessions(samples(spark, rows)).collect()}
    assert got == {"a": "gaming", "b": "idle", "c": "unknown", "d": "unknown"}


def test_workload_profiles_first_match(spark):
    means = {"a": (40, 55, 120), "b": (70, 72, 220), "c": (80, 70, 250), "d": (5, 35, 50)}
    rows = [{"session_id": s, "gpu_load": float(l), "gpu_temperature": float(t),
             "board_power_draw": float(p)} for s, (l, t, p) in means.items()]
    got = {r.session_id: r.profile for r in sessions.workload_profiles(samples(spark, rows)).collect()}
    assert got == {"a": "esports", "b": "streaming", "c": "aaa", "d": "other"}


def test_energy_cost(spark):
    row = health.energy_cost(samples(spark, [{"board_power_draw": 150.0}])).collect()[0]
    assert row.daily_kwh == pytest.approx(3.6) and row.daily_cost == pytest.approx(0.432)


def test_downsample_window_end_and_stop(spark):
    pts = spark.createDataFrame(
        [("gpu_metrics", "d", "f", dt.datetime(2024, 1, 1, 0, 0, 0), 10.0, 1),
         ("gpu_metrics", "d", "f", dt.datetime(2024, 1, 1, 0, 0, 59), 20.0, 2),
         ("gpu_metrics", "d", "f", dt.datetime(2024, 1, 1, 0, 1, 0), 30.0, 3)],
        "measurement string, device_id string, field string, ts timestamp, value double, write_seq long")
    got = series.downsample(pts, "1 minute", stop="2024-01-01 00:01:30").orderBy("ts").collect()
    assert [(r.ts, r.value) for r in got] == [
        (dt.datetime(2024, 1, 1, 0, 1, 0), 15.0), (dt.datetime(2024, 1, 1, 0, 1, 30), 30.0)]


def test_exact_percentiles_interpolate(spark):
    out = series.percentile_table(points(spark, "gpu_temperature", [1, 2, 3, 4]))
    got = {r.stat: r.value for r in out.collect()}
    assert got["P50 (Median)"] == pytest.approx(2.5) and got["P95"] == pytest.approx(3.85)


def test_cumulative_histogram_bins(spark):
    out = series.cumulative_histogram(points(spark, "gpu_temperature", [29, 30, 31, 95]),
                                      {"gpu_temperature": [30, 35, 90]})
    got = [(r.le, r.cumulative_count, r.bin_count) for r in out.orderBy("le").collect()]
    assert got == [(30.0, 2, 2), (35.0, 3, 1), (90.0, 3, 0)]


def test_value_histogram_buckets(spark):
    out = series.value_histogram(points(spark, "gpu_load", [0, 4.75, 5, 100]), {"gpu_load": 5.0})
    assert {r.bucket: r["count"] for r in out.collect()} == {0.0: 2, 5.0: 1, 100.0: 1}


def test_duty_cycle_shares(spark):
    row = series.duty_cycle(points(spark, "gpu_load", [0, 10, 69, 70])).collect()[0]
    assert (row.pct_idle, row.pct_medium, row.pct_under_load) == (25.0, 50.0, 25.0)


def test_time_range_is_half_open(spark):
    pts = points(spark, "f", [1, 2])
    got = time_range(pts, at(0), at(1)).collect()
    assert [r.value for r in got] == [1.0]


def test_series_head_keeps_first_n(spark):
    out = series.series_head(points(spark, "f", list(range(250))), 100)
    got = out.orderBy("n").collect()
    assert len(got) == 100 and got[0].value == 0.0 and got[-1].value == 99.0


def test_change_gate_size_rule(spark):
    mib = 5 * 1024 * 1024
    files = spark.createDataFrame(
        [("a", mib, "new-a", at(0)), ("b", mib - 1, "new-b", at(0)), ("c", 6 * 1024 * 1024, "same", at(0))],
        "path string, size_bytes long, content_md5 string, modified_at timestamp")
    runs = spark.createDataFrame(
        [(p, "old", at(-60), "k", 1, None) for p in ("a", "b")] + [("c", "same", at(-60), "k", 1, None)],
        "path string, content_md5 string, processed_at timestamp, s3_key string, records long, scenario string")
    assert [r.path for r in ledger.file_change_gate(files, runs).collect()] == ["a"]


def test_sustained_alert_fires_once_per_run(spark):
    last = [86, 86, 85, 86, 86, 86]
    df = samples(spark, [{"gpu_temperature": float(v), "ts": at(30 * i)} for i, v in enumerate(last)])
    got = windows.sustained_alerts(df).collect()
    assert [(r.run_start, r.fired_at) for r in got] == [(at(90), at(180))]


def test_sustained_alert_empty_window_breaks_run(spark):
    ts = [0, 30, 90, 120, 150]
    df = samples(spark, [{"gpu_temperature": 90.0, "ts": at(t)} for t in ts])
    got = windows.sustained_alerts(df).collect()
    assert [(r.run_start, r.fired_at) for r in got] == [(at(90), at(180))]


def test_downsample_can_keep_empty_windows(spark):
    pts = spark.createDataFrame(
        [("gpu_metrics", "d", "f", dt.datetime(2024, 1, 1, 0, 0, 10), 10.0, 1),
         ("gpu_metrics", "d", "f", dt.datetime(2024, 1, 1, 0, 2, 0), 30.0, 2)],
        "measurement string, device_id string, field string, ts timestamp, value double, write_seq long")
    got = series.downsample(pts, "1 minute", create_empty=True, start="2024-01-01 00:00:00",
                            stop="2024-01-01 00:03:00").orderBy("ts").collect()
    assert [(r.ts.minute, r.value) for r in got] == [(1, 10.0), (2, None), (3, 30.0)]


def test_assign_event_time_modes(spark):
    from thermalytics.functions.times import assign_event_time

    df = spark.createDataFrame([("2024-03-01 10:00:00",), ("not a date",)], "Date string")
    assert assign_event_time(df).count() == 1
    assert assign_event_time(df, on_bad="keep").count() == 2
    fb = assign_event_time(df, on_bad="fallback", fallback="2024-01-01 00:00:00").orderBy("ts").collect()
    assert fb[0].ts == dt.datetime(2024, 1, 1)
    shifted = assign_event_time(df, tz="Europe/Berlin").collect()[0]
    assert shifted.ts == dt.datetime(2024, 3, 1, 9, 0, 0)


def test_compare_seasons(spark):
    rows = [{"gpu_temperature": float(t), "ts": d} for t, d in
            [(50, dt.datetime(2023, 12, 5)), (52, dt.datetime(2024, 2, 20)), (60, dt.datetime(2024, 3, 2))]]
    out = health.compare_periods(samples(spark, rows), "season").orderBy("period_start").collect()
    assert [(r.season, r.period_start) for r in out] == [("winter", dt.date(2023, 12, 1)), ("spring", dt.date(2024, 3, 1))]
    assert out[1].change_max == pytest.approx(8.0)


def test_series_mean(spark):
    row = series.series_mean(points(spark, "gpu_load", [10, 20, 60])).collect()[0]
    assert (row.points, row.mean) == (3, 30.0)
