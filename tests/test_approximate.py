"""Queries without reference SQL: approximate percentiles are checked by rank
against the data, published messages by round trip."""

import json
import math
import os

import duckdb
import pytest

from thermalytics.plans import history, points, topic

EXACT_COLUMNS_SKIP = {"p95_gpu_load"}


def _ranks(sorted_vals, v):
    """0-based positions that value v occupies in the sorted list."""
    lo = sum(1 for x in sorted_vals if x < v)
    hi = sum(1 for x in sorted_vals if x <= v) - 1
    return lo, hi


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_p95_is_within_rank_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    approx = {(r.device_id, r.date): r for r in history.daily_statistics_approx(spark, root).collect()}
    exact = {(r.device_id, r.date): r for r in history.daily_statistics(spark, root).collect()}
    assert approx.keys() == exact.keys()
    loads = duckdb.sql(f"""
        SELECT device_id, CAST(try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS DATE) AS d, list(gpu_load ORDER BY gpu_load)
        FROM '{os.path.join(root, 'gpu_samples.parquet')}'
        WHERE try_strptime(ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND gpu_load IS NOT NULL AND NOT isnan(gpu_load)
        GROUP BY ALL""").fetchall()
    by_key = {(d, day): vals for d, day, vals in loads}
    for key, row in approx.items():
        for col in row.__fields__:
            if col not in EXACT_COLUMNS_SKIP:
                a, e = row[col], exact[key][col]
                assert a == e or (isinstance(a, float) and math.isclose(a, e, rel_tol=1e-9)), (key, col)
        vals = by_key.get(key)
        if not vals:
            assert row.p95_gpu_load is None
            continue
        n = len(vals)
        lo, hi = _ranks(vals, row.p95_gpu_load)
        target = math.ceil(0.95 * n) - 1
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, row.p95_gpu_load)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentile_table_approx_within_rank_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    got = points.percentile_table_approx(spark, root).collect()
    exact = {(r.device_id, r.field, r.stat): r.value for r in points.percentile_table(spark, root).collect()}
    assert {(r.device_id, r.field, r.stat) for r in got} == set(exact)
    series = duckdb.sql(f"""
        SELECT device_id, field, list(value ORDER BY value) FROM (
          SELECT device_id, field, ts, arg_max(value, write_seq) AS value
          FROM '{os.path.join(root, 'metric_points.parquet')}' GROUP BY measurement, device_id, field, ts)
        GROUP BY ALL""").fetchall()
    vals = {(d, f): v for d, f, v in series}
    qs = {"P50 (Median)": 0.5, "P95": 0.95, "P99": 0.99}
    for r in got:
        if r.stat not in qs:
            assert r.value == pytest.approx(exact[(r.device_id, r.field, r.stat)])
            continue
        s = vals[(r.device_id, r.field)]
        n = len(s)
        assert r.value in s
        lo, hi = _ranks(s, r.value)
        target = qs[r.stat] * (n - 1)
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, target)


def test_published_messages_round_trip_history(spark, odd):
    msgs = topic.publish_samples(spark, odd).collect()
    rows = duckdb.sql(f"""
        SELECT device_id, seq, ts, gpu_temperature, gpu_load FROM '{os.path.join(odd, 'gpu_samples.parquet')}'
        WHERE try_strptime(ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL""").fetchall()

    def clean(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else x

    expected = sorted((d, s, t, clean(g), clean(ld)) for d, s, t, g, ld in rows)
    got = []
    for m in msgs:
        body = json.loads(m.msg_value)
        assert body["Date"] == body["timestamp"].replace("T", " ")
        got.append((m.msg_key, m.seq, body["timestamp"], body["GPU Temperature"], body["GPU Load"]))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
