"""Point-store upserts: later writes win, replays and reloads change nothing."""

import datetime as dt
import os
import tempfile

from thermalytics.operators.points import resolve_latest
from thermalytics.sinks.compaction import compact_points
from thermalytics.sinks.point_store import latest_by_day, read_store, upsert_points
from thermalytics.sources.points import POINT_KEY, current_points

SCHEMA = "measurement string, device_id string, field string, ts timestamp, value double, write_seq long"
T = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_later_write_wins_and_replay_is_idempotent(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/points"
    first = spark.createDataFrame([("m", "d", "f", T, 1.0, 1)], SCHEMA)
    second = spark.createDataFrame([("m", "d", "f", T, 2.0, 2), ("m", "d", "g", T, 5.0, 3)], SCHEMA)
    upsert_points(spark, first, store)
    upsert_points(spark, second, store)
    upsert_points(spark, second, store)
    upsert_points(spark, first, store)  # an old batch replayed late
    got = sorted((r.field, r.value) for r in read_store(spark, store).collect())
    assert got == [("f", 2.0), ("g", 5.0)]


def test_compaction_keeps_current_points_and_settles(spark, odd):
    writes = spark.read.parquet(os.path.join(odd, "metric_points.parquet"))
    folder = tempfile.mkdtemp(prefix="store-")
    first = compact_points(writes, folder + "/once").collect()
    once = spark.read.parquet(folder + "/once")
    again = compact_points(once, folder + "/twice").collect()
    assert any(r.writes_after < r.writes_before for r in first)
    assert all(r.writes_after == r.writes_before for r in again)
    assert [r.closed for r in sorted(first)].count(False) == 1

    def current(rows):
        return sorted(current_points(rows).collect())

    assert current(once) == current(writes)


def test_equal_orders_do_not_depend_on_the_rows_order(spark):
    writes = [("m", "d", "f", T, 1.0, 1), ("m", "d", "f", T, 2.0, 1)]  # made up
    for rows in (writes, writes[::-1]):
        points = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        assert [r.value for r in resolve_latest(points, ["field"], "write_seq", ["value", "write_seq"]).collect()] == [2.0]


def test_points_of_one_measurement_are_stored_as_any_others(spark):
    # Made up: a null device, repeated and equal writes, and two days.
    writes = [("m", d, "f", T + dt.timedelta(days=day), float(value), order)
              for d in ("d", None) for day in (0, 1) for value, order in ((1, 1), (3, 2), (2, 2))]
    batch = spark.createDataFrame(writes, SCHEMA)
    found = []
    for named in ({}, {"measurement": "m"}):
        store = tempfile.mkdtemp(prefix="store-") + "/points"
        upsert_points(spark, batch.limit(0), store, **named)
        assert read_store(spark, store) is None
        for _ in range(2):
            upsert_points(spark, batch, store, **named)
            rows = read_store(spark, store).select(*batch.columns, "date").collect()
            found.append(sorted(rows, key=str))
    assert len(found[0]) == 4 and {r.value for r in found[0]} == {3.0}
    assert all(rows == found[0] for rows in found)


def test_points_of_one_measurement_are_sorted_once(spark):
    batch = spark.createDataFrame([("m", "d", "f", T, 1.0, 1)], SCHEMA)
    # The store's folders need their rows in this order.
    rows = latest_by_day(batch, "m", POINT_KEY, "write_seq").sortWithinPartitions("measurement", "date")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Sort ["), plan.count("Exchange ")) == (1, 1)
