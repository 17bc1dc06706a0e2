"""Landing scans, the live store's upkeep, live spikes and stored summaries.  All rows and files are made up for the tests."""

import os
import time

import pytest
from pyspark.sql import functions as F

from thermalytics.operators.ledger import file_change_gate, upload_gate
from thermalytics.operators.messages import delivery_check
from thermalytics.operators.points import record_points
from thermalytics.plans import points, topic
from thermalytics.plans.reference import reference_sql
from thermalytics.session import empty_files
from thermalytics.sinks.live_store import LiveStore
from thermalytics.sinks.summaries import read_summaries, renew_summaries
from thermalytics.sources.archive import read_any_records
from thermalytics.sources.landing import scan_landing
from thermalytics.streaming.live import (
    WINDOW_KEY,
    flagged_history,
    read_keyed,
    repair_windows,
    run_live_job,
)
from thermalytics.streaming.spikes import spike_stream, spikes_so_far

from .compare import assert_same, duck
from .helpers import at


def test_scans_of_a_folder(spark, tmp_path):
    folder, scans = tmp_path / "files", str(tmp_path / "scans")
    for name, text in (("device_id=a/log 1+2 50%.txt", "x"), ("device_id=b/ü.txt", "y")):
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_text(text)
    status = lambda: {r.path: r.status for r in scan_landing(spark, str(folder), scans).collect()}
    assert status() == {"device_id=a/log 1+2 50%.txt": "new", "device_id=b/ü.txt": "new"}
    (folder / "device_id=b/ü.txt").write_text("z")
    os.utime(folder / "device_id=a/log 1+2 50%.txt", (1, 1))
    (folder / "new.txt").write_text("")
    assert status() == {"device_id=a/log 1+2 50%.txt": "unchanged", "device_id=b/ü.txt": "changed", "new.txt": "new"}
    scan = scan_landing(spark, str(folder), scans)
    assert {r.status for r in scan.collect()} == {"unchanged"}
    runs = scan.select("path", "content_md5", F.lit(at(0)).alias("processed_at")).where("path <> 'new.txt'")
    assert [r.path for r in file_change_gate(scan, runs, min_bytes=0).collect()] == ["new.txt"]
    assert {tuple(r) for r in upload_gate(scan, runs, "2100-01-01 00:00:00").collect()} == {
        ("new.txt", "new"), ("device_id=a/log 1+2 50%.txt", "stale"), ("device_id=b/ü.txt", "stale")}


def test_listing_takes_no_process_for_each_file(spark, tmp_path):
    for number in range(2000):
        (tmp_path / f"folder {number % 3}").mkdir(exist_ok=True)
        (tmp_path / f"folder {number % 3}" / f"{number}.txt").write_bytes(b"" if number == 7 else b"x")
    began = time.monotonic()
    found = empty_files(spark, str(tmp_path), "*.txt*")
    assert [path for path, _ in found] == ["folder 1/7.txt"] and time.monotonic() - began < 4



def batch(spark, *rows):
    full = [("gpu_metrics", d, "f", at(s), float(v), a) for d, s, v, a in rows]
    return spark.createDataFrame(full, "measurement string, device_id string, field string, ts timestamp, value double, arrival long")


def values(frame):
    return sorted((r.device_id or "", (r.ts - at(0)).total_seconds(), r.value) for r in frame.collect())


def test_store_keeps_one_row_for_each_point(spark, tmp_path):
    store = LiveStore(spark, str(tmp_path / "store"))
    assert store.points() is None
    store.upkeep()
    store.load(batch(spark, ("a", 0, 1, 1), ("a", 86400, 2, 2), (None, 0, 3, 3)), "s", 0)
    store.load(batch(spark, ("a", 0, 9, 0), ("a", 86400, 5, 4)), "s", 1)
    store.load(batch(spark, ("a", 0, 7, 99)), "s", 1)  # a repeated micro-batch
    expected = [("", 0, 3), ("a", 0, 1), ("a", 86400, 5)]
    assert store.stored().count() == 5 and values(store.points()) == expected
    store.upkeep()
    assert values(store.stored()) == expected
    store.load(batch(spark, ("a", 0, 6, 9)), "s", 2)
    assert values(LiveStore(spark, store.path).points()) == [("", 0, 3), ("a", 0, 6), ("a", 86400, 5)]
    day = str(at(86400).date())
    assert values(store.points(first_day=day)) == [("a", 86400, 5)]
    assert len(store.stored(day, day).inputFiles()) < len(store.stored().inputFiles())


def test_upkeep_that_breaks_off_loses_nothing(spark, tmp_path, monkeypatch):
    store = LiveStore(spark, str(tmp_path / "store"))
    store.load(batch(spark, ("a", 0, 1, 1)), "s", 0)
    store.load(batch(spark, ("a", 0, 2, 2)), "s", 1)
    with monkeypatch.context() as broken:
        broken.setattr(store, "_publish", lambda change: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upkeep()
    assert store.stored().count() == 2 and values(store.points()) == [("a", 0, 2)]
    for _ in range(3):
        store.load(batch(spark, ("a", 1, 1, 1)), "t", _)
        store.upkeep()
    assert values(store.stored()) == [("a", 0, 2), ("a", 1, 1)]


def cut_topic(spark, root, folder, n=4):
    """The stored topic in files that follow each other by time of receipt."""
    messages = spark.read.parquet(f"{root}/sensor_messages.parquet")
    bounds = messages.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.001)
    part = sum((F.unix_micros("timestamp") > b).cast("int") for b in bounds)
    for i in range(n):
        messages.where(part == i).coalesce(1).write.parquet(f"{folder}/{i}")
    return messages.schema


SERIES = """SELECT device_id, field, count(*) AS stored_points, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(value, ts) AS last_value, avg(value) AS mean_value FROM ({}) GROUP BY ALL"""
SPIKES = """SELECT partition, "offset", device_id, ts, gpu_temperature, prev_gpu_temp, gpu_temperature - prev_gpu_temp AS gpu_temp_change,
    cpu_temperature, prev_cpu_temp, cpu_temperature - prev_cpu_temp AS cpu_temp_change FROM (
    SELECT *, lag(gpu_temperature) OVER w AS prev_gpu_temp, lag(cpu_temperature) OVER w AS prev_cpu_temp FROM ({})
    WHERE status = 'ok' AND broker_timestamp <= ts + INTERVAL 1 MINUTE
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, partition, "offset"))
    WHERE gpu_temperature - prev_gpu_temp > 5 OR cpu_temperature - prev_cpu_temp > 5"""


def test_spikes_across_batches_and_a_restart(spark, sf0001, tmp_path):
    schema = cut_topic(spark, sf0001, tmp_path / "topic")
    out = str(tmp_path / "out")
    for until in (1, 3):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic/[0-{until}]")
        spike_stream(stream, out, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(f"{out}/spikes").select("batch").distinct().count() > 1
    assert_same(spikes_so_far(spark, out), duck(sf0001, SPIKES.format(reference_sql("decode_messages"))))
    late = spark.read.parquet(f"{out}/late")
    assert late.count() == 4
    decoded = duck(sf0001, f"""SELECT count(*) AS n, count_if(broker_timestamp > ts + INTERVAL 1 MINUTE) AS late
                           FROM ({reference_sql("decode_messages")}) WHERE status = 'ok'""")
    assert tuple(late.agg(F.sum("messages"), F.sum("late_messages")).first()) == tuple(decoded.iloc[0])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentiles_from_summaries(spark, request, which):
    root = request.getfixturevalue(which)
    current = duck(root, """SELECT device_id, field, ts, arg_max(value, write_seq) AS value FROM metric_points
                   WHERE measurement = 'gpu_metrics' GROUP BY ALL HAVING isfinite(arg_max(value, write_seq))""")
    expected = {}
    for days in (7, 30, 90):
        end = current.ts.dt.tz_localize(None) if current.ts.dt.tz else current.ts
        inside = current[(end >= at(0).__class__(2024, 4, 1) - (at(86400) - at(0)) * days) & (end < at(0).__class__(2024, 4, 1))]
        for key, group in inside.groupby(["device_id", "field"]):
            expected[*key, days] = sorted(group.value)
    found = points.percentile_history_job(spark, root).collect()
    assert {(r.device_id, r.field, r.days) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        held = expected[r.device_id, r.field, r.days]
        assert (r.points, r.min_value, r.max_value) == (len(held), held[0], held[-1])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(held) if v == value]
            assert min(abs(i - q * (len(held) - 1)) for i in ranks) <= 0.01 * len(held) + 1


def test_only_days_with_later_writes_are_summarised_again(spark, tmp_path):
    path = str(tmp_path / "summaries")
    first = batch(spark, ("a", 0, 1, 1), ("a", 86400, 2, 2)).withColumnRenamed("arrival", "write_seq")
    assert len(renew_summaries(spark, first, path)) == 2
    assert renew_summaries(spark, first, path) == []
    later = first.union(batch(spark, ("a", 0, 5, 3)))
    assert renew_summaries(spark, later, path) == [at(0).date()]
    assert sorted((r.points, r.max_value) for r in read_summaries(spark, path).collect()) == [(1, 2), (1, 5)]


WINDOWS = """SELECT device_id, time_bucket(INTERVAL 30 SECOND, ts) AS window_start, time_bucket(INTERVAL 30 SECOND, ts) + INTERVAL 30 SECOND AS window_end,
    avg(gpu_temperature) AS avg_gpu_temp, max(gpu_temperature) AS max_gpu_temp, min(gpu_temperature) AS min_gpu_temp,
    avg(hot_spot) AS avg_hot_spot, max(hot_spot) AS max_hot_spot, avg(cpu_temperature) AS avg_cpu_temp, max(cpu_temperature) AS max_cpu_temp,
    avg(gpu_load) AS avg_gpu_load, max(gpu_load) AS max_gpu_load, avg(board_power_draw) AS avg_power_draw,
    max(board_power_draw) AS max_power_draw, min(board_power_draw) AS min_power_draw, avg(memory_used) AS avg_memory_used,
    max(memory_used) AS max_memory_used, avg(system_memory_used) AS avg_system_memory, max(system_memory_used) AS max_system_memory,
    avg(gpu_clock) AS avg_gpu_clock, avg(memory_clock) AS avg_memory_clock, count(*) AS record_count
    FROM ({}) WHERE status = 'ok' GROUP BY ALL"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repaired_windows_lack_nothing(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(topic.window_repair_job(spark, root).drop("repaired"), duck(root, WINDOWS.format(reference_sql("decode_messages"))))


def test_only_incomplete_windows_are_repaired(spark, sf0001, tmp_path):
    schema, out = cut_topic(spark, sf0001, tmp_path / "topic"), str(tmp_path / "live")
    early = spark.read.schema(schema).parquet(f"{tmp_path}/topic/0").where("key is not null").limit(20)
    early.withColumn("offset", F.col("offset") + 10**9).coalesce(1).write.parquet(f"{tmp_path}/topic/late")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic/*")
    run_live_job(stream, out, extra=["hot_spot"])
    history = spark.read.parquet(f"{out}/history")
    lost = history.count() - read_keyed(spark, f"{out}/windows", WINDOW_KEY).agg(F.sum("record_count")).first()[0]
    changed = repair_windows(spark, history, f"{out}/windows", f"{out}/first")
    assert lost > 0 and 0 < changed.count() <= lost
    assert repair_windows(spark, history, f"{out}/windows", f"{out}/second").count() == 0
    assert read_keyed(spark, f"{out}/windows", WINDOW_KEY).agg(F.sum("record_count")).first()[0] == history.count()


def test_delivery_check_reads_the_messages_once(spark, tmp_path):
    value = '{"timestamp": "2024-03-01T10:00:00", "GPU Temperature": 50.0}'
    (spark.createDataFrame([("d", value, 0, 1), ("d", value, 0, 2), ("d", "{", 0, 3)], "key string, value string, partition int, offset long")
     .selectExpr("cast(key as binary) key", "cast(value as binary) value", "partition", "offset", "timestamp '2024-03-01' timestamp")
     .write.parquet(f"{tmp_path}/topic"))
    messages = spark.read.parquet(f"{tmp_path}/topic")
    history = spark.createDataFrame([], flagged_history(messages).schema)
    found = delivery_check(messages, {"gpu_temperature": "temp", "gpu_load": "load"}, history, None)
    assert [tuple(r) for r in found.collect()] == [("d", 3, 1, 0, 1, 0, False)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_archives_in_both_layouts_with_unknown_sensors(spark, tmp_path):
    records = ['{"Date":"2024-03-01 10:00:00","New Sensor":7,"Text":"12","None":null}', '{"Date":"bad","New Sensor":8}']
    for layout, text in (("array", f"[{records[0]},\n {records[1]}]"), ("lines", "\n".join(records) + "\n")):
        folder = tmp_path / layout / "file_path=device_id%3Da%2Flog.txt"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(text)
        found = read_any_records(spark, str(tmp_path / layout), layout)
        assert found.count() == 2
        point, = record_points(found).collect()
        assert (point.device_id, point.field, point.value, point.source.record_no) == ("a", "new_sensor", 7, 0)


def test_record_points_read_path_and_date_once_a_record(spark):
    records = spark.sql("""SELECT 'device_id=a/x' AS file_path, 0 AS record_no,
                           from_json('{"Date": "2024-03-01 10:00:00", "Load": 7}', 'map<string, variant>') AS record FROM range(1)""")
    points = record_points(records)
    for_each_cell, _, _ = points._jdf.queryExecution().analyzed().toString().partition("Generate explode")
    assert "device_id=" not in for_each_cell and "yyyy-MM-dd" not in for_each_cell
    assert [(p.device_id, p.field, p.value) for p in points.collect()] == [("a", "load", 7)]
