"""Streams over file sources: restarts, late data, and batch parity.

Messages here are made up for the tests, in the broker's record shape.
"""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from thermalytics.operators import messages as M
from thermalytics.operators import windows
from thermalytics.streaming import live

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
          "timestamp timestamp, timestampType int")
T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def msg(offset, seconds, temp=50.0, device="dev-a", power=100.0, arrive=None):
    ts = T0 + dt.timedelta(seconds=seconds)
    value = {"Date": ts.strftime("%Y-%m-%d %H:%M:%S"), "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S"),
             "GPU Temperature": temp, "Board Power Draw": power, "GPU Load": 50.0}
    broker = arrive or ts
    return (device.encode(), json.dumps(value).encode(), "gpu-metrics", 0, offset, broker, 0)


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def source(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "*")))


def test_history_append_restart_adds_each_message_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    inbox, out, ck = f"{root}/in", f"{root}/history", f"{root}/ck"
    write_batch(spark, inbox, "b0", [msg(i, i) for i in range(0, 10)])
    write_batch(spark, inbox, "b1", [msg(i, i) for i in range(10, 20)])
    live.append_history(source(spark, inbox), out, ck)
    write_batch(spark, inbox, "b2", [msg(i, i) for i in range(20, 30)])
    live.append_history(source(spark, inbox), out, ck)
    live.append_history(source(spark, inbox), out, ck)  # nothing new: no change
    got = spark.read.parquet(out)
    assert got.count() == 30
    assert got.select("partition", "offset").distinct().count() == 30


def test_late_rows_leave_windows_but_reach_history(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{root}/in"
    for i, sec in enumerate([10, 300, 310, 20]):
        write_batch(spark, inbox, f"b{i}", [msg(i, sec)])
    live.run_live_job(source(spark, inbox), f"{root}/out")
    wins = live.read_keyed(spark, f"{root}/out/windows", live.WINDOW_KEY)
    first = wins.filter(F.col("window_start") == T0).collect()
    assert first[0].record_count == 1
    assert spark.read.parquet(f"{root}/out/history").count() == 4


def test_latest_values_state_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    inbox, out, ck = f"{root}/in", f"{root}/latest", f"{root}/ck"
    write_batch(spark, inbox, "b0", [msg(0, 0, temp=40.0), msg(1, 5, temp=41.0)])
    live.latest_values_stream(source(spark, inbox), out, ck)
    write_batch(spark, inbox, "b1", [msg(2, 3, temp=99.0)])  # older reading arrives later
    live.latest_values_stream(source(spark, inbox), out, ck)
    got = live.read_keyed(spark, out, live.LATEST_KEY)
    assert got.count() == 3  # one row per device and field present in the messages
    temp = got.filter(F.col("field") == "gpu_temperature").collect()[0]
    assert temp.value == 41.0


def test_stream_sustained_alerts_match_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{root}/in"
    temps = [86, 86, 85, 86, 86, 86, 86, 70]
    rows = [msg(i, 30 * i + 5, temp=float(t)) for i, t in enumerate(temps)]
    write_batch(spark, inbox, "b0", rows[:4])
    write_batch(spark, inbox, "b1", rows[4:])
    # A later sample of another device moves the watermark past the last run.
    write_batch(spark, inbox, "b2", [msg(99, 3600, device="dev-b")])
    live.sustained_stream(source(spark, inbox), f"{root}/alerts", f"{root}/ck")
    got = sorted((r.device_id, r.run_start, r.fired_at) for r in spark.read.parquet(f"{root}/alerts").collect())
    batch_in = M.decoded_samples(spark.read.parquet(f"{inbox}/*"))
    expected = sorted((r.device_id, r.run_start, r.fired_at) for r in windows.sustained_alerts(
        batch_in, order=("ts", "partition", "offset")).collect())
    assert got == expected == [("dev-a", T0 + dt.timedelta(seconds=90), T0 + dt.timedelta(seconds=180))]


def test_emit_updates_to_memory(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{root}/in"
    write_batch(spark, inbox, "b0", [msg(i, i) for i in range(5)])
    decoded = M.decoded_samples(source(spark, inbox)).withWatermark("ts", "1 minute")
    counts = windows.windowed_metrics(decoded, "30 seconds")
    live.emit_updates(counts, f"{root}/ck", sink="window_updates", once=True)
    got = spark.sql("SELECT record_count FROM window_updates").collect()
    assert [r.record_count for r in got] == [5]
