"""Odd input at the edges of the library: each case has hand-written expected rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_ingest_stream import HEADER, write_log
from thermalytics.operators import messages, sessions
from thermalytics.operators.points import line_protocol
from thermalytics.plans import topic
from thermalytics.sinks.point_store import read_store, upsert_points
from thermalytics.sources.logs import read_log_files, stream_log_files
from thermalytics.sources.tables import stream_table
from thermalytics.streaming.ingest import content_digests, ingest_batch, run_log_ingest


# Deliberately broken message texts, made up for this test.
@pytest.mark.parametrize("text, status", [
    ('{"Date":"2024-03-01 10:00:00"}', "ok"), ('\n\t{"Date":"2024-03-01 10:00:00"}\n', "ok"),
    ('{"Date":"2024-03-01 10:00:00","GPU Load [%]":NaN}', "ok"), ('{"Date":"2024-03-01 10:00:00"} trailing', "bad_json"),
    ('{"Date":"2024-03-01 10:00:00"}{"Date":"x"}', "bad_json"), ("{'Date':'2024-03-01 10:00:00'}", "bad_json"),
    ('{"Date":"a } {"}', "no_time"), ("[1]", "bad_json"), ("", "bad_json")])
def test_only_one_whole_object_is_a_message(spark, text, status):
    row = spark.createDataFrame([(0, 0, None, b"d", text.encode())],
                                "partition int, offset long, timestamp timestamp, key binary, value binary")
    assert messages.decode_messages(row).first().status == status


def test_names_with_spaces_in_line_protocol(spark):
    row = spark.sql("select 'm' measurement, 'dev a' device_id, 'f,g' field, timestamp '2024-03-01 00:00:00' ts, 1.5D value")
    assert line_protocol(row).first().line == "gpu_metrics,device_id=dev\\ a f\\,g=1.5 1709251200"


def test_file_names_keep_their_plus(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    for name in ("a+b.txt", "a b.txt"):
        write_log(folder, "d", name, [1])
    names = {r.file_path.rsplit("/", 1)[1] for r in read_log_files(spark, folder).collect()}
    assert names == {"a+b.txt", "a b.txt"}


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_folder_tables_stream_in_full(spark, scheme):
    root = tempfile.mkdtemp(prefix="tables-")
    spark.range(100).repartition(3).write.parquet(f"{root}/t.parquet")
    query = (stream_table(spark, scheme + root, "t").writeStream.format("parquet").trigger(availableNow=True)
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck").start())
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == 100


def test_a_small_load_leaves_stored_files_alone(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/points"
    points = spark.range(1000).select(
        F.lit("m").alias("measurement"), F.lit("d").alias("device_id"), F.lit("f").alias("field"),
        F.timestamp_seconds(F.col("id") + 1709251200).alias("ts"), F.lit(1.0).alias("value"), F.lit(1).alias("write_seq"))
    upsert_points(spark, points, store)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}

    before = files()
    upsert_points(spark, points.limit(1).withColumn("value", F.lit(2.0)).withColumn("write_seq", F.lit(2)), store)
    after = files()
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert read_store(spark, store).agg(F.count("*"), F.sum("value")).first()[:] == (1000, 1001.0)


def test_a_replayed_batch_of_logs_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    write_log(f"{root}/in", "dev-1", "GPU-Z Sensor Log a.txt", [0, 90, 95])
    lines = read_log_files(spark, f"{root}/in")

    def content():
        return (sorted(r.value for r in spark.read.text(f"{root}/out/archive").collect()),
                sorted(map(tuple, read_store(spark, f"{root}/out/gpu_metrics", order="source")
                           .select("field", "ts", "value").collect())), spark.read.parquet(f"{root}/out/ledger").count())

    ingest_batch(spark, lines, f"{root}/out", 0)
    once = content()
    ingest_batch(spark, lines, f"{root}/out", 0)
    assert content() == once and len(once[0]) == 3 and once[2] == 1
    ledger = spark.read.parquet(f"{root}/out/ledger").first()
    assert ledger.content_md5 == content_digests(lines).first().content_md5


def test_a_log_with_only_a_header_is_ingested(spark):
    root = tempfile.mkdtemp(prefix="header-")
    os.makedirs(f"{root}/in/device_id=d")
    with open(f"{root}/in/device_id=d/GPU-Z Sensor Log h.txt", "w", encoding="utf-8") as file:
        file.write(HEADER + "\n")
    run_log_ingest(spark, stream_log_files(spark, f"{root}/in"), f"{root}/out", f"{root}/ck")
    write_log(f"{root}/in", "dev-1", "GPU-Z Sensor Log a.txt", [5])
    run_log_ingest(spark, stream_log_files(spark, f"{root}/in"), f"{root}/out", f"{root}/ck")
    assert read_store(spark, f"{root}/out/gpu_metrics", order="source").count() == 3


def test_reports_of_the_live_history_go_where_the_caller_says(spark, sf0001):
    out = tempfile.mkdtemp(prefix="reports-") + "/nightly"
    daily = topic.live_history_reports_job(spark, sf0001, out)
    decoded = topic.decode_messages(spark, sf0001).where("status = 'ok'").count()
    assert daily.agg(F.sum("record_count")).first()[0] == decoded
    for name in ("daily_statistics", "hourly_patterns", "temperature_spikes", "correlations", "summary"):
        assert spark.read.parquet(f"{out}/{name}").columns


def test_last_reading_of_every_field_is_tagged_from_whole_rows(spark):
    # Made-up samples: the last one of the time lacks a load.
    samples = spark.sql("""SELECT 'd' AS device_id, 's' AS session_id, seq, TIMESTAMP '2024-03-01 10:00:00' AS ts, gpu_load, gpu_clock
                           FROM VALUES (1L, 10D, 100D), (2L, 20D, 200D), (3L, NULL, 300D) AS t (seq, gpu_load, gpu_clock)""")
    labels = spark.sql("SELECT 'd' AS device_id, 's' AS session_id, 'idle' AS scenario")
    points = sessions.tag_sessions(samples, labels, ["gpu_load", "gpu_clock"])
    assert {(p.field, p.value) for p in points.collect()} == {("gpu_load", 20), ("gpu_clock", 300)}
    assert "Expand" not in points._jdf.queryExecution().optimizedPlan().toString()
