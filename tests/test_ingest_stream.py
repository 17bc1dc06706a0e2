"""The file-ingest stream over raw log files written by the test: each file is
ingested once across restarts, and its points, session tags, rollup and ledger
row appear."""

import os
import tempfile
from thermalytics.sinks.point_store import read_store
from thermalytics.sources.logs import stream_log_files
from thermalytics.streaming.ingest import archive_messages, run_log_ingest

HEADER = "        Date        , GPU Temperature [°C] , GPU Load [%] , Board Power Draw [W] ,"


def write_log(folder, device, name, loads):
    d = os.path.join(folder, f"device_id={device}")
    os.makedirs(d, exist_ok=True)
    rows = [HEADER] + [f"2024-03-01 10:00:{i:02d} , {50 + i}.0 , {ld} , {100 + i}.0 ," for i, ld in enumerate(loads)]
    with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows) + "\n")


def test_each_file_ingested_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing, out = f"{root}/landing", f"{root}/out"
    write_log(landing, "dev-1", "GPU-Z Sensor Log a.txt", [0, 90, 95])
    run_log_ingest(spark, stream_log_files(spark, landing), out, f"{out}/_checkpoint")
    write_log(landing, "dev-2", "GPU-Z Sensor Log b.txt", [0, 0, 10])
    run_log_ingest(spark, stream_log_files(spark, landing), out, f"{out}/_checkpoint")
    run_log_ingest(spark, stream_log_files(spark, landing), out, f"{out}/_checkpoint")
    results = {r.session_id: r for r in spark.read.parquet(f"{out}/results").collect()}
    assert set(results) == {"GPU-Z Sensor Log a", "GPU-Z Sensor Log b"}
    assert results["GPU-Z Sensor Log a"].scenario == "gaming"
    assert results["GPU-Z Sensor Log b"].scenario == "idle"
    assert all(r.samples == 3 and r.records_skipped == 0 for r in results.values())
    assert spark.read.parquet(f"{out}/ledger").count() == 2
    points = read_store(spark, f"{out}/gpu_metrics", order="source")
    assert points.count() == 2 * 3 * 3
    sessions = read_store(spark, f"{out}/gpu_sessions", ["measurement", "device_id", "scenario", "field", "ts"], "batch")
    assert {r.scenario for r in sessions.collect()} == {"gaming", "idle"}
    rollup = read_store(spark, f"{out}/gpu_metrics_daily", order="batch").collect()
    assert {r.field for r in rollup} == {"gpu_temperature", "gpu_load", "board_power_draw"}


def test_archive_reads_its_messages_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(f"device_id=d/{name}.txt", i, "{}") for name in "ab" for i in range(3)]  # made up
    messages = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    archive_messages(messages.mapInPandas(count, messages.schema), f"{tmp_path}/archive")
    stored = spark.read.text(f"{tmp_path}/archive").groupBy("source_file", "value").count().collect()
    assert {(r.source_file, r.value, r["count"]) for r in stored} == {
        (name, f'{{"source_file":"{name}","record_count":3,"record":{{}}}}', 3) for name in "ab"}
    assert seen.value == len(rows)
