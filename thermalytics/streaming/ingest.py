"""Log file ingest and forwarding.

:func:`run_log_ingest` is the file-ingest job: a stream of log lines (from
:func:`thermalytics.sources.logs.stream_log_files`, or a table of lines)
processed in micro-batches with ``foreachBatch``.  The file source and the
checkpoint make every file count once across restarts; every write of a batch
is keyed by its batch id or is an idempotent upsert, so a replayed batch
leaves the same result.  Each log file must arrive within one micro-batch, as
whole-file text reads guarantee.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalytics.operators import logparse as L
from thermalytics.operators import sessions as S
from thermalytics.operators.series import hourly_rollup
from thermalytics.sinks.point_store import read_store, upsert_points
from thermalytics.sinks.topic import publish


def file_results(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Per log file: how many lines were parsed and skipped, and its scenario."""
    audit = L.ingest_audit(lines)
    labels = samples.groupBy("file_path").agg(
        S.nonzero_load_mean().alias("_nz"), F.count(F.lit(1)).alias("_samples"))
    out = audit.join(labels, "file_path", "left")
    return out.select(
        "file_path",
        L.device_of(F.col("file_path")).alias("device_id"),
        L.session_of(F.col("file_path")).alias("session_id"),
        "records_parsed",
        (F.col("data_lines") - F.col("records_parsed")).alias("records_skipped"),
        F.coalesce("_samples", F.lit(0)).cast("long").alias("samples"),
        S.scenario_of(F.col("_nz")).alias("scenario"),
    )


def content_digests(lines: DataFrame) -> DataFrame:
    """Per file the MD5 of its text: file_path, content_md5.

    It is that of a plain UTF-8 file whose last line has no line end.  A log file
    is a few MB, so its lines fit in one row.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    text = F.array_join(F.transform(ordered, lambda x: x["line"]), "\n")
    return lines.groupBy("file_path").agg(F.md5(F.encode(text, "UTF-8")).alias("content_md5"))


def archive_messages(messages: DataFrame, path: str) -> None:
    """Archive accepted lines per device and file, each with the file's name and record count."""
    path_of = F.col("file_path")
    named = messages.select("file_path", "value", L.device_of(path_of).alias("device_id"), L.session_of(path_of).alias("source_file"))
    # The records of a file meet once, to be counted and written.
    count = F.count(F.lit(1)).over(Window.partitionBy("device_id", "source_file", "file_path"))
    archived = named.repartition("device_id", "source_file").withColumn("_n", count).select(
        "device_id", "source_file",
        F.concat(F.lit('{"source_file":'), L.json_text(F.col("source_file")), F.lit(',"record_count":'),
                 F.col("_n").cast("string"), F.lit(',"record":'), F.col("value"),
                 F.lit("}")).alias("value"))
    (archived.write.mode("overwrite").option("compression", "gzip")
     .partitionBy("device_id", "source_file").text(path))


def ingest_batch(spark: SparkSession, lines: DataFrame, out: str, batch_id: int) -> None:
    """Ingest the log files of one micro-batch into the stores under ``out``."""
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        samples = L.log_samples(lines, keep_path=True).persist(StorageLevel.MEMORY_AND_DISK)
        results = file_results(lines, samples).persist(StorageLevel.MEMORY_AND_DISK)

        # Archive every accepted record with all its cells, one gzipped archive per source file.
        archive = f"{out}/archive/batch={batch_id}"
        archive_messages(L.line_messages(lines), archive)

        # Every numeric reading as a point under its generic name.
        pts = L.log_points(lines).select(
            "device_id", "field", "ts", "value", F.struct(F.lit(batch_id).alias("batch"), "file_path", "line_no").alias("source"))
        upsert_points(spark, pts, f"{out}/gpu_metrics", order="source", measurement="gpu_metrics")

        # Session points tagged with the session's scenario.
        labels = results.select("device_id", "session_id", "scenario")
        tagged = S.tag_sessions(samples, labels).withColumn("batch", F.lit(batch_id))
        upsert_points(spark, tagged, f"{out}/gpu_sessions",
                      key=["measurement", "device_id", "scenario", "field", "ts"], order="batch", resolved=True)

        # Hourly rollup of the few dates this batch touched; the store is not read for others.
        dates = [r.date for r in samples.select(F.to_date("ts").alias("date")).distinct().collect()]
        store = read_store(spark, f"{out}/gpu_metrics", order="source", combine=False)
        if store is not None:  # None until some file has brought a numeric reading
            rollup = (hourly_rollup(store.where(F.col("date").isin(dates)))
                      .withColumn("measurement", F.lit("gpu_metrics_daily")).withColumn("batch", F.lit(batch_id)))
            upsert_points(spark, rollup, f"{out}/gpu_metrics_daily", order="batch", resolved=True)

        # One ledger row per file, with the digest that the next run's file gate compares.
        ledger = results.join(content_digests(lines), "file_path").select(
            F.col("file_path").alias("path"), "content_md5",
            F.current_timestamp().alias("processed_at"),
            F.concat(F.lit(archive + "/device_id="), F.col("device_id"), F.lit("/source_file="), F.col("session_id")).alias("s3_key"),
            F.col("records_parsed").alias("records"), "scenario")
        ledger.write.mode("overwrite").parquet(f"{out}/ledger/batch={batch_id}")
        results.write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")
        for df in (results, samples):
            df.unpersist()
    finally:
        lines.unpersist()


def run_log_ingest(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                   once: bool = True):
    """Start the ingest stream; with ``once`` process what is there and stop."""
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(spark, df, out, bid))
              .option("checkpointLocation", checkpoint))
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def forward_logs(spark: SparkSession, lines: DataFrame, out: str,
                 brokers: str | None = None) -> DataFrame:
    """Validate lines, archive accepted records per file with their source
    name and count, publish one JSON message per accepted line, and return the
    per-file counts."""
    msgs = L.line_messages(lines).persist(StorageLevel.MEMORY_AND_DISK)
    counts = msgs.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    archive_messages(msgs, f"{out}/archive")
    topic = f"{out}/topic"
    publish(msgs.select(L.device_of(F.col("file_path")).alias("key"), "value", "file_path"),
            brokers=brokers, path=None if brokers else topic, extra=["file_path"])
    sent = (spark.read.parquet(topic).groupBy("file_path").agg(F.count(F.lit(1)).alias("messages_sent"))
            if not brokers else counts.withColumnRenamed("_n", "messages_sent"))
    audit = L.ingest_audit(lines)
    res = audit.join(sent, "file_path", "left").select(
        "file_path", "records_parsed",
        (F.col("data_lines") - F.col("records_parsed")).alias("records_skipped"),
        F.coalesce("messages_sent", F.lit(0)).cast("long").alias("messages_sent"),
        F.lit("success").alias("status"))
    msgs.unpersist()
    return res
