"""Ingest of sensor logs that are uploaded whole again each time they grow.

A log is a device's log name; its uploads are ordered by path, which starts with
the upload time.  An upload whose content equals that of the one before it is
only recorded.  The others are archived, and the last one of a run is loaded: it takes
the place of every earlier upload of its log.

The ledger is written last and says which run's data of which upload counts.  A run
that stops half-way therefore leaves nothing that readers see, and the next run does
its work again.  Files that can't be read are set aside and tried again next time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalytics.operators import logparse as L
from thermalytics.operators.points import resolve_latest
from thermalytics.operators.sessions import SESSION_FIELDS
from thermalytics.session import exists
from thermalytics.sinks.point_store import upsert_points
from thermalytics.sources.logs import read_stored_files, stored_digests
from thermalytics.sources.points import POINT_KEY
from thermalytics.streaming.ingest import archive_messages, file_results

LOG = ("device_id", "log_name")
LEDGER = ("path string, device_id string, log_name string, content_md5 string, ingested boolean, run string, "
          "processed_at timestamp, s3_key string, records long, skipped long, scenario string")
FAILED = "path string, device_id string, log_name string, problem string"
POINTS = ("measurement string, device_id string, scenario string, field string, ts timestamp, value double, "
          "file_path string, line_no long, run string, date date")


def log_name(path: Column) -> Column:
    """File name without its upload time and its endings."""
    return F.regexp_replace(L.session_of(path), "^[0-9]{8}_[0-9]{6}_", "")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def upload_ledger(spark: SparkSession, out: str) -> DataFrame:
    """One row per upload that was read.

    ``records``, ``skipped`` and ``scenario`` are null for an upload that was not
    loaded, because it brought nothing new or a later one took its place at once.
    """
    return _table(spark, f"{out}/ledger", LEDGER)


def judge_uploads(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add to new ``uploads`` whether they are ``ingested``, and ``parsed`` as the last such one of their log."""
    columns = ["path", *LOG, "content_md5"]
    known = ledger.select(*columns, F.lit(False).alias("new")).union(uploads.select(*columns, F.lit(True)))
    log = Window.partitionBy(*LOG)
    changed = ~F.col("content_md5").eqNullSafe(F.lag("content_md5").over(log.orderBy("path")))
    judged = known.withColumn("ingested", changed)
    last = F.max(F.when(F.col("ingested"), F.col("path"))).over(log)
    return judged.withColumn("parsed", F.col("path") == last).where("new").drop("new")


def ingest_uploads(spark: SparkSession, files: DataFrame, out: str) -> None:
    """Ingest those of ``files`` (path, content) that the ledger under ``out`` does not list yet."""
    run = uuid.uuid4().hex
    work, archive = f"{out}/work/{run}", f"{out}/archive/{run}"
    ledger = upload_ledger(spark, out)
    new = files.join(ledger.select("path"), "path", "left_anti")
    (stored_digests(new).withColumns({"device_id": L.device_of(F.col("path")), "log_name": log_name(F.col("path"))})
     .write.parquet(f"{work}/digests"))
    digests = spark.read.parquet(f"{work}/digests")
    digests.where("problem is not null").drop("content_md5").write.mode("append").parquet(f"{out}/failed")

    judge_uploads(digests.where("problem is null"), ledger).write.parquet(f"{work}/uploads")
    uploads = spark.read.parquet(f"{work}/uploads")
    chosen = files.join(uploads.where("ingested").select("path"), "path", "left_semi")
    read_stored_files(chosen).where("problem is null").drop("problem").write.parquet(f"{work}/lines")
    ingested = spark.read.parquet(f"{work}/lines")
    archive_messages(L.line_messages(ingested), archive)

    # Of several new uploads of a log only the last one's points count.
    lines = ingested.join(uploads.where("parsed").select(F.col("path").alias("file_path")), "file_path", "left_semi")

    samples = L.log_samples(lines, keep_path=True)
    file_results(lines, samples).write.parquet(f"{work}/results")
    results = spark.read.parquet(f"{work}/results")
    scenarios = results.select("file_path", "scenario")
    session_points = (samples.withColumnRenamed("seq", "line_no")
                      .unpivot(["device_id", "ts", "file_path", "line_no"], list(SESSION_FIELDS), "field", "value")
                      .where("value is not null"))
    for measurement, readings in (("gpu_metrics", L.log_points(lines)), ("gpu_sessions", session_points)):
        points = readings.join(scenarios, "file_path").withColumn("run", F.lit(run))
        upsert_points(spark, points, f"{out}/points", key=[*POINT_KEY, "file_path"], order="line_no", measurement=measurement)

    entries = uploads.join(results.withColumnRenamed("file_path", "path").drop("device_id"), "path", "left")
    entries.select(
        "path", *LOG, "content_md5", "ingested", F.lit(run).alias("run"), F.current_timestamp().alias("processed_at"),
        F.when(F.col("ingested"), F.lit(archive)).alias("s3_key"), F.col("records_parsed").alias("records"),
        F.col("records_skipped").alias("skipped"), "scenario").write.mode("append").parquet(f"{out}/ledger")


def _last_ingested(*columns: str) -> Column:
    ingested = F.col("ingested")
    return F.max_by(F.when(ingested, F.struct(*columns)), F.when(ingested, F.col("path")))


def current_points(spark: SparkSession, out: str) -> DataFrame:
    """Points of the last ingested upload of every log.

    Measurement ``gpu_metrics`` has all numeric readings, ``gpu_sessions`` those that
    describe a session; both carry the scenario.  Where two logs of a device have a
    reading for the same second, that of the greater path counts.
    """
    last = upload_ledger(spark, out).groupBy(*LOG).agg(_last_ingested("path", "run").alias("last"))
    counted = last.select(F.col("last.path").alias("file_path"), "last.run")
    points = _table(spark, f"{out}/points", POINTS).join(counted, ["file_path", "run"], "left_semi")
    points = points.withColumn("source", F.struct("file_path", "line_no"))
    return resolve_latest(points, POINT_KEY, "source", ["scenario", "value"])


def upload_report(spark: SparkSession, out: str) -> DataFrame:
    """Per log: how its uploads fared, and the counts and scenario of the last ingested one."""
    ledger = upload_ledger(spark, out)
    failed = _table(spark, f"{out}/failed", FAILED).dropDuplicates(["path"]).join(ledger, "path", "left_anti")
    last = _last_ingested("path", "content_md5", "records", "skipped", "scenario")
    logs = ledger.unionByName(failed, allowMissingColumns=True).groupBy(*LOG).agg(
        F.count_if("ingested").alias("uploads_ingested"), F.count_if(~F.col("ingested")).alias("uploads_unchanged"),
        F.count_if(F.col("ingested").isNull()).alias("uploads_failed"), last.alias("last"))
    return logs.select(
        *LOG, "uploads_ingested", "uploads_unchanged", "uploads_failed", F.col("last.path").alias("file_path"),
        "last.content_md5", F.col("last.records").alias("records_parsed"),
        F.col("last.skipped").alias("records_skipped"), "last.scenario")
