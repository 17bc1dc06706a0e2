"""The ingest ledger and the rules that pick landing files for ingest.

The ledger has one row per past ingest run of a file: ``path, content_md5,
processed_at, s3_key, records, scenario``.  Fully repeated rows are one run.
A file's *last run* is its runs at the greatest ``processed_at`` (there may be
several).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIB = 1024 * 1024


def ledger_update(runs: DataFrame) -> DataFrame:
    """One current entry per file: run count, records, last time and the hash,
    archive key and scenario of the last run (ties: greatest hash, then key)."""
    distinct = runs.dropDuplicates()
    last = F.max_by(F.struct("content_md5", "s3_key", "scenario"),
                    F.struct("processed_at", "content_md5", "s3_key")).alias("_last")
    agg = distinct.groupBy("path").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("records").alias("total_records"),
        F.max("processed_at").alias("last_processed_at"),
        last,
    )
    return agg.select("path", "runs", "total_records", "last_processed_at",
                      F.col("_last.content_md5").alias("last_md5"),
                      F.col("_last.s3_key").alias("last_s3_key"),
                      F.col("_last.scenario").alias("last_scenario"))


def last_runs(ledger: DataFrame) -> DataFrame:
    """Per path: the time of the last run and the set of hashes it saw."""
    latest = ledger.groupBy("path").agg(F.max("processed_at").alias("last_processed_at"))
    at_last = ledger.join(latest, "path").filter(F.col("processed_at") == F.col("last_processed_at"))
    return at_last.groupBy("path", "last_processed_at").agg(
        F.collect_set("content_md5").alias("_last_md5s"))


def _changed() -> F.Column:
    return F.col("_last_md5s").isNull() | ~F.array_contains(F.col("_last_md5s"), F.col("content_md5"))


def file_change_gate(files: DataFrame, ledger: DataFrame, min_bytes: int = 5 * MIB) -> DataFrame:
    """Files of at least ``min_bytes`` whose content differs from every hash of
    their last run (a file never run counts as changed)."""
    big = files.filter(F.col("size_bytes") >= min_bytes)
    joined = big.join(last_runs(ledger), "path", "left")
    return joined.filter(_changed()).select("path", "size_bytes", "content_md5", "last_processed_at")


def upload_gate(files: DataFrame, ledger: DataFrame, now: str, refresh: str = "5 minutes"
                ) -> DataFrame:
    """Files to upload at ``now``: 'new' (never run), 'changed' (hash differs
    from the last run), or 'stale' (last run at least ``refresh`` ago).  Files
    and runs after ``now`` are not seen; size does not matter."""
    t = F.lit(now).cast("timestamp")
    seen = files.filter(F.col("modified_at") <= t)
    runs = ledger.filter(F.col("processed_at") <= t)
    joined = seen.join(last_runs(runs), "path", "left")
    reason = (F.when(F.col("last_processed_at").isNull(), F.lit("new"))
              .when(_changed(), F.lit("changed"))
              .when(F.col("last_processed_at") <= t - F.expr(f"INTERVAL {refresh}"), F.lit("stale")))
    return joined.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())
