"""Jobs over the landing-folder listing and the ingest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermalytics.operators import ledger as G
from thermalytics.session import run_folder, table_path, use_utc

# The moment the uploader rule is evaluated at.
UPLOAD_NOW = "2024-02-01 00:00:00"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def ledger_update(spark: SparkSession, root: str) -> DataFrame:
    """Append the recorded runs to a ledger table and fold it to one entry per file."""
    runs = _read(spark, root, "ingest_ledger")
    table = run_folder(spark, "ingest-ledger")
    runs.write.mode("append").parquet(table)
    return G.ledger_update(spark.read.parquet(table))


def file_change_gate(spark: SparkSession, root: str) -> DataFrame:
    """Landing files of at least 5 MiB whose content changed since the last run."""
    return G.file_change_gate(_read(spark, root, "log_files"), _read(spark, root, "ingest_ledger"))


def upload_gate(spark: SparkSession, root: str) -> DataFrame:
    """Landing files the uploader would send at the evaluation time."""
    return G.upload_gate(_read(spark, root, "log_files"), _read(spark, root, "ingest_ledger"),
                         UPLOAD_NOW)
