"""Scans of a landing folder: which log files lie there, and what is new since last time.

A scan has the columns that the file gates of :mod:`thermalytics.operators.ledger`
take: ``path`` below the folder, ``size_bytes``, ``modified_at`` and
``content_md5``.  Every scan is kept, so the next one can be compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.session import empty_files, exists, qualified

SCAN = "path string, size_bytes long, modified_at timestamp, content_md5 string"


def scan_folder(spark: SparkSession, folder: str, glob: str = "*.txt*") -> DataFrame:
    """The files below ``folder`` as they are now, each hashed where it is read.

    Spark's file sources pass over empty files, such as logs that are just being
    created, so these few come from the file system's own listing.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(folder))
    below = F.substr("path", F.lit(len(qualified(spark, folder)) + 2))
    read = files.select(below.alias("path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"), F.md5("content").alias("content_md5"))
    empty = spark.createDataFrame(empty_files(spark, folder, glob), "path string, time long")
    return read.where("size_bytes > 0").unionByName(empty.select(
        "path", F.lit(0).cast("long").alias("size_bytes"), F.timestamp_millis("time").alias("modified_at"),
        F.md5(F.lit("")).alias("content_md5")))


def compare_scans(now: DataFrame, before: DataFrame) -> DataFrame:
    """``now`` with a status: 'new', 'changed' if the content differs, else 'unchanged'."""
    known = before.select("path", F.col("content_md5").alias("old_md5"))
    status = (F.when(F.col("old_md5").isNull(), "new").when(F.col("old_md5") != F.col("content_md5"), "changed")
              .otherwise("unchanged"))
    return now.join(known, "path", "left").withColumn("status", status).drop("old_md5")


def stored_scan(spark: SparkSession, scans: str, number: int) -> DataFrame:
    """One of the scans kept under ``scans``; number 0 is the empty one before the first."""
    return spark.read.schema(SCAN).parquet(f"{scans}/scan={number}") if number else spark.createDataFrame([], SCAN)


def scan_landing(spark: SparkSession, folder: str, scans: str, glob: str = "*.txt*") -> DataFrame:
    """Scan ``folder``, keep the scan under ``scans`` and return it compared with the one before."""
    last = 0
    if exists(spark, scans):
        last = spark.read.schema(f"{SCAN}, scan int").parquet(scans).agg(F.max("scan")).first()[0] or 0
    scan_folder(spark, folder, glob).write.parquet(f"{scans}/scan={last + 1}")
    return compare_scans(stored_scan(spark, scans, last + 1), stored_scan(spark, scans, last))
