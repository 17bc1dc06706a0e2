"""Stored tables under a data root, read in batch or as a stream.

A table is ``<root>/<name>.parquet``: a single Parquet file or a folder of
them.  As a stream, every new file of the table is a new input, read once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermalytics.session import is_folder, table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """The table as a file stream, with its schema taken from the stored files."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
