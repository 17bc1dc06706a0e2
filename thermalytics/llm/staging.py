"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermalytics.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from the written files: nothing is computed twice, values
    stay the same when a task is repeated, and lost executors cost nothing.
    """
    path = run_folder(df.sparkSession, f"corpus/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
