"""Record archives: parsed log records saved as gzipped JSON, one archive per
source file.

Each archived record carries its source file name and the file's record count,
so an archive can be checked on its own.  Records are repartitioned by source
file before writing, so every source file becomes one folder holding one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE = "source_file"


def write_record_archive(records: DataFrame, path: str, source: str = "session_id") -> None:
    """Write ``records`` as gzipped JSON Lines under ``path/source_file=<name>/``.

    The archive at ``path`` is written as a whole, so repeating a batch leaves
    one copy of its records.

    One shuffle places each source file's records in one task; the record
    count is then a window over that partitioning, with no second shuffle.
    """
    tagged = records.withColumn(SOURCE, F.col(source)).repartition(SOURCE)
    tagged = tagged.withColumn("record_count", F.count(F.lit(1)).over(Window.partitionBy(SOURCE)))
    (tagged.write.mode("overwrite").option("compression", "gzip").option("ignoreNullFields", "false")
     .partitionBy(SOURCE).json(path))


def record_count_mismatches(archive: DataFrame) -> DataFrame:
    """Archives whose stored record count differs from the rows they hold."""
    w = Window.partitionBy(SOURCE)
    checked = archive.withColumn("_rows", F.count(F.lit(1)).over(w))
    return checked.filter(F.col("_rows") != F.col("record_count")).select(SOURCE).distinct()


def write_array_archive(messages: DataFrame, path: str) -> None:
    """Write JSON records (file_path, line_no, value) as one gzipped array a file, under ``file_path=<its path>``.

    A log file is a few MB, so its records fit in one row.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    arrays = messages.groupBy("file_path").agg(F.array_join(F.transform(ordered, lambda r: r["value"]), ",").alias("records"))
    (arrays.select("file_path", F.concat(F.lit("["), "records", F.lit("]")).alias("value"))
     .write.option("compression", "gzip").partitionBy("file_path").text(path))
