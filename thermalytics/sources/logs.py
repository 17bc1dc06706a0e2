"""Raw sensor log files: plain or gzipped text, UTF-8 or Latin-1.

:func:`read_log_files` turns a folder of log files into the ``lines`` shape
(``file_path, line_no, line``) the log operators take.  Each file is read whole
(logs are a few MB; gzip is not splittable anyway), decoded as UTF-8 or, when
that is not valid, as Latin-1 for the whole file, and split into numbered lines
on the executors.  :func:`stream_log_files` does the same for files as they
arrive, each exactly once.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _to_lines(files: DataFrame) -> DataFrame:
    raw = F.col("value")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode(raw.cast("binary"), "ISO-8859-1"))
    text = F.regexp_replace(text, r"\n\z", "")
    parts = files.select(F.col("_metadata.file_path").alias("file_path"),
                         F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
    return parts.select(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias("file_path"),
                        F.col("line_no").cast("long").alias("line_no"), "line")


def read_log_files(spark: SparkSession, path: str, glob: str = "*.txt*") -> DataFrame:
    files = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .text(path, wholetext=True))
    return _to_lines(files.select("value", "_metadata"))


def stream_log_files(spark: SparkSession, path: str, glob: str = "*.txt*",
                     max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _to_lines(reader.text(path, wholetext=True).select("value", "_metadata"))


UNREADABLE = (OSError, EOFError, zlib.error)


def _bytes_of(path: str, content: bytes | None) -> bytes:
    """What one stored file holds; an error if it does not decompress to its end."""
    return gzip.decompress(content or b"") if path.endswith(".gz") else content or b""


def _text_of(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def stored_digests(files: DataFrame) -> DataFrame:
    """MD5 of the uncompressed content of files kept as rows: path, content_md5, problem.

    A file that is empty or broken off has a problem instead of a digest.
    """
    def digest(path: str, content: bytes | None) -> tuple[str, str | None, str | None]:
        try:
            raw = _bytes_of(path, content)
        except UNREADABLE as error:
            return path, None, str(error)
        return (path, hashlib.md5(raw).hexdigest(), None) if raw else (path, None, "empty")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [digest(*file) for file in zip(batch["path"], batch["content"], strict=True)]
            yield pd.DataFrame(rows, columns=["path", "content_md5", "problem"])

    return files.where("path is not null").select("path", "content").mapInPandas(
        read, "path string, content_md5 string, problem string")


def read_stored_files(files: DataFrame) -> DataFrame:
    """Lines of log files kept as rows (path, content): file_path, line_no, line, problem.

    A file that is empty or broken off gives one row, which has only the problem
    and its path, and does not stop the others.  Spark has no function that
    decompresses a column, so this runs in Python, a file at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                lines, problem = [], None
                try:
                    lines = _text_of(_bytes_of(path, content)).split("\n")
                except UNREADABLE as error:
                    problem = str(error)
                if lines and not lines[-1]:
                    lines.pop()
                if lines:
                    yield pd.DataFrame({"file_path": path, "line_no": range(len(lines)), "line": lines, "problem": None})
                else:
                    yield pd.DataFrame({"file_path": [path], "line_no": pd.array([None], "Int64"), "line": [None],
                                        "problem": [problem or "empty"]})

    return files.where("path is not null").select("path", "content").mapInPandas(
        read, "file_path string, line_no long, line string, problem string")
