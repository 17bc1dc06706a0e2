"""Reading record archives back.

Two layouts are read: JSON Lines (one record per line, as
:func:`thermalytics.sinks.archive.write_record_archive` writes them) and one
JSON array of records per file (the cloud-side parser's layout).  Both may be
gzipped; ``.json`` and ``.json.gz`` files are picked up under the prefix.
:func:`read_any_records` needs no schema, so it also reads sensors that nobody listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_record_archive(spark: SparkSession, path: str, schema: StructType | str | None = None,
                        layout: str = "lines") -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "false")
    if schema is not None:
        reader = reader.schema(schema)
    if layout == "array":
        reader = reader.option("multiLine", True)
    elif layout != "lines":
        raise ValueError("layout must be 'lines' or 'array'")
    return reader.option("pathGlobFilter", "*.json*").json(path)


def read_any_records(spark: SparkSession, path: str, layout: str = "array", glob: str = "*") -> DataFrame:
    """Archived records with whatever names they have: the folder columns, record_no (from 0) and record (name -> value).

    ``layout`` is 'array' for one JSON array a file, or 'lines' for a record a line; in
    these, a line that is no object has a null record.  A value keeps its JSON type.
    """
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines' or 'array'")
    files = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    folders = [c for c in files.columns if c != "value"]
    text = F.col("value")
    if layout == "array":
        return files.select(*folders, F.posexplode(F.from_json(text, "array<map<string, variant>>")).alias("record_no", "record"))
    lines = files.select(*folders, F.posexplode(F.split(F.regexp_replace(text, "\\n\\z", ""), "\n")).alias("record_no", "line"))
    return lines.select(*folders, "record_no", F.from_json("line", "map<string, variant>").alias("record"))
