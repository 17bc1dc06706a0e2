"""Boilerplate lines: those that a large share of one site's pages repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RATIO = 0.05
MIN_PAGES = 3
#: The pages of one site are dealt into so many parts when they meet its lines.
PARTS = 64


def line_key(line: Column) -> Column:
    """A short stand-in for a line: two hashes and the length, over a hundred bits together."""
    return F.struct(F.xxhash64(line).alias("wide"), F.hash(line).alias("narrow"), F.length(line).alias("chars"))


def boilerplate(docs: DataFrame, *, site: str = "source", text: str = "text",
                max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site the keys of its boilerplate lines: site, lines.

    A line is boilerplate when more than ``max_ratio`` of the site's pages hold
    it, and at least ``min_pages`` of them.  A site has at most
    (lines per page) / ``max_ratio`` such lines, so the arrays stay short.
    """
    pages = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.col(text).alias("body"))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    keys = F.array_distinct(F.transform(F.split("body", "\n"), line_key))
    held = (pages.select("site", F.explode(keys).alias("line")).groupBy("site", "line")
            .agg(F.count(F.lit(1)).alias("holding")).where(F.col("holding") >= min_pages))
    return (held.join(totals, "site").where(F.col("holding") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_site_lines(docs: DataFrame, *, site: str = "source", text: str = "text",
                    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the boilerplate lines of their site taken out of ``text``, and n_dropped_lines.

    Rows without a site form one site of their own.  Null texts stay null; blank
    lines are lines like others; a page of nothing but boilerplate becomes
    empty.  Every row stays, repeated rows too, with its other columns.  A site
    that holds many of the pages is dealt to :data:`PARTS` tasks.
    """
    common = boilerplate(docs, site=site, text=text, max_ratio=max_ratio, min_pages=min_pages).select(
        F.col("site").alias("_site"), F.col("lines").alias("_lines"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    hashed = [F.col(name) for name, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    joined = docs.withColumn("_key", F.coalesce(F.col(site).cast("string"), F.lit(""))).withColumn(
        "_own", F.pmod(F.xxhash64(*hashed), F.lit(PARTS)).cast("int")).join(
        common, (F.col("_key") == F.col("_site")) & (F.col("_own") == F.col("_part")), "left")
    lines = F.split(F.col(text), "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("_lines", line_key(line)))
    cleaned = joined.withColumn("_left", F.when(F.col("_lines").isNotNull(), left).otherwise(lines))
    return cleaned.withColumn(
        "n_dropped_lines", F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)).cast("long")).withColumn(
        text, F.array_join("_left", "\n")).drop("_key", "_own", "_site", "_part", "_lines", "_left")
