"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Per linked id its component, named by the smallest id in it: id, component.

    ``links`` has the columns a and b.  Every round hangs each node's larger
    neighbours, then its smaller ones, on the smallest node around, until all
    nodes hang on the smallest of their component.  The number of rounds grows
    with the logarithm of the longest chain; no group is ever gathered in one place.
    """
    links = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = stage(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .distinct(), "links")
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        hung = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stage(hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
