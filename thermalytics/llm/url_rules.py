"""Allow and block rules for web addresses, looked up by hashed expressions.

A rule is a host and a path prefix.  Every address is expanded into host-suffix
and path-prefix expressions, the expressions meet the rules on a 32-bit piece of
their digest, and the full digests settle each meeting.  Of the rules that fit,
the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "verdict string, rule_host string, rule_path string"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path prefix)."""
    return spark.createDataFrame(list(rules), RULE_SCHEMA)


def judge_urls(pages: DataFrame, rules: DataFrame, *, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One verdict per row of ``pages``: key, url, host, path, rule, verdict.

    A rule fits its host and every subdomain when the path starts with the
    rule's path; the longest fitting rule wins, and of rules with the same text
    a block.  Addresses that no rule fits, null and malformed ones included, get
    ``default`` and a null rule.  Repeated rows are each judged; other columns
    are ignored, whatever their names.  No rules or no pages give defaults or an
    empty result.

    ``rules`` may be a long list: it is joined, not collected.  Only the distinct
    pairs of (number of labels, path length) among its rules reach the driver;
    they tell which expressions an address needs.
    """
    rules = rules.select(
        "verdict", F.concat("rule_host", "rule_path").alias("rule"),
        F.size(F.split("rule_host", "[.]")).alias("labels"),
        F.length("rule_path").alias("path_length")).where("rule is not null")
    shapes = sorted((r.labels, r.path_length)
                    for r in rules.select("labels", "path_length").distinct().collect())
    digest = F.sha2(F.encode("rule", "UTF-8"), 256)
    listed = (rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
              .select("rule", "verdict", digest.alias("rule_digest"))
              .withColumn("prefix", F.substring("rule_digest", 1, 8)))

    host, path = address_parts(F.col("url"))
    rows = (pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
            .withColumn("host", host).withColumn("path", path))
    n_labels = F.size(F.split("host", "[.]"))
    fitting = [F.when((n_labels >= labels) & (F.length("path") >= length),
                      F.concat(F.substring_index("host", ".", -labels),
                               F.substring("path", 1, length)))
               for labels, length in shapes]
    # The empty first entry keeps rows without any expression and counts repeated rows.
    # Its prefix is none of a digest, and differs by address so that these entries spread over the tasks.
    expanded = rows.select("*", F.posexplode(F.array(F.lit(""), *fitting)).alias("nth", "expression"))
    expanded = (expanded.where("nth = 0 or expression is not null")
                .withColumn("digest", F.when(F.col("nth") > 0, F.sha2(F.encode("expression", "UTF-8"), 256)))
                .withColumn("prefix", F.coalesce(F.substring("digest", 1, 8), F.concat(F.lit("none "), F.hash("url")))))
    met = expanded.join(listed, "prefix", "left").withColumn(
        "hit", F.when(F.col("digest") == F.col("rule_digest"),
                      F.struct(F.length("rule").alias("size"), "rule", "verdict")))
    judged = met.groupBy("key", "url", "host", "path").agg(
        F.max("hit").alias("hit"), F.sum((F.col("nth") == 0).cast("int")).alias("copies"))
    return judged.select(
        F.col("key").alias(key), F.col("url").alias(url), "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
