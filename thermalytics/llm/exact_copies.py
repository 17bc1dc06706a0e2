"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of fixed size.  A block's name is its 64-bit
fingerprint and its place in the sorted order of all blocks that share this
fingerprint, so equal blocks have equal names and different blocks never do.
Adjacent names are then paired and named the same way until each document has
one name left, which stands for its whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalytics.llm.staging import stage

BLOCK_CHARS = 4096
#: A text is frequent if it has more copies than this and they make up more than one in MAX_FREQUENT
#: rows, so there are never more than MAX_FREQUENT frequent texts.
FREQUENT_COPIES, MAX_FREQUENT = 1024, 65536


def _shared(keys: DataFrame) -> DataFrame | None:
    """Fingerprints that different keys share, each with its keys in order; None if there are none.

    Two keys differ exactly when the smallest and the largest differ, so the
    usual case needs one aggregation that combines copies before the shuffle.
    """
    doubtful = stage(
        keys.groupBy("fingerprint").agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .where("low <> high").select("fingerprint"), "shared-fingerprints")
    if doubtful.isEmpty():
        return None
    return stage(keys.join(doubtful, "fingerprint", "left_semi").distinct()
                 .groupBy("fingerprint").agg(F.array_sort(F.collect_list("key")).alias("ordered")),
                 "ordered-keys")


def _named(rows: DataFrame, keys: Column, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with ``names`` made from the array of ``keys``; the keys are gone."""
    rows = rows.withColumn("keys", keys).withColumn("tag", F.xxhash64("keys"))
    one_by_one = rows.select(F.explode("keys").alias("key")).withColumn("fingerprint", fingerprint(F.col("key")))
    shared = _shared(one_by_one)

    def name(mark: Column, place: Column) -> Column:
        return F.struct(mark.cast("long").alias("mark"), place.cast("int").alias("place"))

    if shared is None:
        names = F.transform("keys", lambda key: name(fingerprint(key), F.lit(0)))
        return rows.withColumn("names", names).drop("keys", "tag")
    # Rows that repeat a key are told apart by the tag; equal ones share one list of names.
    single = rows.select("row", "tag", F.posexplode("keys").alias("at", "key")).withColumn(
        "fingerprint", fingerprint(F.col("key")))
    place = F.coalesce(F.array_position("ordered", F.col("key")) - 1, F.lit(0))
    names = (single.join(shared, "fingerprint", "left")
             .select("row", "tag", F.struct("at", name(F.col("fingerprint"), place).alias("name")).alias("item"))
             .groupBy("row", "tag").agg(F.array_sort(F.collect_set("item")).alias("items"))
             .select("row", "tag", F.col("items.name").alias("names")))
    return rows.drop("keys", "names").join(names, ["row", "tag"]).drop("tag")


def _with_groups(named: DataFrame) -> DataFrame:
    """``named`` with keep_id and group_size of each row's text.

    The few frequent texts are sent to the rows, so that no task gets all copies of one of them.
    """
    name = ["chars", "mark", "place"]
    groups = stage(named.groupBy(*name).agg(F.max("row").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                   "copy-groups")
    rows = groups.agg(F.sum("group_size")).first()[0] or 0
    frequent = F.col("group_size") > max(FREQUENT_COPIES, rows // MAX_FREQUENT)
    hot = F.broadcast(groups.where(frequent))
    return named.join(hot, name).unionByName(
        named.join(hot, name, "left_anti").join(groups.where(~frequent), name))


def copy_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", block: int = BLOCK_CHARS,
                fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: key, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; null counts as empty.  Of equal
    texts the row with the largest key stays.  Rows that repeat a key count each
    towards ``group_size`` and share one decision.  An empty table gives an empty
    result; other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("row"), whole.alias("body"))
    blocks = F.when(F.length("body") <= block, F.array("body")).otherwise(
        F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    todo = _named(rows, blocks, fingerprint).select(
        "row", F.length("body").alias("chars"), F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"), "names")
    todo = stage(todo, "block-names")

    # Each pass halves the names of a document, so there are log2(blocks) passes at most.
    done = []
    while True:
        done.append(todo.where(F.size("names") == 1))
        todo = todo.where(F.size("names") > 1)
        if todo.isEmpty():
            break
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
            lambda i: F.struct(F.get("names", i * 2).alias("left"), F.get("names", i * 2 + 1).alias("right")))
        todo = stage(_named(todo, pairs, fingerprint).select("row", "chars", "digest", "names"), "pair-names")

    named = done[0]
    for part in done[1:]:
        named = named.unionByName(part)
    named = named.select("row", "digest", "chars", F.col("names")[0]["mark"].alias("mark"),
                         F.col("names")[0]["place"].alias("place"))
    return _with_groups(named).select(
        F.col("row").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger key repeats.

    Of rows that repeat both key and text one stays.  A null key is smaller than any other.
    """
    own = F.col(key).eqNullSafe(F.col("keep_id"))
    kept = stage(copy_groups(docs, key=key, text=text).where(own)
                 .groupBy(F.col(key).alias("_key"), F.unhex("text_sha256").alias("_text"))
                 .agg(F.count(F.lit(1)).alias("_rows")), "kept-texts")
    digest = F.unhex(F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256))
    rows = docs.withColumn("_digest", digest)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_digest") == F.col("_text"))
    found = rows.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = kept.where("_rows > 1")
    if not repeated.isEmpty():
        found = found.union(rows.join(repeated, same, "left_semi").dropDuplicates([key, "_digest"]))
    return found.drop("_digest")
