"""Texts that share most of their word n-grams, joined through count vectors.

A document is the set of its distinct n-grams of words.  Hashing the n-grams into
groups turns it into a point: how many fall into each group.  Two documents share
at most the sum of the smaller coordinates of their points, which an R-tree bounds
for whole boxes of points at once.  Pairs that this bound can't rule out are
verified on the texts.

The 40 n-grams with the smallest hashes stand for a document.  Two documents at or
above a threshold of 75 percent share each of the first 40 n-grams of their union with
a probability of at least 0.75, so they share fewer than 12 of them with a probability
below 2e-9.  Smaller sets are listed whole.  To find all pairs that share 12, it is
enough to look at 29 of each 40, chosen in an order common to all documents: the
smallest n-gram that two of them share is among these.  Very common n-grams come last
in that order, so they are looked at only where a document has many of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.llm.components import components
from thermalytics.llm.staging import stage

WORDS = 5
PERCENT = 75
FIRST, LISTED = 20, 40
#: How many of their first n-grams likely documents share.
LIKELY = 8
#: The greatest probability with which the search may miss a pair.
MISSED = 2e-9
GROUPS = 256
#: An n-gram is very common when more than one document in this many lists it.
COMMON = 1000
#: Documents compared in one place at most, apart from chance.
TOGETHER = 4096
FANOUT = 16
#: Count vectors compared at once.
COMPARED = 4096
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct n-grams as sorted 64-bit hashes; a shorter text is one n-gram, an empty one none.

    A-Z count as a-z, and words end at ASCII white space.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER + hashes[i:i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MULTIPLIER
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether the sets' intersection has at least ``percent`` of their union."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def least_shared(percent: int = PERCENT, listed: int = LISTED) -> int:
    """How many of ``listed`` n-grams similar documents share at least, but for a probability of MISSED."""
    share, below = percent / 100, 0.0
    for n in range(listed):
        below += comb(listed, n) * share**n * (1 - share)**(listed - n)
        if below > MISSED:
            return max(n, 1)
    return listed


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document (id, text): id, n_shingles, set_id, listed (its smallest hashes), counts (its point)."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngrams(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "listed": [s[:LISTED].view(np.int64) for s in sets],
                "counts": [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes()
                           for s in sets]})

    return docs.mapInPandas(sketch, "id long, n_shingles long, set_id binary, listed array<long>, counts binary")


def first_ngrams(sets: DataFrame) -> DataFrame:
    """The listed n-grams of each document in the common order: id, first.

    They are numbers that sort in this order.  The common n-grams number at most
    LISTED * COMMON, whatever the corpus.
    """
    listed = sets.select("id", F.explode("listed").alias("gram"))
    limit = max(100, sets.count() // COMMON)
    common = np.array([r.gram for r in listed.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") > limit).select("gram").collect()], np.int64)

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = np.cumsum(batch["listed"].map(len).to_numpy(np.int64))
            grams = np.concatenate([*batch["listed"], np.empty(0, np.int64)]).astype(np.int64)
            places = (grams.view(np.uint64) >> np.uint64(2)).astype(np.int64) + (np.isin(grams, common).astype(np.int64) << 62)
            yield pd.DataFrame({"id": batch["id"], "first": [np.sort(x) for x in np.split(places, ends)[:-1]]})

    return sets.select("id", "listed").mapInPandas(order, "id long, first array<long>")


def shared_ngrams(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row by row how many values the sorted rows of ``a`` and ``b`` share, and the smallest of them.

    Short rows are padded with the largest value, which counts for nothing.
    """
    end = np.iinfo(np.int64).max
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    same = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != end)
    return same.sum(axis=1), np.where(same, both[:, 1:], end).min(axis=1)


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key together, from batches that are sorted by the keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        bounds = [0, *starts.tolist(), len(batch)]
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for a, b in zip(bounds, bounds[1:-1], strict=False):
            yield pd.concat([*held, batch.iloc[a:b]]) if held else batch.iloc[a:b]
            held = []
        held.append(batch.iloc[bounds[-2]:])
    if held:
        yield pd.concat(held)


def linked(pairs: DataFrame, docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar.

    The members of one b are compared with it in groups of bounded size, so a
    document with very many partners is spread over many tasks.
    """
    pairs = stage(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    # A bitmap of hashed ids keeps most other texts out of the shuffle; it has 2**20 words at most.
    bits = 64 * min(2**20, max(64, pairs.count() // 4))
    slot = F.pmod(F.xxhash64("id"), F.lit(bits))
    word, bit = (slot / 64).cast("long"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {bits}) % 64 as int))")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    texts = (docs.withColumn("word", word).join(F.broadcast(bitmap), "word")
             .where(F.col("bits").bitwiseAND(bit) != 0).select("id", "text"))

    # Only documents with many partners are listed, so the list is small enough to send along in most corpora.
    large = stage(pairs.groupBy("b").agg((F.count(F.lit(1)) / 500).cast("int").alias("parts")).where("parts > 0"), "parts")
    parts = F.coalesce("parts", F.lit(0))
    members = pairs.join(large, "b", "left").select(
        F.col("a").alias("id"), "b", F.pmod(F.xxhash64("a"), parts + 1).alias("part"), F.lit(1).alias("role"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long")))
    heads = pairs.select("b").distinct().join(large, "b", "left").select(
        F.col("b").alias("id"), "b", every_part.alias("part"), F.lit(0).alias("role"))
    rows = members.unionByName(heads).join(texts, "id")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, own = None, np.empty(0, np.uint64)
        for batch in batches:
            a, b = [], []
            for name, to, role, text in zip(batch["id"], batch["b"], batch["role"], batch["text"], strict=True):
                if role == 0:
                    if head != name:
                        head, own = name, ngrams(text, words)
                elif similar(ngrams(text, words), own, percent):
                    a.append(name)
                    b.append(to)
            yield pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return stage(rows.repartition("b", "part").sortWithinPartitions("b", "part", "role", "id")
                 .select("id", "b", "role", "text").mapInPandas(verify, "a long, b long"), "linked")


class CountTree:
    """An R-tree over count vectors: boxes know the largest count of each group and the range of set sizes."""

    def __init__(self, counts: np.ndarray, percent: int):
        sizes = counts.sum(axis=1, dtype=np.int64)
        order = np.lexsort((counts.argmax(axis=1), sizes))
        self.order, self.percent = order, percent
        self.levels = [(counts[order].astype(np.min_scalar_type(counts.max(initial=0))), sizes[order], sizes[order])]
        while len(self.levels[-1][1]) > FANOUT:
            high, least, most = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts)))

    def _may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of boxes may hold linked documents: overlap o links only if 100 o >= percent (|a| + |b| - o)."""
        high, least, most = self.levels[level]
        close = (100 * most[a] >= self.percent * least[b]) & (100 * most[b] >= self.percent * least[a])
        at = np.flatnonzero(close)
        for start in range(0, len(at), COMPARED):
            part = at[start:start + COMPARED]
            x, y = a[part], b[part]
            overlap = np.minimum(high[x], high[y]).sum(axis=1, dtype=np.int64)
            close[part] = (100 + self.percent) * overlap >= self.percent * (least[x] + least[y])
        return close

    def pairs(self, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points, by their row, that may link and have different labels, in blocks of bounded size."""
        yield from self._below(len(self.levels) - 1, *np.triu_indices(len(self.levels[-1][1])), labels[self.order])

    def _below(self, level: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == 0:
            differ = (a != b) & (labels[a] != labels[b])
            a, b = a[differ], b[differ]
        near = self._may_link(level, a, b)
        a, b = a[near], b[near]
        if level == 0:
            yield self.order[a], self.order[b]
            return
        below, steps = len(self.levels[level - 1][1]), np.arange(FANOUT)
        for start in range(0, len(a), FANOUT**2):
            x, y = (side[start:start + FANOUT**2, None] * FANOUT + steps for side in (a, b))
            x, y = (side.reshape(-1) for side in np.broadcast_arrays(x[:, :, None], y[:, None, :]))
            inside = (x < below) & (y < below) & (x <= y)
            yield from self._below(level - 1, x[inside], y[inside], labels)


def candidates(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) that share enough n-grams, have different labels and pass the bound of the count vectors.

    ``sets`` has id, label, first and counts.  An n-gram with more than TOGETHER
    documents is dealt into parts, and each pair of parts is a group of its own.
    A pair meets once for every n-gram it shares; the smallest one reports it.
    """
    least = least_shared(percent)
    needed = F.least(F.lit(least), F.expr(f"cast((size(first) * {percent} + 99) div 100 as int)"))
    labelled = sets.select("id", "label", F.explode(F.slice("first", 1, F.size("first") - needed + 1)).alias("gram"))
    mixed = labelled.groupBy("gram").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n")).where("low <> high")
    parts = (F.col("n") / TOGETHER).cast("int") + 1
    rows = (labelled.join(mixed.select("gram", parts.alias("parts")), "gram")
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("id", "label", "gram", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
            .join(sets.select("id", "first", "counts"), "id"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _runs(batches, ["gram", "x", "y"]):
            points = np.frombuffer(b"".join(group["counts"]), "<u4").reshape(-1, GROUPS)
            ids, own, gram = group["id"].to_numpy(), group["own"].to_numpy(), group["gram"].iloc[0]
            sizes = group["first"].map(len).to_numpy()
            first = np.full((len(group), LISTED), np.iinfo(np.int64).max)
            for row, grams in zip(first, group["first"], strict=True):
                row[:len(grams)] = grams
            within = group["x"].iloc[0] == group["y"].iloc[0]
            for a, b in CountTree(points, percent).pairs(group["label"].to_numpy()):
                shared, smallest = shared_ngrams(first[a], first[b])
                enough = shared >= np.minimum(least, (np.maximum(sizes[a], sizes[b]) * percent + 99) // 100)
                here = enough & (smallest == gram) & (within | (own[a] != own[b]))
                a, b = ids[a[here]], ids[b[here]]
                yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return (rows.repartition("gram", "x", "y").sortWithinPartitions("gram", "x", "y")
            .select("id", "label", "gram", "own", "x", "y", "first", "counts").mapInPandas(search, "a long, b long"))


def typical_pairs(grams: DataFrame) -> DataFrame:
    """For each document that has a likely partner one pair (a, b): itself and the most typical document around it.

    A document is the more typical, the more documents share its first n-grams.
    In each n-gram the most typical one is the head, and a document is paired
    with the head that it meets most often.
    """
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = grams.join(shared, "gram")
    typical = met.groupBy("id").agg(F.sum("n").alias("weight"))
    heads = met.join(typical, "id").groupBy("gram").agg(F.max(F.struct("weight", "id")).alias("head"))
    meetings = (grams.join(heads, "gram").select("id", F.col("head.id").alias("b")).where("id <> b")
                .groupBy("id", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LIKELY))
    return meetings.groupBy("id").agg(F.max(F.struct("n", "b")).alias("best")).select(
        F.col("id").alias("a"), F.col("best.b").alias("b"))


def near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Per document: key, n_shingles, component_id (the smallest key that links lead to).

    Null texts and texts without words are linked with nothing.  Documents with
    equal sets are one to the search, and groups that a common member already
    joins are not compared again within, so thousands of copies cost no more than
    their number.  Rows that repeat a key are treated as one if their texts are
    equal; other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    every = stage(sketches(docs, words), "sketches")
    full = every.where("n_shingles > 0")
    named = full.groupBy("set_id").agg(F.min("id").alias("set_of"))
    sets = stage(full.join(named, "set_id").where("id = set_of").select("id", "listed", "counts")
                 .dropDuplicates(["id"]), "sets")
    first = stage(first_ngrams(sets), "first-ngrams")

    # First each document is compared with the most typical one around it, which joins large groups at small cost.
    likely = first.select("id", F.explode(F.slice("first", 1, FIRST)).alias("gram"))
    near = linked(typical_pairs(likely), docs, words, percent)
    joined = stage(components(near), "near-components")

    # Then whatever is not yet in one component is searched for further links.
    labelled = stage(sets.select("id", "counts").join(first, "id").join(joined, "id", "left").select(
        "id", "first", "counts", F.coalesce("component", "id").alias("label")), "labelled-sets")
    more = linked(candidates(labelled, percent), docs, words, percent)
    joined = stage(components(near.unionByName(more)), "components")

    found = every.join(named, "set_id", "left").join(joined.withColumnRenamed("id", "set_of"), "set_of", "left")
    return found.select(F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce(
        "component", "set_of")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest key.

    Documents without a key can't be told apart, so all of them stay.
    """
    kept = near_copies(docs, key=key, text=text).where(F.col(key).isNull() | (F.col(key) == F.col("component_id")))
    kept = kept.select(F.col(key).alias("_kept")).distinct()
    return docs.join(kept, F.col(key).eqNullSafe(F.col("_kept")), "left_semi")
