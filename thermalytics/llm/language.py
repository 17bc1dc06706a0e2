"""Language of a text by rank-order profiles of its character n-grams.

A profile is the list of a language's most frequent n-grams (one to three
characters) in order.  A document's own most frequent n-grams are compared with
each profile by how far out of place they stand; the nearest profile wins.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_GRAMS = 400
#: Profiles are fitted on about this many documents of each language at most.
FIT_DOCS = 4000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the text as numbers, and how often each occurs.

    Letters are lower-cased and whatever stands between them becomes one space.
    A gram packs its characters into 21 bits each, so no two share a number.
    """
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[chars]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    chars = np.concatenate(([32], np.where(letter, chars, 32)[keep], [32]))
    if chars[1] == 32:
        chars = chars[1:]
    pairs = chars[:-1] << 21 | chars[1:]
    found = np.concatenate((chars[chars != 32], pairs, pairs[:-1] << 21 | chars[2:]))
    return np.unique(found, return_counts=True)


def top_grams(text: str, n: int) -> np.ndarray:
    """The ``n`` most frequent grams in order; of equally frequent ones the smaller number first."""
    found, counts = grams(text)
    return found[np.argsort(-counts, kind="stable")[:n]]


def language_profiles(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
                      fit_docs: int = FIT_DOCS, size: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """The profile of each language that ``docs`` are labelled with.

    Rows without text or label teach nothing.  Of each language about
    ``fit_docs`` documents at most are used, chosen by a hash of the key.  The
    result has ``size`` numbers a language, whatever the size of the corpus.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).collect()
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, fit_docs / r.docs)))
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    chosen = rows.where(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                found, counts = grams(" . ".join(texts))
                yield pd.DataFrame({"lang": name, "gram": found, "n": counts})

    counted = (chosen.mapInPandas(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    first = F.expr("row_number() over (partition by lang order by n desc, gram)")
    top = counted.withColumn("rank", first).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def judge_of(profiles: dict[str, list[int]]) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and score, as :func:`identify` describes them."""
    names = sorted(profiles)
    orders = [np.argsort(np.array(profiles[n], np.int64)) for n in names]
    sorted_grams = [np.array(profiles[n], np.int64)[order] for n, order in zip(names, orders, strict=True)]
    size = max((len(order) for order in orders), default=1)

    def judge(body: str | None) -> tuple[str, float]:
        own = top_grams(body, size) if body and names else ()
        if not len(own):
            return UNKNOWN, 0.0
        ranks = np.arange(len(own))
        distances = []
        for known, order in zip(sorted_grams, orders, strict=True):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            distances.append(int(np.where(known[at] == own, np.minimum(np.abs(order[at] - ranks), size), size).sum()))
        best = int(np.argmin(distances))
        return names[best], 1.0 - distances[best] / (size * len(own))

    return judge


def identify(docs: DataFrame, profiles: dict[str, list[int]], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, lang_pred, score.

    ``score`` runs from 0 (nothing in common with the nearest profile) to 1 (the
    same order).  Texts that are null or without any letter, and all texts when
    there are no profiles, get ``und`` and 0.  Whole texts count, however long.
    Equal distances go to the name that sorts first.  Repeated rows are each
    judged; other columns are ignored.
    """
    judge = judge_of(profiles)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [judge(body) for body in batch["text"]]
            yield pd.DataFrame({key: batch["key"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        predict, f"`{key}` {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """True for the quarter of documents that profiles are tested on, not fitted on."""
    return F.crc32(key.cast("string")) % 4 == 2


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], *, text: str = "text") -> DataFrame:
    """``docs`` without those in no known language; every column stays, and there is no shuffle.

    A text that has nothing in common with any profile is in no known language.
    Without profiles every text with a letter stays.
    """
    judge = judge_of(profiles)

    def known(body: str | None) -> bool:
        return judge(body)[1] > 0 if profiles else any(map(str.isalpha, body or ""))

    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(body) for body in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
