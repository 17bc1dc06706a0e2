"""Passages of a hundred bytes or more that stood somewhere before, cut out of documents.

Every string of WINDOW bytes has a mark: of the short grams inside it the one with
the smallest fingerprint, at the same place in every copy.  Strings that follow each
other and share their mark form a suffix that is indexed once, from the first byte of
the first string to the last byte of the last, so the index has one entry for some
35 bytes of text instead of one for each byte.

The suffixes are dealt out by their mark.  A task takes its share in the order of the
documents: each new batch becomes a sorted array, is looked up in the arrays of all
earlier levels, and what is new is added as a level; levels of equal size merge, so
there are never more levels than the logarithm of the batches.  A suffix that was
there before is repeated as a whole.  Where one mark has different suffixes, such as
at the ends of a copied passage, their strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.llm.staging import stage

WINDOW, GRAM = 100, 24
#: Text that is worked on at once, in bytes.
BLOCK = 2**19
#: Suffixes of one mark that one task holds, and that are compared at once.
HELD, TOGETHER = 2**20, 4096
#: One in so many documents is looked at to find marks with more suffixes than one task holds.
SAMPLED = 64
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NULL_KEY = 2**63 - 1

PLACE = ["id", "version", "start"]
#: part: 0 for most marks, from 1 on for those with many suffixes, KNOWN for what is already known to be repeated.
SUFFIXES = "id long, version int, start long, n long, mark long, part int, suffix long"
KNOWN = -1
#: alike: how many suffixes share the mark here; 0 for repeated ones.
FOUND = "id long, version int, start long, n long, mark long, part int, alike long"
STRINGS = "id long, version int, start long, mark long, part int, share int, open boolean, bytes binary"
#: string: the fingerprint of one that may stand in other groups too; 0 for repeated ones.
COMPARED = "id long, version int, start long, n long, mark long, string long"


def fingerprints(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``size`` bytes from each position on."""
    power = {1: (data.astype(np.uint64) + np.uint64(1)) * MULTIPLIER}
    whole, done = power[1], 1
    if size % 2 == 0:
        whole, done = None, 0
    step = 1
    while step < size:
        left = power[step]
        joined = (left[:max(len(left) - step, 0)] ^ (left[:max(len(left) - step, 0)] >> np.uint64(31))) * MULTIPLIER + left[step:]
        step *= 2
        power[step] = joined
        if size & step:
            if whole is None:
                whole = joined
            else:
                n = max(len(data) - done - step + 1, 0)
                whole = (whole[:n] ^ (whole[:n] >> np.uint64(29))) * MULTIPLIER + joined[done:done + n]
            done += step
    return whole ^ (whole >> np.uint64(32))


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def marked_suffixes(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every suffix of the texts: the text's number, start, number of strings, mark and fingerprint."""
    raw = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    if len(raw) < WINDOW:
        return (np.empty(0, np.int64),) * 5
    grams = fingerprints(np.frombuffer(raw, np.uint8), GRAM)
    # The place in the low half finds the mark again, and the first one where fingerprints are equal.
    low = np.uint64(2**32 - 1)
    marks = (smallest_ahead(grams & ~low | np.arange(len(grams), dtype=np.uint64), WINDOW - GRAM + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    at = np.flatnonzero(text[:len(marks)] == text[WINDOW - 1:])
    marks = marks[at]
    new = np.flatnonzero(np.diff(marks, prepend=-1) | (np.diff(at, prepend=-2) != 1))
    n = np.diff(new, append=len(at))
    at = at[new]
    suffix = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:a + m]) for a, m in zip(at.tolist(), (n + WINDOW - 1).tolist(), strict=True)),
                         np.uint64, len(at))
    return text[at], at - starts[text[at]], n, grams[marks[new]].view(np.int64), suffix.view(np.int64)


def _blocks(batches: Iterator[pd.DataFrame], block: int) -> Iterator[tuple[list[int], list[int], list[int], list[bytes]]]:
    """Texts in blocks of bounded size; a longer text is cut so that no string is lost or met twice."""
    ids, versions, offsets, texts, size = [], [], [], [], 0
    for batch in batches:
        for name, version, text in zip(batch["id"].tolist(), batch["version"].tolist(), batch["bytes"], strict=True):
            for offset in range(0, len(text) - WINDOW + 1, block):
                ids.append(name)
                versions.append(version)
                offsets.append(offset)
                texts.append(text[offset:offset + block + WINDOW - 1])
                size += len(texts[-1])
                if size >= block:
                    yield ids, versions, offsets, texts
                    ids, versions, offsets, texts, size = [], [], [], [], 0
    if texts:
        yield ids, versions, offsets, texts


def suffixes(docs: DataFrame, parts: dict[int, int], block: int = BLOCK) -> DataFrame:
    """The suffixes of all documents, those of a mark with many of them in ``parts``.

    A suffix that stood earlier in the same block of texts is known to be repeated.
    It has no fingerprint and may go anywhere, so a common passage does not gather.
    """
    many, counts = np.array(sorted(parts), np.int64), np.array([parts[m] for m in sorted(parts)], np.int64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, versions, offsets, texts in _blocks(batches, block):
            text, start, n, mark, suffix = marked_suffixes(texts)
            rows = pd.DataFrame({"id": np.array(ids, np.int64)[text], "version": np.array(versions, np.int32)[text],
                                 "start": start + np.array(offsets)[text], "n": n, "mark": mark, "part": 0, "suffix": suffix})
            if len(many):
                at = np.minimum(np.searchsorted(many, mark), len(many) - 1)
                rows["part"] = np.where(many[at] == mark, suffix % counts[at] + 1, 0)
            rows = rows.sort_values(PLACE).drop_duplicates(PLACE)
            known = rows.duplicated(["mark", "suffix"]).to_numpy()
            yield rows[~known]
            if known.any():
                yield joined_runs(rows[known]).assign(mark=lambda r: r["start"], part=KNOWN, suffix=0)

    return docs.mapInPandas(read, SUFFIXES)


def joined_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows (id, version, start, n) in order, with those that continue each other made one."""
    same = (rows["id"].eq(rows["id"].shift()) & rows["version"].eq(rows["version"].shift())
            & rows["start"].eq((rows["start"] + rows["n"]).shift()))
    return rows.groupby((~same).cumsum().to_numpy(), sort=False).agg({"id": "first", "version": "first", "start": "first", "n": "sum"})


class Levels:
    """Sorted arrays of suffixes, one level for each power of two of the batches so far."""

    def __init__(self):
        self.levels: list[tuple[int, pd.DataFrame]] = []

    def known(self, batch: pd.DataFrame) -> np.ndarray:
        """Which suffixes of the batch a level has, at an earlier place."""
        found = np.zeros(len(batch), bool)
        suffix = batch["suffix"].to_numpy()
        for _, level in self.levels:
            at = np.minimum(np.searchsorted(level["suffix"].to_numpy(), suffix), len(level) - 1)
            same = level.iloc[at]
            equal = (same["suffix"].to_numpy() == suffix) & (same["mark"].to_numpy() == batch["mark"].to_numpy())
            found |= equal & (same[PLACE].to_numpy() != batch[PLACE].to_numpy()).any(axis=1)
        return found

    def add(self, batch: pd.DataFrame) -> None:
        size = 1
        while self.levels and self.levels[-1][0] == size:
            batch = pd.concat([self.levels.pop()[1], batch])
            size *= 2
        self.levels.append((size, batch.sort_values("suffix", kind="stable", ignore_index=True)))


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated suffixes, then those that share their mark with others."""
    index = Levels()
    for batch in batches:
        known = batch["part"] == KNOWN
        fresh = batch[~known].drop_duplicates(PLACE)
        repeated = fresh.duplicated(["mark", "suffix"]).to_numpy() | index.known(fresh)
        yield pd.concat([batch[known], fresh[repeated]]).drop(columns="suffix").assign(alike=0)
        if not repeated.all():
            index.add(fresh[~repeated])
    if index.levels:
        level = pd.concat([level for _, level in index.levels])
        _, at, alike = np.unique(level["mark"].to_numpy(), return_inverse=True, return_counts=True)
        level["alike"] = alike[at]
        yield level[(level["alike"] > 1) | (level["part"] > 0)].drop(columns="suffix")


def crowded_marks(docs: DataFrame, held: int = HELD, sampled: int = SAMPLED) -> dict[int, int]:
    """Marks that have more suffixes than one task holds, and the number of parts to deal them into.

    They are estimated from a share of the documents.  The result does not depend on
    them, only the size of the tasks does, and there are few of them: each stands for
    more than ``held`` suffixes.
    """
    sample = suffixes(docs.where(F.pmod(F.xxhash64("id"), F.lit(sampled)) == 0), {})
    seen = sample.where(F.col("part") != KNOWN).groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    return {r.mark: r.n * sampled // held + 1 for r in seen.where(F.col("n") * sampled > held).collect()}


def _strings_of(batches: Iterator[pd.DataFrame], together: int) -> Iterator[pd.DataFrame]:
    """The bytes of every suffix that is to be compared."""
    for batch in batches:
        counts = batch["start"].map(len).to_numpy()
        rows = pd.DataFrame({c: np.concatenate(batch[c].to_numpy()) for c in ("start", "n", "mark", "part", "alike")})
        ends = (rows["start"] + rows["n"] + WINDOW - 1).tolist()
        texts = np.repeat(batch["bytes"].to_numpy(object), counts)
        names = np.repeat(batch["id"].to_numpy(), counts)
        yield pd.DataFrame({
            "id": names, "version": np.repeat(batch["version"].to_numpy(), counts), "start": rows["start"], "mark": rows["mark"],
            "part": rows["part"], "share": names % (rows["alike"] // together + 1),
            "open": (rows["part"] > 0) | (rows["alike"] >= together),
            "bytes": [text[a:b] for text, a, b in zip(texts, rows["start"].tolist(), ends, strict=True)]})


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The same rows, sorted by the keys, in frames that never part rows with equal keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy().argmax() if len(batch) else 0
        if last or held and len(batch) and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any():
            yield pd.concat([*held, batch.iloc[:last]])
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings that stood earlier in their group; the others too where a mark has several groups."""
    for group in _whole_groups(batches, ["mark", "part", "share"]):
        group = group.sort_values(PLACE).drop_duplicates(PLACE)
        lengths = group["bytes"].map(len).to_numpy()
        strings = fingerprints(np.frombuffer(b"".join(group["bytes"]), np.uint8), WINDOW)
        row = np.repeat(np.arange(len(group)), lengths)
        at = np.flatnonzero(row[:len(strings)] == row[WINDOW - 1:])
        row, start = row[at], (at - (np.cumsum(lengths) - lengths)[row[at]])
        found = group.iloc[row][["id", "version", "mark", "part", "share", "open"]].assign(start=lambda r: group["start"].to_numpy()[row] + start, n=1, string=strings[at].view(np.int64))
        repeated = found.duplicated(["mark", "part", "share", "string"]).to_numpy()
        yield joined_runs(found[repeated]).assign(mark=0, string=0)
        yield found.loc[~repeated & found["open"].to_numpy(), ["id", "version", "start", "n", "mark", "string"]]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans that repeated strings cover, and the bytes outside them."""
    for batch in batches:
        spans, kept = [], []
        for text, start, n in zip(batch["bytes"], batch["start"], batch["n"], strict=True):
            if start is None:
                spans.append([])
                kept.append(text)
                continue
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + n + WINDOW - 1)[order])
            first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
            start, end = start[first], end[np.r_[first[1:], len(end)] - 1]
            spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)))
        yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["bytes"].map(len), "spans": spans, "kept": kept})


def cut_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", block: int = BLOCK, held: int = HELD,
                sampled: int = SAMPLED, together: int = TOGETHER) -> DataFrame:
    """Per document: key, n_bytes, spans (start, end) that are repeated, kept (the other bytes, joined).

    A byte is repeated if a string of WINDOW bytes around it also starts earlier: in a
    document with a smaller key, or further up in the same one.  Whether it does is
    judged on the texts as given, in UTF-8.  The bytes that stay may begin or end inside
    a character.

    A null text is empty.  Documents with a null key come last.  Rows that repeat a key
    and text each get the same result; of different texts with one key, some fixed one
    counts as earlier.  Other columns are ignored, and an empty table gives an empty one.
    The last four arguments only bound what is worked on at once.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("id"), F.hash(text).alias("version"),
                       text.cast("binary").alias("bytes"))
    ordered = suffixes(docs, crowded_marks(docs, held, sampled), block).repartition("mark", "part").sortWithinPartitions(*PLACE)
    found = stage(ordered.mapInPandas(_indexed, FOUND), "repeated-suffixes")

    document = ["id", "version"]
    columns = ("start", "n", "mark", "part", "alike")
    asked = found.where("alike > 0").groupBy(*document).agg(F.collect_list(F.struct(*columns)).alias("asked"))
    group = ["mark", "part", "share"]
    asked = docs.join(asked, document).select(*docs.columns, *(F.col(f"asked.{c}").alias(c) for c in columns))
    compared = stage(asked.mapInPandas(partial(_strings_of, together=together), STRINGS).repartition(*group).sortWithinPartitions(*group)
                     .mapInPandas(_compared, COMPARED), "compared-strings")
    # One string stands once in each group of its mark at most.
    before = "row_number() over (partition by mark, string order by id, version, start)"
    elsewhere = compared.where("string <> 0").withColumn("before", F.expr(before)).where("before > 1")

    repeated = found.where("alike = 0").select(*PLACE, "n").unionByName(
        compared.where("string = 0").select(*PLACE, "n")).unionByName(elsewhere.select(*PLACE, "n"))
    repeated = repeated.groupBy(*document).agg(F.collect_list(F.struct("start", "n")).alias("found"))
    return docs.join(repeated, document, "left").select("id", "bytes", "found.start", "found.n").mapInPandas(
        _cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").select(
        F.when(F.col("id") != NULL_KEY, F.col("id")).alias(key), "n_bytes", "spans", "kept")
