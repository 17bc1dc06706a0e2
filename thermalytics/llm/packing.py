"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence.  How many pieces there
are of each length describes the whole packing problem, however many documents
there are, so it is solved once on those counts: bin completion takes the longest
piece left, lists the undominated ways to fill up its sequence, and follows them
by branch and bound, starting from the best-fit solution.  Each way is used for as
many sequences as the counts allow.  The pieces then take their places by rank.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermalytics.llm.staging import stage

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Fillings followed at a branch, and branches looked at, before the best solution so far is taken.
MAX_FILLINGS, MAX_NODES = 4, 3_000
#: Pieces of one length are ranked in groups of about this size.
RANKED_TOGETHER = 50_000
#: How the byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Pattern = tuple[int, ...]


class ByteEncoder:
    """Ids of a byte-level tokenizer file, from a faster implementation of the same merges."""

    def __init__(self, tokenizer_file: str):
        self.exact = Tokenizer.from_file(tokenizer_file)
        self.exact.no_truncation()
        self.exact.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        # The file writes bytes as printable characters: those that are printable as they are, the rest from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exceed the limits of its pattern matcher
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def _byte_encoder(tokenizer_file: str) -> ByteEncoder:
    """The encoder of this Python process, kept for its next tasks."""
    return ByteEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per piece: key, piece, start, length, ids_crc32.

    A document is its ids and ``end_id``.  Longer ones are cut into pieces of
    ``size`` tokens, of which the first takes the remainder.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _byte_encoder(tokenizer_file)
        for rows in batches:
            out = []
            for name, body in zip(rows["key"], rows["text"], strict=True):
                ids = np.append(encode(body), end_id).astype("<u4")
                first = len(ids) % size or size
                bounds = [0, *range(first, len(ids) + 1, size)]
                out += [(name, n, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                        for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            yield pd.DataFrame(out, columns=[key, "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], size: int) -> Counter[Pattern]:
    """Best-fit decreasing over counts: how many sequences hold each pattern of lengths."""
    open_by_gap: dict[int, Counter[Pattern]] = {size: Counter()}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g, held in open_by_gap.items() if g >= length and held), default=size)
            held = open_by_gap[gap]
            if not held:
                share = min(left, -(-left // max(1, size // length)))
                pattern, n = (), share
            else:
                pattern, n = next(iter(held.items()))
                n = min(n, left)
                held[pattern] -= n
                if not held[pattern]:
                    del held[pattern]
            open_by_gap.setdefault(gap - length, Counter())[(*pattern, length)] += n
            left -= n
    return sum(open_by_gap.values(), Counter())


def fillings(gap: int, lengths: list[int], counts: dict[int, int], limit: int = MAX_FILLINGS) -> list[Pattern]:
    """Undominated ways to fill ``gap``, those with the least waste first.

    ``lengths`` falls.  A single piece as long as the gap dominates every other
    way; a way that leaves room for a further piece is dominated by the one that has it.
    """
    if counts.get(gap):
        return [(gap,)]
    found: list[tuple[int, int, Pattern]] = []
    steps = 0

    def extend(gap: int, at: int, taken: Pattern) -> bool:
        nonlocal steps
        steps += 1
        fits = False
        while at < len(lengths) and steps < 50 * limit:
            length = lengths[at]
            if length <= gap and taken.count(length) < counts.get(length, 0):
                fits = True
                rest = gap - length
                if counts.get(rest, 0) > (*taken, length).count(rest) and rest <= length:
                    found.append((0, len(taken), (*taken, length, rest)))
                elif rest == 0:
                    found.append((0, len(taken), (*taken, length)))
                else:
                    extend(rest, at, (*taken, length))
                if sum(not waste for waste, *_ in found) >= limit:
                    return True
            at += 1
        if not fits:
            found.append((gap, len(taken), taken))
        return fits

    extend(gap, 0, ())
    return [pattern for _, _, pattern in sorted(found, key=lambda f: (f[0], f[1]))[:limit]] or [()]


def fewest_bins(counts: dict[int, int], size: int) -> int:
    """A number of sequences that no packing gets below.

    For each limit, pieces shorter than it are left out; those too long to share
    a sequence with the rest take one each, and so do the others above half a
    sequence; the medium ones need what room those leave, or more sequences.
    """
    bound = 0
    for limit in {0, *(length for length in counts if 2 * length <= size)}:
        alone = sum(n for length, n in counts.items() if length > size - limit)
        large = [(length, n) for length, n in counts.items() if size < 2 * length <= 2 * (size - limit)]
        room = sum((size - length) * n for length, n in large)
        medium = sum(length * n for length, n in counts.items() if limit <= length and 2 * length <= size)
        bound = max(bound, alone + sum(n for _, n in large) - (room - medium) // size * (medium > room))
    return bound


def complete_bins(counts: dict[int, int], size: int = SEQUENCE_TOKENS, max_nodes: int = MAX_NODES) -> Counter[Pattern]:
    """The fewest sequences that the search finds for pieces counted by length.

    Branches whose waste rules out fewer sequences than the best solution so far
    are cut off.  The search ends when the lower bound is met or after
    ``max_nodes`` branches; the best solution so far always holds every piece.
    """
    counts = {length: n for length, n in counts.items() if n}
    best = best_fit(counts, size)
    tokens = sum(length * n for length, n in counts.items())
    fewest, nodes = fewest_bins(counts, size), 0
    # A branch: counts left, waste so far, patterns chosen so far (linked from the last).
    stack: list[tuple[dict[int, int], int, tuple | None]] = [(counts, 0, None)]
    while stack and nodes < max_nodes and best.total() > fewest:
        left, waste, chain = stack.pop()
        nodes += 1
        if -(-(tokens + waste) // size) >= best.total():
            continue
        if not left:
            best = Counter()
            while chain:
                best[chain[0]] += chain[1]
                chain = chain[2]
            continue
        lengths = sorted(left, reverse=True)
        longest = lengths[0]
        after = left | {longest: left[longest] - 1}
        for filling in reversed(fillings(size - longest, lengths, after)):
            pattern = (longest, *filling)
            need = Counter(pattern)
            times = min(left[length] // n for length, n in need.items())
            rest = {length: n for length, had in left.items() if (n := had - times * need[length])}
            stack.append((rest, waste + times * (size - sum(pattern)), (pattern, times, chain)))
    return best


def pack(pieces: DataFrame, *, key: str = "doc_id", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    At most ``size`` counts reach the driver, and the places that come back are
    as few as the patterns; neither grows with the documents.
    """
    spark = pieces.sparkSession
    totals = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    patterns = complete_bins(totals, size)
    places, taken, first = [], Counter(), 0
    for pattern, times in patterns.items():
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + times, first, offset))
            taken[length] += times
            offset += length
        first += times
    slots = spark.createDataFrame(places, "slot_length long, low long, high long, first long, offset long")

    # Ranks within a length: pieces are ranked in groups, after the sizes of the groups before.
    groups = max(8, max(totals.values(), default=0) // RANKED_TOGETHER)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups)))
    sizes = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "part", F.expr(
        "sum(n) over (partition by length order by part) - n").alias("before"))
    ranked = grouped.join(before, ["length", "part"]).withColumn("rank", F.col("before") - 1 + F.expr(
        f"row_number() over (partition by length, part order by `{key}`, piece, ids_crc32)"))
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low"))
                         & (F.col("rank") < F.col("high")))
    return placed.select(*pieces.columns, (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per piece: key, piece, start, length, ids_crc32, sequence_id, offset.

    A sequence holds at most ``size`` tokens, without gaps from 0 on.  A null or
    empty text is a document of its end id alone.  Repeated rows are packed each;
    other columns are ignored; an empty table gives an empty result.
    """
    pieces = stage(token_pieces(docs, tokenizer_file, key=key, text=text, size=size, end_id=end_id), "pieces")
    return pack(pieces, key=key, size=size)
