"""Byte-pair encoding that encodes repeated passages once.

A rolling hash over the characters cuts texts into chunks, so a passage that
several documents share falls into the same chunks wherever it stands.  A task
encodes each chunk once and reuses the result.  A cut may split a word; the two
halves are left open and encoded again as one word when the chunks are joined,
which gives exactly the encoding of the uncut text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 16
#: One position in this many ends a chunk.
MEAN_CHARS = 256
#: Texts this short are one chunk.
SHORT_CHARS = 64
#: Entries that a task remembers at most; it then starts afresh.
REMEMBERED_WORDS, REMEMBERED_CHUNKS = 1_000_000, 50_000
SPREAD = np.uint32(2654435761)


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def cuts(text: str, mean: int = MEAN_CHARS) -> list[int]:
    """Where chunks end: places whose preceding characters hash to a fixed remainder."""
    if len(text) < SHORT_CHARS:
        return [len(text)]
    rolled = np.frombuffer(text.encode("utf-32-le"), np.uint32) * SPREAD
    step = 1
    while step < WINDOW:  # each pass doubles the characters that a value covers
        rolled = rolled[step:] + (rolled[:-step] ^ (rolled[:-step] >> np.uint32(15))) * SPREAD
        step *= 2
    ends = np.flatnonzero((rolled >> np.uint32(7)) % np.uint32(mean) == 0) + WINDOW
    found = ends.tolist()
    if not found or found[-1] != len(text):
        found.append(len(text))
    return found


class ChunkEncoder:
    """Encodes texts like ``tokenizer``, with words and chunks remembered.

    The tokenizer must treat words between spaces independently of each other,
    as those do that drop white space before they encode.
    """

    def __init__(self, tokenizer: Tokenizer, mean: int = MEAN_CHARS):
        self.tokenizer, self.mean = tokenizer, mean
        self.words: dict[str, bytes] = {"": b""}
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {"": b""}
        new = [w for w in words if w not in self.words]
        for word, code in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.words[word] = pack(code.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian 32-bit numbers."""
        texts = [t.replace("\n", " ") for t in texts]
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks = {}
        pieces, new = [], {}
        for text in texts:
            start, own = 0, []
            for end in cuts(text, self.mean):
                own.append(chunk := text[start:end])
                if chunk not in self.chunks and chunk not in new:
                    new[chunk] = chunk.split(" ")
                start = end
            pieces.append(own)
        # The first and last word of a chunk stay open: their other halves may lie in the next chunk.
        self._learn({word for words in new.values() for word in words[1:-1]})
        known = self.words
        for chunk, words in new.items():
            self.chunks[chunk] = (words[0], b"".join([known[w] for w in words[1:-1]]), words[-1]) if len(words) > 1 else None
        joined = [self._join(own) for own in pieces]
        self._learn({part for parts in joined for part in parts if isinstance(part, str)})
        known = self.words
        return [b"".join([known[p] if isinstance(p, str) else p for p in parts]) for parts in joined]

    def _join(self, chunks: list[str]) -> list[str | bytes]:
        """Encoded insides of the chunks, and between them the words that the cuts went through."""
        out: list[str | bytes] = []
        open_word: list[str] = []
        for chunk in chunks:
            if (code := self.chunks[chunk]) is None:
                open_word.append(chunk)
                continue
            first, inside, last = code
            out += ["".join([*open_word, first]), inside]
            open_word = [last]
        return [*out, "".join(open_word)]


@cache
def _encoder(tokenizer_file: str) -> tuple[ChunkEncoder, Callable[[list[int]], bytes]]:
    """The encoder and decoder of this Python process; its next tasks find the words remembered."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.decoder is not None:
        return ChunkEncoder(tokenizer), lambda ids: tokenizer.decode(ids, skip_special_tokens=False).encode()
    # Without a decoder of its own, a tokenizer puts its tokens side by side with spaces between.
    names = {i: token.encode() for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return ChunkEncoder(tokenizer), lambda ids: b" ".join([names[i] for i in ids])


def encode_documents(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                     batch: int = 256) -> DataFrame:
    """Per document: key, n_tokens, ids_sha256, decoded_sha256.

    The ids are those of the whole text, and the decoded text is what the
    tokenizer makes of them.  Null counts as empty.  Repeated rows are each
    returned; other columns are ignored.  There is no shuffle; a task holds one
    batch of texts and a bounded memory of words and chunks.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decode = _encoder(tokenizer_file)
        for rows in batches:
            for at in range(0, len(rows), batch):
                part = rows.iloc[at:at + batch]
                codes = encoder.encode(part["text"].tolist())
                ids = [np.frombuffer(code, "<u4").tolist() for code in codes]
                yield pd.DataFrame({
                    key: part["key"], "n_tokens": [len(i) for i in ids],
                    "ids_sha256": [hashlib.sha256(code).hexdigest() for code in codes],
                    "decoded_sha256": [hashlib.sha256(decode(i)).hexdigest() for i in ids]})

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
