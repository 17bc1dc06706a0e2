"""Repeated passages against a brute-force version.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from thermalytics.llm import jobs, repeated_passages


def brute_cut(texts):
    """Per text its repeated spans and what is left, by looking at every string of 100 bytes."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(text[at:at + 100])
        edges = np.flatnonzero(np.diff([0, *gone, 0])).reshape(-1, 2).tolist()
        out.append(([tuple(e) for e in edges], bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return out


def some_texts():
    draw = random.Random(11)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randrange(2, 9))) for _ in range(n))
    license_, poem = words(60), words(200)
    texts = [words(draw.randrange(1, 120)) for _ in range(60)]
    texts += [words(draw.randrange(9)) + license_ + words(draw.randrange(30)) for _ in range(40)]
    texts += [poem[a:a + draw.randrange(90, 400)] for a in draw.choices(range(500), k=40)] + [poem, poem, poem[:400] + "x" + poem[401:]]
    texts += ["", None, "-" * 1000, "ab" * 300 + "c", "-" * 99, "-" * 100, "ab" * 300]
    return texts


@pytest.mark.parametrize("small", [False, True])
def test_cut_repeats(spark, small):
    sizes = {"block": 700, "held": 8, "together": 3, "sampled": 1} if small else {}
    texts = some_texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bytes string").repartition(6)
    found = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in repeated_passages.cut_repeats(table, **sizes).collect()}
    expected = brute_cut([(t or "").encode() for t in texts])
    assert [found[i] for i in range(len(texts))] == expected


def test_repeated_rows_and_null_keys(spark):
    text = " ".join(map(str, range(60)))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 9, r.n_bytes, len(r.kept)) for r in repeated_passages.cut_repeats(table).collect())
    assert found == [(1, len(text), len(text))] * 2 + [(2, 0, 0), (9, len(text), 0)]
    assert repeated_passages.cut_repeats(table.where("false")).count() == 0


def test_levels_stay_few():
    import pandas as pd
    index = repeated_passages.Levels()
    for i in range(100):
        batch = pd.DataFrame({"id": [i], "version": 0, "start": 0, "mark": i % 50, "suffix": i % 50})
        assert index.known(batch).tolist() == [i >= 50]
        index.add(batch)
        assert len(index.levels) <= 7


def test_stored_documents(spark, sf0001):
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()]
    expected = {(i, len(t), len(t) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
                for (i, t), (spans, kept) in zip(texts, brute_cut([t for _, t in texts]), strict=True)}
    assert {tuple(r) for r in jobs.documents_without_repeats(spark, sf0001).collect()} == expected
