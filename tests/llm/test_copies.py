"""Exact copies, near copies and boilerplate lines against brute-force versions."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from thermalytics.llm import exact_copies, ngram_join, site_lines
from thermalytics.llm.components import components

DOCS = "doc_id long, text string, source string, lines string"


def frame(spark, texts):
    """Documents with a column whose name clashes with one the operators use."""
    return spark.createDataFrame([(i, t, f"s{i % 2}", "other") for i, t in enumerate(texts)], DOCS)


def expected_copies(texts):
    whole = [t or "" for t in texts]
    last = {t: i for i, t in enumerate(whole)}
    return {(i, last[t], whole.count(t), last[t] == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(whole)}


TEXTS = ["", None, "a", "b", "a", "abcdefgh", "abcdefgx", "abcdefgh", "abcd", "éfgh" * 9, "éfgh" * 9, "\n", "ab" * 40,
         "ab" * 40 + "c", "ab" * 40]


@pytest.mark.parametrize("frequent", [0, 2, 1024])
def test_copy_groups_name_texts_by_blocks(spark, monkeypatch, frequent):
    monkeypatch.setattr(exact_copies, "FREQUENT_COPIES", frequent)
    found = exact_copies.copy_groups(frame(spark, TEXTS), block=4).collect()
    assert {tuple(r) for r in found} == expected_copies(TEXTS)


def test_blocks_with_one_fingerprint_keep_their_own_names(spark):
    found = exact_copies.copy_groups(frame(spark, TEXTS), block=4, fingerprint=lambda key: F.pmod(F.xxhash64(key), F.lit(2)))
    assert {tuple(r) for r in found.collect()} == expected_copies(TEXTS)


def test_copies_in_the_stored_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    keep = {}
    for r in rows:
        keep[r.text or ""] = max(keep.get(r.text or "", r.doc_id), r.doc_id)
    found = {r.doc_id: r.keep_id for r in exact_copies.copy_groups(docs).collect()}
    assert found == {r.doc_id: keep[r.text or ""] for r in rows}
    assert exact_copies.drop_copies(docs).count() == len(keep)


def test_rows_that_repeat_a_key_or_have_none(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "b"), (None, "d"), (None, "d"), (None, "a"), (None, "e"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.text or "") for r in exact_copies.drop_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, "a"), (2, "c"), (3, "b"), (None, "d"), (None, "e"), (4, "")], key=str)


def test_documents_without_a_key_are_no_near_copies(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "One two"), (None, "three"), (None, "four")], "doc_id long, text string")
    found = {(r.doc_id, r.text) for r in ngram_join.drop_near_copies(docs).collect()}
    assert found == {(1, "one two"), (None, "three"), (None, "four")}


def test_empty_tables(spark):
    empty = frame(spark, ["a"]).where("false")
    assert exact_copies.copy_groups(empty).count() == 0
    assert ngram_join.near_copies(empty).count() == 0
    assert site_lines.drop_site_lines(empty).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    """Smallest linked id of each document, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    name = {i: i for i in texts}

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if 3 * len(x) <= 4 * len(y) and 3 * len(y) <= 4 * len(x):
                common = len(x & y)
                if 100 * common >= 75 * (len(x) + len(y) - common):
                    low, high = sorted((top(a), top(b)))
                    name[high] = low
    return {i: (len(sets[i]), top(i)) for i in texts}


def test_near_copies_of_made_up_texts(spark):
    """Edited copies around the threshold, a chain of edits, a shared passage and odd rows."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts = ["", None, "   ", "One two", "one  TWO", "one two three four five", "one two three four five"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(8, 150))
        for edits in range(5):
            copy = list(base)
            for _ in range(edits * len(base) // 60):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
        chain = list(base)
        for _ in range(5):
            chain = [*chain[max(1, len(chain) // 12):], *draw.choices(words, k=max(1, len(chain) // 12))]
            texts.append("\n".join(chain))
        texts.append(" ".join(draw.choices(words, k=100) + passage))
    found = ngram_join.near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(dict(enumerate(texts)))


def test_a_longer_copy_of_a_frequent_passage_is_linked(spark):
    """Most of the n-grams that stand for the longer text are its own, the others are common."""
    draw = random.Random(11)
    while True:
        passage = [f"w{draw.random()}" for _ in range(150)]
        known = set(ngram_join.ngrams(" ".join(passage)).tolist())
        longer = " ".join([*passage, *(f"x{draw.random()}" for _ in range(48))])
        listed = ngram_join.ngrams(longer)[:ngram_join.LISTED].tolist()
        if len(known.intersection(listed)) <= 22:
            break
    texts = [" ".join(passage), *(" ".join([*passage[:-1], f"y{i}"]) for i in range(130)), longer]
    found = ngram_join.near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(dict(enumerate(texts)))
    assert {r.component_id for r in found} == {0}


def test_near_copies_in_the_stored_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(docs).collect()}
    assert found == brute_components(texts)


def test_the_tree_finds_what_the_bound_allows():
    """Every pair that the summed minima do not rule out, no other, and none with equal labels."""
    draw = np.random.default_rng(3)
    centres = draw.poisson(3, (12, ngram_join.GROUPS))
    points = np.maximum(centres[draw.integers(0, 12, 300)] + draw.integers(-1, 2, (300, ngram_join.GROUPS)), 0)
    labels = draw.integers(0, 5, 300)
    sizes = points.sum(axis=1)
    overlap = np.minimum(points[:, None], points[None]).sum(axis=2)
    allowed = (175 * overlap >= 75 * (sizes[:, None] + sizes)) & (labels[:, None] != labels)
    blocks = ngram_join.CountTree(points.astype(np.uint32), 75).pairs(labels)
    assert {frozenset(p) for a, b in blocks for p in zip(a.tolist(), b.tolist(), strict=True)} == {
        frozenset(p) for p in np.argwhere(allowed).tolist()}


def test_the_largest_group_is_searched_in_little_memory():
    points = np.random.default_rng(4).poisson(3, (ngram_join.TOGETHER, ngram_join.GROUPS)).astype(np.uint32)
    labels = np.arange(len(points))
    tracemalloc.start()
    pairs = sum(len(a) for a, _ in ngram_join.CountTree(points // 3, 40).pairs(labels))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs > 10 * len(points)
    assert peak < 50e6


def test_each_candidate_pair_is_found_once_however_ngrams_are_dealt(spark, monkeypatch):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join(w if draw.random() > 0.02 else f"x{i}" for w in base) for i in range(40)]
    sets = ngram_join.sketches(frame(spark, texts).select(F.col("doc_id").alias("id"), "text"))
    rows = sets.join(ngram_join.first_ngrams(sets), "id").withColumn("label", F.col("id") % 7)
    first = {r.id: set(r.first) for r in rows.select("id", "first").collect()}
    allowed = {(a, b) for a in first for b in first if a > b and a % 7 != b % 7 and len(first[a] & first[b]) >= 3}
    found = []
    for together in (4096, 6):
        monkeypatch.setattr(ngram_join, "TOGETHER", together)
        pairs = [tuple(r) for r in ngram_join.candidates(rows).collect()]
        assert len(pairs) == len(set(pairs))
        found.append(set(pairs))
    assert found[0] == found[1] <= allowed
    sizes = {i: shingles(t) for i, t in enumerate(texts)}
    assert {(a, b) for a, b in allowed if 4 * len(sizes[a] & sizes[b]) >= 3 * len(sizes[a] | sizes[b])} <= found[0]
    assert found[0]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_lines_that_a_site_repeats_are_dropped(spark):
    texts = [f"menu\nown {i}\n" + ("footer" if i % 4 else "own too") for i in range(40)] + [None, "", "menu\nmenu"]
    rows = site_lines.drop_site_lines(frame(spark, texts), max_ratio=0.6, min_pages=2).collect()
    by_site = {s: [t for i, t in enumerate(texts) if i % 2 == s] for s in (0, 1)}
    for r in rows:
        pages = by_site[r.doc_id % 2]
        held = {}
        for page in pages:
            for line in set((page or "").split("\n")) if page is not None else ():
                held[line] = held.get(line, 0) + 1
        body = texts[r.doc_id]
        left = None if body is None else "\n".join(x for x in body.split("\n") if held[x] <= 0.6 * len(pages))
        assert r.text == left
        assert r.lines == "other"


def test_stored_tables_with_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(data_dir(), "odd", "documents.parquet"))
    n = docs.count()
    assert exact_copies.copy_groups(docs).count() == n
    assert ngram_join.near_copies(docs).count() == n
    assert site_lines.drop_site_lines(docs).count() == n
