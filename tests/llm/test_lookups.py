"""Address rules and nearest vectors against brute-force versions."""

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from thermalytics.llm import jobs, nearest, url_rules

URLS = [None, "", "no address", "http://org", "http://org/", "HTTP://A.ORG/x?y#z", "http://example.org/es/1", "http://example.org/es",
        "https://www.example.org/en/17", "https://notexample.org/en/1", "http://x.com/fr/", "http://x.com/de/?q=/fr/",
        "http://com?/de/", "a://b://c/d", "http://É.COM/de/é", "http://example.org:80/es/", "http://x.com/de/", "http://x.com/de/"]


def judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in jobs.URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("stored", [False, True])
def test_verdicts(spark, sf001, stored):
    pages = (spark.read.parquet(os.path.join(sf001, "pages.parquet")) if stored else
             spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(3, URLS[3], "x")],
                                   "page_id long, url string, rule string"))
    rows = url_rules.judge_urls(pages, url_rules.rule_table(spark, jobs.URL_RULES)).collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url)


def test_verdicts_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = url_rules.rule_table(spark, jobs.URL_RULES).where("false")
    assert [r.verdict for r in url_rules.judge_urls(pages, none, default="block").collect()] == ["block"]
    assert url_rules.judge_urls(pages.where("false"), none).count() == 0


def brute_nearest(rows, asks, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v) and v}
    found = set()
    for q in filter(asks, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def test_nearest_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 200)  # eight vectors of three components
    draw = random.Random(1)
    rows = [(i, [draw.choice((-1.5, 0.25, 1.0, 3.7)) for _ in range(3)]) for i in range(150)]
    rows += [(i, [1.0, 1.0, 1.0]) for i in range(150, 220)]
    rows += [(300, None), (301, [None, 1.0, 1.0]), (302, [math.nan] * 3), (303, [math.inf, 0.0, 0.0]), (304, []),
             (310, [1.0, 2.0]), (311, [2.0, 2.0]), (None, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, id int")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.vec_id is not None]
    found = nearest.nearest(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == brute_nearest(rows, lambda i: i % 10 == 0)
    assert nearest.nearest(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_nearest_with_large_components(spark):
    rows = [(i, [1e7 if i % 3 == 0 else i / 7, -1.0, 0.5 * i]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == brute_nearest(rows, lambda i: i % 10 == 0)


def test_nearest_stored_vectors(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()]
    found = jobs.nearest_vectors(spark, sf0001).collect()
    assert {tuple(r) for r in found} == brute_nearest(rows, lambda i: i % 50 == 0)
