"""Personal data in texts, found by weakly supervised labelers.

Four strict patterns (e-mail, IP address, card and phone number) are always
reported.  Looser forms, such as spelled-out e-mail addresses and phone numbers
without a country code, are candidates that three labelers vote on: a pattern, a
list of cue words, and the surroundings.  Expectation-maximisation estimates from
all votes how reliable each labeler is; the resulting probabilities train a
logistic classifier, which decides on the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalytics.llm.staging import stage

KINDS = ("email", "ip", "card", "phone")
#: Possessive and anchored forms: they match what the plain patterns match, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)\b[a-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[a-z]{2,12})+\b",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{4}(?![0-9.-])",
}
SHAPE = {
    "email": r"(?i)(?:\(at\)|\[at\]| at ).*(?:\(dot\)|\[dot\]| dot )",
    "phone": r"^(?:\(0?[2-9][0-9]{2}\)|0?[2-9][0-9]{2})[ ./-][2-9][0-9]{2}[ .-][0-9]{4}$",
}
CUES = (r"(?i)\b(?:e-?mail|mail|contact|write to|reach|call|phone|tel|telephone|mobile|cell|fax|whatsapp|telefon|"
        r"handy|kontakt|téléphone|portable|courriel|correo|teléfono|móvil|contacto)\b")
COUNTER_CUES = r"(?i)\b(?:order|invoice|isbn|issn|version|part|serial|ref|item|page|id)\b"
#: Characters before a span that the cue words are looked for in.
NEAR = 40
ACCEPT = 0.9
#: Elements of an array that are added up one by one.
PART = 256
FEATURES = ("shape", "cue", "counter", "after_colon", "near_strict")
LABELERS = 3


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number what all numbers before it come to, starting from 0.

    Spark copies an array that grows by one element, so long ones are built from
    parts of :data:`PART` elements.
    """
    def running(part: Column, first: Column) -> Column:
        none = F.expr("cast(array() as array<int>)")
        return F.aggregate(part, F.struct(first.alias("at"), none.alias("out")), lambda state, x: F.struct(
            add(state["at"], x).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out")), lambda state: state["out"])

    last = F.greatest(F.floor((F.size(values) - 1) / PART), F.lit(0)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * PART + 1, F.lit(PART)))
    return _bound(parts, lambda parts: F.flatten(F.zip_with(
        parts, running(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), add)), F.lit(0)), running)))


def _matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left: start, end (exclusive, in characters) and the words found."""
    def place(pairs: Column) -> Column:
        starts = _before(F.transform(pairs, lambda pair: pair["gap"] + F.length(pair["found"])), lambda a, b: a + b)
        return F.zip_with(pairs, starts, lambda pair, at: F.struct(
            (at + pair["gap"]).alias("start"), (at + pair["gap"] + F.length(pair["found"])).alias("end"),
            pair["found"].alias("found")))

    pairs = _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
        lambda gap, word: F.struct(F.length(gap).alias("gap"), word.alias("found"))))
    return _bound(pairs, place)


def _luhn(digits: Column) -> Column:
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid_spans(text: Column, place: int, kind: str) -> Column:
    found = F.filter(_matches(text, STRICT[kind]), lambda m: _valid(kind, m["found"]))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end")))


def strict_spans(text: Column) -> Column:
    """All strict matches of a text: start, order of the kind, end; sorted."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    parts = []
    for i, kind in enumerate(KINDS):
        spans = _valid_spans(text, i, kind)
        mark = {"email": "@", "phone": "+"}.get(kind)
        may = F.contains(text, F.lit(mark)) if mark else text.rlike("[0-9]")
        parts.append(F.when(may, spans).otherwise(none))
    return F.array_sort(F.concat(*parts))


def candidate_spans(text: Column, strict: Column) -> Column:
    """Looser matches that touch no strict one, with what the labelers and the classifier look at."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,shape:int,cue:int,counter:int,"
                  "after_colon:int,near_strict:int>>)")

    def looser(kind: str) -> Column:
        def describe(m: Column) -> Column:
            before = F.substring(text, F.greatest(m["start"] - NEAR, F.lit(0)) + 1, F.least(m["start"], F.lit(NEAR)))
            near = F.exists(strict, lambda s: (s["start"] < m["end"] + 100) & (s["end"] > m["start"] - 100))
            flags = {"shape": m["found"].rlike(SHAPE[kind]), "cue": before.rlike(CUES),
                     "counter": before.rlike(COUNTER_CUES), "after_colon": before.rlike(r":\s*$"), "near_strict": near}
            return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                            *(flags[name].cast("int").alias(name) for name in FEATURES))

        free = F.filter(_matches(text, LOOSE[kind]), lambda m: ~F.exists(
            strict, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
        may = text.rlike(r"(?i)[\[( ]at[\]) ]") if kind == "email" else text.rlike("[0-9]{4}")
        return F.when(may, F.transform(free, describe)).otherwise(none)

    return F.concat(*map(looser, LOOSE))


@dataclass(frozen=True)
class SpanModel:
    """Weights of the final classifier: one for each of FEATURES, and a constant."""

    weights: tuple[float, ...]
    constant: float

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.constant)
        for name, weight in zip(FEATURES, self.weights, strict=True):
            score = score + span[name] * weight
        return score >= math.log(ACCEPT / (1 - ACCEPT))


def _votes(seen: dict[str, int]) -> tuple[int, ...]:
    """Pattern, cue-word and context labeler: 1 for personal data, 0 against, -1 for no vote."""
    return (seen["shape"], 1 if seen["cue"] else 0 if seen["counter"] else -1,
            1 if seen["after_colon"] or seen["near_strict"] else -1 if seen["cue"] else 0)


def fit_model(found: DataFrame, rounds: int = 50) -> SpanModel:
    """Fit on the candidates of the whole corpus.

    Candidates are counted by their features, 32 combinations at most; only the
    counts reach the driver.  Without any candidate the prior alone remains.
    """
    counts = (found.select(F.explode("candidates").alias("c")).groupBy(*(F.col(f"c.{f}").alias(f) for f in FEATURES))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    rows = [({f: r[f] for f in FEATURES}, r["n"]) for r in counts]
    votes = [(_votes(seen), n) for seen, n in rows]
    # A labeler starts as right four times in five; pseudo-counts keep that belief where votes are few.
    hit, miss, prior = [0.8] * LABELERS, [0.2] * LABELERS, 0.5
    chance = [0.5] * len(rows)
    for _ in range(rounds):
        for r, (vote, _n) in enumerate(votes):
            yes, no = prior, 1 - prior
            for j, v in enumerate(vote):
                if v >= 0:
                    yes *= hit[j] if v else 1 - hit[j]
                    no *= miss[j] if v else 1 - miss[j]
            chance[r] = yes / (yes + no)
        total = sum(n for _, n in votes)
        prior = (5 + sum(p * n for p, (_, n) in zip(chance, votes, strict=True))) / (10 + total)
        for j in range(LABELERS):
            cast = [(p, v[j], n) for p, (v, n) in zip(chance, votes, strict=True) if v[j] >= 0]
            hit[j] = (8 + sum(p * n for p, v, n in cast if v)) / (10 + sum(p * n for p, _, n in cast))
            miss[j] = (2 + sum((1 - p) * n for p, v, n in cast if v)) / (10 + sum((1 - p) * n for p, _, n in cast))

    weights, constant = [0.0] * len(FEATURES), math.log(prior / (1 - prior))
    total = max(1, sum(n for _, n in rows))
    for _ in range(2000):
        slope, shift = [-0.001 * w for w in weights], 0.0
        for (seen, n), p in zip(rows, chance, strict=True):
            x = constant + sum(w * seen[f] for w, f in zip(weights, FEATURES, strict=True))
            error = (p - 1 / (1 + math.exp(-x))) * n / total
            shift += error
            for i, f in enumerate(FEATURES):
                slope[i] += error * seen[f]
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
        constant += shift
    return SpanModel(tuple(weights), constant)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def with_spans(docs: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``row`` with the columns ``keep`` of ``docs``, and ``strict_spans`` and ``spans``: arrays of (start, kind, end).

    ``kind`` is the place in :data:`KINDS`.  Every strict match is in both;
    ``spans`` also has the accepted candidates.  Null and empty texts have no
    spans.  Rows are judged on their own, so repeated rows get equal results.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.struct(*keep).alias("row"), strict_spans(body).alias("strict_spans"), body.alias("_body"))
    found = stage(found.withColumn("candidates", candidate_spans(F.col("_body"), F.col("strict_spans")))
                  .drop("_body"), "personal-data")
    model = fit_model(found)
    more = F.transform(F.filter("candidates", model.accepts), lambda c: F.struct(c["start"], c["kind"], c["end"]))
    return found.withColumn("spans", F.array_sort(F.concat("strict_spans", more))).drop("candidates")


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the digest cover the strict matches, ``spans`` lists all.
    """
    found = with_spans(docs, text=text, keep=(key,))
    kinds = F.transform("strict_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select(F.col("row")[key].alias(key), *counts, F.sha2(F.encode(_listed(F.col("strict_spans")), "UTF-8"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind, such as ``<EMAIL>``.

    Spans that overlap are replaced together, under the name of the first.  Null
    texts stay null; every row and column stays.
    """
    found = with_spans(docs, text=text, keep=docs.columns)
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    body = F.col("row")[text]

    def replace(span: Column, done: Column) -> Column:
        gap = F.substring(body, done + 1, span["start"] - done)
        return F.when(span["start"] >= done, F.concat(gap, F.get(names, span["kind"]))).otherwise("")

    ends = F.transform("spans", lambda span: span["end"])
    pieces = F.zip_with("spans", _before(ends, lambda a, b: F.greatest(a, b)), replace)
    masked = F.concat(F.array_join(pieces, ""), F.substring(body, F.array_max(ends) + 1, F.length(body)))
    masked = F.when(F.size("spans") > 0, masked).otherwise(body)
    return found.select(*(masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
