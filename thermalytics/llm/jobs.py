"""Corpus jobs over the stored tables: each is ``(spark, root) -> DataFrame``.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.llm import (
    chunk_bpe,
    exact_copies,
    html_text,
    language,
    nearest,
    ngram_join,
    packing,
    personal_data,
    repeated_passages,
    site_lines,
    url_rules,
)
from thermalytics.sources.tables import read_table

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every stored web page, without what surrounds it."""
    return html_text.extract_main_text(read_table(spark, root, "pages"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address rules let each stored page into the corpus, and by which rule."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), url_rules.rule_table(spark, URL_RULES))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, and where it stands."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word passages."""
    return ngram_join.near_copies(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored vector, among all others."""
    return nearest.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that more than a twentieth of their source's documents repeat."""
    return site_lines.drop_site_lines(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return chunk_bpe.encode_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles fitted on three quarters of them."""
    docs = read_table(spark, root, "documents")
    profiles = language.language_profiles(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify(docs, profiles).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts, and which one stays."""
    return exact_copies.copy_groups(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stood somewhere before, and a digest of the rest."""
    found = repeated_passages.cut_repeats(read_table(spark, root, "documents"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
