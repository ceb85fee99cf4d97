"""Each corpus job over the tables of one folder, with the settings for production use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (
    benchmark_leaks, chat, jaccard_join, page_text, personal_data, piece_encoding, pieces, quality, quality_classifier,
    token_alignment, token_count, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def piece_model() -> bytes:
    """The merge vocabulary for token ids, from the folder that ``TOKENIZER_DIR`` names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def byte_level_model() -> str:
    """The byte-level merge vocabulary, from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return piece_encoding.round_trip(table(spark, folder, "documents"), piece_model())


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    return token_count.token_counts(table(spark, folder, "documents"), piece_model())


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that begins no longer one, rendered for training."""
    return chat.conversations(table(spark, folder, "conversations"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    judged = quality.judge(table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("quality", 6).alias("quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to be good text, as the folder's labels teach it."""
    docs = table(spark, folder, "documents")
    return quality_classifier.score(docs, quality_classifier.train(docs, table(spark, folder, "labels")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.alignment(table(spark, folder, "documents"), byte_level_model(), piece_model())


def passages_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a benchmark item that a document holds."""
    return benchmark_leaks.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(table(spark, folder, "pages"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier that the folder's labelled documents teach."""
    return toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to be toxic."""
    return toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in every document, with counts per kind of what the base patterns find."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.train(docs))
    base = F.filter("spans", lambda s: s["base"])
    is_a = lambda kind: lambda s: s["kind"] == kind
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter(base, is_a(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
