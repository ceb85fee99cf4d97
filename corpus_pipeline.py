"""Prepare a document table for language-model training, stage by stage.

Toxic documents go, one document stays of each group of near copies, documents
that hold passages of a benchmark go, personal data is masked, and what is left
is encoded as token ids.

Each stage takes the documents that its predecessor kept.  Its result is
written as Parquet in the shared checkpoint folder and read again, so a lost
executor never sets the run back by more than one stage.  An empty table passes
through all stages; what each does with nulls and odd rows is said where its
operator is defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import benchmark_leaks, jaccard_join, jobs, personal_data, piece_encoding, toxicity
from airshed.session import checkpoint_dir, fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a classifier, taught by the folder's labels, doesn't call toxic."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    return jaccard_join.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the folder's benchmark."""
    return benchmark_leaks.without_leaks(docs, jobs.table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the personal data in their texts masked and ``n_chars`` brought up to date."""
    hidden = personal_data.masked(docs, personal_data.train(docs))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return piece_encoding.token_ids(docs, jobs.piece_model())


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask personal data", mask_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs, out = jobs.table(spark, folder, "documents"), fresh_folder(checkpoint_dir(spark), "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
