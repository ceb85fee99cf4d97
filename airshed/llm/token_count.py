"""Count a text's tokens without encoding most of it.

Many words are a single token.  Which vocabulary strings encode alone as one
token is proved once, before any text is read.  A stretch of text equal to one
of them counts as one; only the rest goes through the merges.

Nulls and odd rows: a null text counts as an empty one, with no tokens; a null
id passes through; repeated rows are counted row by row; an empty table gives
an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import Remembering, Vocabulary, stretches


def merged_count(vocabulary: Vocabulary, part: str) -> int:
    """Tokens of a part after merging.  A line break before it keeps the model's added space away from it."""
    return len(vocabulary.library.encode("\n" + part)) - 2


def single_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The vocabulary strings that, encoded alone, give exactly one token."""
    return frozenset(s for s in vocabulary.ids if merged_count(vocabulary, s) == 1)


class Counter(Remembering):
    """Tokens of stretches of text: one for the proved strings, else as merging gives."""

    def __init__(self, model: bytes, single: frozenset[str]):
        super().__init__(lambda part: 1 if part in single else merged_count(vocabulary, part))
        vocabulary = Vocabulary(model)

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, stretches(text)))


@functools.lru_cache(maxsize=1)
def counter_of(model: bytes, single: frozenset[str]) -> Counter:
    """One counter per worker process, so that tasks share what it remembers."""
    return Counter(model, single)


def token_counts(
    docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``n_bytes``, ``n_tokens`` without begin and end ids, and ``over_limit`` per text."""
    shared = docs.sparkSession.sparkContext.broadcast((model, single_tokens(Vocabulary(model))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(*shared.value)
        for batch in batches:
            counts = [counter.count(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    read = docs.select(
        F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    counted = read.mapInArrow(run, f"{id_col} long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
