"""Text quality from rules that vote, weighted by how reliable each one proves to be.

A filter that asks a text to pass every rule throws away good texts whenever
one rule misfires.  Here each rule votes for good text, for junk, or abstains.
Expectation-maximisation over the votes of the whole corpus estimates how often
each rule is right, without labels, and a text is kept if the posterior
probability that it is good is at least a half.  A short list of base rules
(too few words, or mostly repeated word windows) rejects a text outright.

Nulls and odd rows: a null text counts as an empty one, which fails the base
rules; a null id passes through; repeated rows are judged row by row; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from . import words as W

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters",
            "n_lines", "n_marks", "n_bare_words")

#: Name, the SQL measure voted on, the value up to which it speaks for good text, and from which for junk.
#: Kinds of junk differ, so each kind has more than one rule that notices it: agreement is what tells a rule's worth.
RULES = (
    ("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.2),
    ("few_letters", "1 - try_divide(n_letters, word_chars)", 0.1, 0.15),
    ("bare_words", "try_divide(n_bare_words, n_words)", 0.05, 0.2),
    ("capitals", "try_divide(n_upper, n_letters)", 0.15, 0.5),
    ("exclamations", "try_divide(n_marks, n_words)", 0.05, 0.3),
    ("repeats", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    ("same_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
)


def _repeated_words(found: W.Words, chunk: W.Chunk) -> np.ndarray:
    """Per text, the words that lie in a three-word window which the text holds at least twice."""
    first, hashes = W.windows(found, 3)
    own = W.mixed(hashes + found.text[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    inside = np.zeros(len(found.text), bool)
    for k in range(3):
        inside[first[again] + k] = True
    return np.bincount(found.text[inside], minlength=len(chunk))


def _repeated_lines(found: W.Words, chunk: W.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Per text, lines that hold a word, and those of them equal to an earlier one."""
    starts, ends, text = W.stretches(chunk, chunk.data != 10)
    place = np.searchsorted(found.starts, starts)
    full = (place < len(found.starts)) & (np.append(found.starts, len(chunk.data) + 1)[place] < ends)
    starts, ends, text = starts[full], ends[full], text[full]
    own = W.mixed(W.Hasher(chunk.data).of(starts, ends) + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, kept = np.unique(own, return_index=True)
    lines = np.bincount(text, minlength=len(chunk))
    return lines, lines - np.bincount(text[kept], minlength=len(chunk))


def measure_chunk(chunk: W.Chunk) -> dict[str, np.ndarray]:
    """The measures of every text of a chunk."""
    data, found = chunk.data, W.words(chunk)
    lines, same = _repeated_lines(found, chunk)
    upper, first_byte = (data >= 65) & (data <= 90), (data & 0xC0) != 0x80
    letters = np.append(0, np.cumsum(W.LETTER[data]))
    bare = letters[found.ends] == letters[found.starts]
    return {
        "n_words": np.bincount(found.text, minlength=len(chunk)),
        "word_chars": W.per_text(W.NOT_SPACE[data] & first_byte, chunk),
        "n_symbols": W.per_text(_IS_SYMBOL[data], chunk),
        "n_dup_lines": same,
        "n_repeat_words": _repeated_words(found, chunk),
        "n_upper": W.per_text(upper, chunk),
        "n_letters": W.per_text(W.LETTER[data] & first_byte, chunk),
        "n_lines": lines,
        "n_marks": W.per_text(data == 33, chunk),
        "n_bare_words": np.bincount(found.text[bare], minlength=len(chunk)),
    }


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id and ``MEASURES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure_chunk(chunk) for chunk in W.chunks(batch.column(1))]
            columns = [np.concatenate([p[m] for p in parts]) if parts else np.zeros(0) for m in MEASURES]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c.astype(np.int64)) for c in columns]], [id_col, *MEASURES])

    ids = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    return ids.mapInArrow(run, f"{id_col} long, " + ", ".join(f"{m} long" for m in MEASURES))


def votes() -> list[Column]:
    """One column per rule: 1 for good text, -1 for junk, 0 to abstain (also where the measure has no value)."""
    return [
        F.when(F.expr(share) <= good, 1).when(F.expr(share) >= junk, -1).otherwise(0).alias(f"vote_{name}")
        for name, share, good, junk in RULES
    ]


def fit_votes(
    patterns: np.ndarray, counts: np.ndarray, start: np.ndarray | None = None, steps: int = 200
) -> tuple[float, np.ndarray]:
    """Estimate the share of good texts and each rule's reliability from vote patterns and their counts.

    Returns the prior log-odds and, per rule, the log-odds that a vote for junk
    and a vote for good text add.  An abstention adds nothing.  Unless ``start``
    says how likely each pattern is good at first, any vote for junk is taken
    at its word; a rule never counts as worse than chance, which keeps the two
    classes from trading places.
    """
    good = np.where((patterns < 0).any(1), 0.1, 0.95) if start is None else start
    prior, weights = 0.0, np.zeros((patterns.shape[1], 2))
    for _ in range(steps):
        share = ((counts * good).sum() + 1) / (counts.sum() + 2)
        prior = np.log(share / (1 - share))
        for j in range(patterns.shape[1]):
            voted_good, voted_junk = patterns[:, j] > 0, patterns[:, j] < 0
            of_good = np.array([(counts * good)[v].sum() + s for v, s in ((voted_junk, 0.1), (voted_good, 1.9))])
            of_junk = np.array([(counts * (1 - good))[v].sum() + s for v, s in ((voted_junk, 1.0), (voted_good, 1.0))])
            odds = np.log(of_good / of_good.sum()) - np.log(of_junk / of_junk.sum())
            weights[j] = min(odds[0], 0.0), max(odds[1], 0.0)
        fitted = prior + (patterns < 0) @ weights[:, 0] + (patterns > 0) @ weights[:, 1]
        new = 1 / (1 + np.exp(-fitted))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return prior, weights


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, ``base_failed``, ``quality`` (posterior probability of good text) and ``kept`` per row.

    The measures go once to the shared checkpoint folder, since both the
    estimate and the verdict read them.  Only counts per vote pattern, at most
    three to the number of rules, reach the driver.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measures(docs, id_col, text_col).checkpoint()
    names = [f"vote_{r[0]}" for r in RULES]
    voted = measured.select("*", *votes())
    found = voted.groupBy(*names).count().collect()
    logit = F.lit(0.0)
    if found:
        patterns = np.array([[row[n] for n in names] for row in found])
        prior, weights = fit_votes(patterns, np.array([row["count"] for row in found], float))
        logit = F.lit(float(prior))
        for name, (junk, good) in zip(names, weights):
            logit += F.when(F.col(name) < 0, float(junk)).when(F.col(name) > 0, float(good)).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.select("*", failed.alias("base_failed"), (1 / (1 + F.exp(-logit))).alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
