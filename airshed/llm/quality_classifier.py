"""Score text quality with a linear classifier learned from labelled documents.

A text is the set of its n-grams: words and pairs of words, the shapes of word
endings (``AAA``, ``aa.``, ``|``) and pairs of them, and how much of the text
repeats itself.  Each n-gram is scaled by how much more often good texts have
it than bad ones, as a log ratio, and a linear model with hinge loss is fitted
on top by dual coordinate descent.  Part of the labelled rows doesn't train but
turns margins into scores: the cut that separates the labels best there scores
``KEEP_FROM``.

Training reads a bounded sample; every text is scored, whole.

Nulls and odd rows: a null text scores like an empty one; a null id passes
through and is not held out; rows with a null label teach nothing; repeated
rows are scored row by row.  Without any label, or with labels of one kind
only, every text scores one half.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words as W
from .toxicity import best_cut, held_out

BUCKETS = 1 << 18
#: Labelled documents of each label that training reads at most, and bytes of each.
MOST_OF_A_LABEL, MOST_BYTES = 4_000, 1 << 16
#: One in so many of the sample turns margins into scores and doesn't train.
SCALING_SHARE = 4
#: How dear a wrong margin is, and passes over the sample.
COST, PASSES = 1.0, 20
#: The score from which on a text counts as good.
KEEP_FROM = 0.3
#: Bytes of a word's ending whose shape counts.
ENDING = 3

_BYTE = np.arange(256)
#: Capitals as A, digits as 0, other letters as a, and every other byte as it is.
SHAPE = np.where((_BYTE >= 65) & (_BYTE <= 90), 65, np.where((_BYTE >= 48) & (_BYTE <= 57), 48, np.where(W.LETTER, 97, _BYTE))).astype(np.uint8)


class Grams:
    """The distinct n-grams of some texts as bucket numbers, text after text."""

    def __init__(self, buckets: np.ndarray, starts: np.ndarray):
        #: ``starts`` has one entry more than there are texts.
        self.buckets, self.starts = buckets, starts

    @classmethod
    def of(cls, chunk: W.Chunk) -> Grams:
        found = W.words(chunk, fold=W.LOWER)
        shapes = W.Words(found.starts, found.ends, found.text, W.Hasher(SHAPE[chunk.data]).of(
            np.maximum(found.starts, found.ends - ENDING), found.ends))
        texts, hashes = [], []
        for kind, (words, size) in enumerate(((found, 1), (found, 2), (shapes, 1), (shapes, 2))):
            first, grams = W.windows(words, size)
            texts.append(words.text[first])
            hashes.append(W.mixed(grams + np.uint64(kind + 1)) >> np.uint64(64 - 18))
        first, windows = W.windows(found, 3)
        texts.append(np.arange(len(chunk)))
        hashes.append(cls.repetition(found.text[first], windows, len(chunk)))
        keys = np.unique(np.concatenate(texts).astype(np.uint64) * np.uint64(BUCKETS) + np.concatenate(hashes))
        text, buckets = np.divmod(keys.astype(np.int64), BUCKETS)
        return cls(buckets, np.searchsorted(text, np.arange(len(chunk) + 1)))

    @staticmethod
    def repetition(text: np.ndarray, windows: np.ndarray, n: int) -> np.ndarray:
        """Per text a bucket for how many tenths of its three-word windows repeat earlier ones."""
        own = W.mixed(windows + W.mixed(text.astype(np.uint64)))
        _, first = np.unique(own, return_index=True)
        every, new = np.bincount(text, minlength=n), np.bincount(text[first], minlength=n)
        return (10 * (every - new) // np.maximum(every, 1)).astype(np.uint64)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text(self, k: int) -> np.ndarray:
        return self.buckets[self.starts[k]: self.starts[k + 1]]


def log_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of its share among good texts' n-grams over that among bad ones'."""
    counts = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == kind]), minlength=BUCKETS) + 1.0 for kind in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(texts: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights that minimise squared hinge loss, found one text's dual variable at a time.  The last one is the base."""
    rng, weights, dual = np.random.default_rng(seed), np.zeros(BUCKETS + 1), np.zeros(len(texts))
    # Both labels weigh the same, however many texts have them.
    cost = COST * len(signs) / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    steep = np.array([v @ v + 1 for v in values]) + 1 / (2 * cost)
    for _ in range(PASSES):
        for k in rng.permutation(len(texts)):
            slope = signs[k] * (weights[texts[k]] @ values[k] + weights[-1]) - 1 + dual[k] / (2 * cost[k])
            new = max(dual[k] - slope / steep[k], 0.0)
            if new != dual[k]:
                step = (new - dual[k]) * signs[k]
                weights[texts[k]] += step * values[k]
                weights[-1] += step
                dual[k] = new
    return weights


def fit_slope(margins: np.ndarray, good: np.ndarray) -> float:
    """Slope of the logistic curve that fits margins to labels best, by Newton's method."""
    n_good, n_bad = good.sum(), (1 - good).sum()
    # Never quite sure, as the sample is small.
    wanted = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs, at = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ inputs, -30, 30)))
        curve = (inputs * np.maximum(p * (1 - p), 1e-6)) @ inputs.T + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, inputs @ (p - wanted) + 1e-3 * at), -5, 5)
    return max(float(at[0]), 1.0)


class QualityModel:
    """Log ratios, weights, and the curve from margins to scores."""

    def __init__(self) -> None:
        self.ratios, self.weights, self.base = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0
        self.slope, self.shift = 0.0, 0.0

    def fit(self, texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
        scaling = np.arange(len(good)) % SCALING_SHARE == 0
        if min(good[~scaling].sum(), (1 - good[~scaling]).sum()) == 0:
            return self
        own = [t for t, s in zip(texts, scaling) if not s]
        self.ratios = log_ratios(own, good[~scaling])
        values = [self.ratios[t] / max(np.linalg.norm(self.ratios[t]), 1e-9) for t in own]
        weights = fit_hinge(own, values, 2.0 * good[~scaling] - 1)
        self.weights, self.base = weights[:-1] * self.ratios, weights[-1]
        rest = [t for t, s in zip(texts, scaling) if s]
        grams = Grams(np.concatenate(rest), np.cumsum([0, *map(len, rest)]))
        margins = self.margins(grams)
        self.slope = fit_slope(margins, good[scaling])
        self.shift = np.log(KEEP_FROM / (1 - KEEP_FROM)) - self.slope * best_cut(margins, good[scaling])
        return self

    def margins(self, grams: Grams) -> np.ndarray:
        """Every text has at least its repetition bucket, so no text is without n-grams."""
        size = np.sqrt(np.add.reduceat(self.ratios[grams.buckets] ** 2, grams.starts[:-1]))
        return np.add.reduceat(self.weights[grams.buckets], grams.starts[:-1]) / np.maximum(size, 1e-9) + self.base

    def scores(self, chunk: W.Chunk) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.margins(Grams.of(chunk)) - self.shift))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``MOST_OF_A_LABEL`` labelled documents of each label, picked by a hash of their ids."""
    known = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(MOST_OF_A_LABEL) for label in (1, 0)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.where(F.octet_length(text_col) <= MOST_BYTES).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = texts.join(sample, "id").select("text", "label", F.xxhash64("id").alias("place")).toArrow()
    table = table.sort_by([("place", "ascending"), ("text", "ascending"), ("label", "ascending")])
    grams = [Grams.of(chunk) for piece in table["text"].chunks for chunk in W.chunks(piece)]
    return QualityModel().fit([g.text(k) for g in grams for k in range(len(g))], table["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``held_out``, ``score`` (higher for better text) and ``predicted`` (1 from ``KEEP_FROM`` on) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(chunk) for chunk in W.chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found) if found else [], pa.float64())], [id_col, "score"])

    scored = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(run, f"{id_col} long, score double")
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
