"""Score texts for toxicity with a convolutional classifier learned from labelled documents.

What counts as suspicious differs by language, as do the classifier's scores:
labels are scarcer in some and words longer in others.  So part of the labelled
rows only sets, for each language, the cut that separates toxic from clean
best, and scores are shifted to have that cut at one half.  The language is
guessed from the text's own function words.

Training reads every labelled text, whole.  Spark deals the texts into blocks,
each block goes on from the weights reached so far, and the mean of all blocks'
weights is the start of the next round.  Cuts come from counts over all the
labelled texts that set them.

Nulls and odd rows: a null text scores like an empty one; a null id passes
through and is not held out; rows with a null label teach nothing; repeated
rows are scored row by row.  Without any label, or with labels of one kind
only, every text scores zero.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from ..session import checkpoint_dir, fresh_folder
from . import words as W
from .text_cnn import BUCKETS, Features, TextCnn, joined
from .worker_memory import giving_back

#: Texts and bytes of a training block, about.
BLOCK_TEXTS, BLOCK_BYTES = 8_000, 64 << 20
#: With several blocks: how often their weights are averaged, and passes over a block each time.
MIXINGS, PASSES = 2, 2
#: Parts in which weights travel to be averaged.
SLICES = 16
#: Scores before the logistic curve are counted in steps of one over this.
STEPS = 256
#: Documents whose id has this remainder are never learned from, so that accuracy can be measured on them.
FOLDS, HELD_OUT = 5, 0
#: One in so many of the labelled texts sets cuts and doesn't train.
CUT_SHARE = 4
#: Frequent words that tell a language from the others.
FUNCTION_WORDS = {
    "en": "the of and to is that it for with was",
    "fr": "le les et des est une dans du au pour",
    "de": "der die und das den von mit nicht sich ein",
    "es": "el los del las por con una y para se",
}


def _language_of_bucket() -> np.ndarray:
    known = np.zeros(BUCKETS + 1, np.int64)
    for k, listed in enumerate(FUNCTION_WORDS.values(), 1):
        chunk = next(W.chunks(pa.array([listed])))
        known[Features.of(chunk).rows[:, 0]] = k
    known[BUCKETS] = 0
    return known


class ToxicityModel:
    """A classifier and, for each guessed language, its cut."""

    def __init__(self) -> None:
        self.network: TextCnn | None = None
        self.language = _language_of_bucket()
        self.cuts = np.zeros(len(FUNCTION_WORDS) + 1)

    def languages(self, texts: Features) -> np.ndarray:
        """Per text the language most of whose function words it has; 0 if it has none."""
        words = self.language[texts.rows[:, 0]]
        found = np.stack([np.add.reduceat(words == k, texts.starts, dtype=np.int64) for k in range(1, len(self.cuts))])
        return np.where(found.any(0), found.argmax(0) + 1, 0)

    def set_cuts(self, found: pa.Table) -> None:
        """Per language the best cut, from counts of ``toxic`` and ``clean`` texts per ``language`` and ``level``."""
        language, level, toxic, clean = (found[c].to_numpy() for c in ("language", "level", "toxic", "clean"))
        self.cuts[:] = best_cut_of_counts(level, toxic, clean) / STEPS
        for k in range(len(self.cuts)):
            own = language == k
            if toxic[own].sum() >= 10 and clean[own].sum() >= 10:
                self.cuts[k] = best_cut_of_counts(level[own], toxic[own], clean[own]) / STEPS

    def scores(self, chunk: W.Chunk) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(chunk))
        texts = Features.of(chunk)
        return 1 / (1 + np.exp(self.cuts[self.languages(texts)] - self.network.logits(texts)))


def best_cut(logits: np.ndarray, wanted: np.ndarray) -> float:
    """The middle of the cuts that put the fewest texts on the wrong side; 0 without both kinds."""
    if not 0 < wanted.sum() < len(wanted):
        return 0.0
    order = np.argsort(logits)
    logits, wanted = logits[order].astype(float), wanted[order]
    wrong = np.cumsum(wanted)[:-1] + np.cumsum((1 - wanted)[::-1])[::-1][1:]
    best = np.flatnonzero(wrong == wrong.min())
    return float((logits[best[0]] + logits[best[-1] + 1]) / 2)


def best_cut_of_counts(level: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """Like ``best_cut``, from how many toxic and clean texts have each level."""
    levels, at = np.unique(level, return_inverse=True)
    toxic, clean = (np.bincount(at, n, len(levels)) for n in (toxic, clean))
    if len(levels) < 2 or not toxic.any() or not clean.any():
        return 0.0
    wrong = (np.cumsum(toxic) + clean.sum() - np.cumsum(clean))[:-1]
    best = np.flatnonzero(wrong == wrong.min())
    return float((levels[best[0]] + levels[best[-1] + 1]) / 2)


def held_out(id_col: str = "doc_id"):
    fold = F.crc32(F.col(id_col).cast("string")) % FOLDS
    return F.coalesce(fold == HELD_OUT, F.lit(False))


def _features(texts: pa.ChunkedArray) -> Features:
    return joined([Features.of(chunk) for piece in texts.chunks for chunk in W.chunks(piece)])


def _mean_weights(texts: DataFrame, network: TextCnn, passes: int | None, seed: int) -> TextCnn:
    """Train on every ``block`` of ``texts`` from the same start, and average what the blocks reached."""
    start = texts.sparkSession.sparkContext.broadcast(network.flat())

    def train_block(table: pa.Table) -> pa.Table:
        # The order decides how training goes, and a shuffle doesn't keep it.
        table = table.sort_by([("place", "ascending"), ("text", "ascending"), ("label", "ascending")])
        reached = TextCnn().with_flat(start.value).fit(_features(table["text"]), table["label"].to_numpy().astype(float), seed=seed, passes=passes)
        return pa.table({
            "slice": pa.array(range(SLICES), pa.int32()), "block": pa.array([table["block"][0].as_py()] * SLICES, pa.int64()),
            "texts": pa.array([len(table)] * SLICES, pa.int64()),
            "weights": pa.array([part.tobytes() for part in np.array_split(reached.flat(), SLICES)], pa.binary())})

    def average(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        total = sum(np.frombuffer(w.as_py(), np.float32) * float(n.as_py()) for w, n in zip(table["weights"], table["texts"]))
        mean = (total / table["texts"].to_numpy().sum()).astype(np.float32)
        return pa.table({"slice": table["slice"][:1], "weights": pa.array([mean.tobytes()], pa.binary())})

    reached = texts.groupBy("block").applyInArrow(train_block, "slice int, block long, texts long, weights binary")
    parts = reached.groupBy("slice").applyInArrow(average, "slice int, weights binary").toArrow().sort_by("slice")
    return TextCnn().with_flat(np.concatenate([np.frombuffer(w.as_py(), np.float32) for w in parts["weights"]]))


def _level_counts(texts: DataFrame, model: ToxicityModel) -> pa.Table:
    """How many toxic and clean texts there are per guessed language and score before the logistic curve."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _features(pa.chunked_array([batch.column(0)]))
                levels = np.rint(np.clip(shared.value.network.logits(found), -50, 50) * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.languages(found)), pa.array(levels), batch.column(1)], ["language", "level", "label"])

    levels = texts.select("text", "label").mapInArrow(giving_back(run), "language long, level long, label int")
    return levels.groupBy("language", "level").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).toArrow()


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on every labelled document that isn't held out.  Their texts go once to the shared checkpoint folder."""
    spark, model = docs.sparkSession, ToxicityModel()
    known = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(bounded_broadcast(known), "id")
    where = fresh_folder(checkpoint_dir(spark), "labelled")
    texts.select(F.xxhash64("id").alias("place"), "text", "label").write.parquet(where)
    stored = spark.read.parquet(where)
    cutting = F.pmod("place", F.lit(CUT_SHARE)) == 0
    training = stored.where(~cutting)
    held = training.agg(F.count("*").alias("n"), F.sum("label").alias("toxic"), F.sum(F.octet_length("text")).alias("bytes")).first()
    if not 0 < (held["toxic"] or 0) < held["n"]:
        return model
    blocks = -(-max(held["n"] * BLOCK_BYTES, held["bytes"] * BLOCK_TEXTS) // (BLOCK_TEXTS * BLOCK_BYTES))
    dealt = training.withColumn("block", F.pmod(F.xxhash64("place", "text"), F.lit(blocks)))
    model.network = TextCnn()
    for mixing in range(MIXINGS if blocks > 1 else 1):
        model.network = _mean_weights(dealt, model.network, PASSES if blocks > 1 else None, mixing)
    model.set_cuts(_level_counts(stored.where(cutting), model))
    return model


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``held_out``, ``score`` and ``predicted`` (1 from a score of one half on) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(chunk) for chunk in W.chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found) if found else [], pa.float64())], [id_col, "score"])

    scored = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(giving_back(run), f"{id_col} long, score double")
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model doesn't call toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(chunk) for chunk in W.chunks(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate(found) < 0.5)) if found else batch

    return docs.mapInArrow(giving_back(run), docs.schema)
