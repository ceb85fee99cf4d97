"""Mine hard negatives: rows of another label that score nearly as well with an anchor as its own positives do.

A score is the inner product of two vectors whose components are scaled and
rounded down to whole numbers, so scores are exact and ties are real ties.

Anchors are linked to a tree of least total length.  For a row x, the score at
an anchor differs from the score at its parent by at most the length of the
edge times the norm of x.  So the scores at the parent bound those at the
anchor, and only rows whose bounds overlap the wanted window are scored anew.
The rest hand their bounds on to the next anchor down the tree.

All rows are searched, once for the positives and once for the negatives, by
tasks that read them where they lie.  Anchors are taken in blocks of bounded
size, so memory doesn't grow with their number.

Nulls and odd rows: a row with a null label, a null vector, or a null or
non-finite component takes no part.  A shorter vector counts as padded with
zeros.  Rows of one id that score the same count once, and repeated anchors
count once.  An anchor without a positive, or a positive without a negative in
its window, has no row.  Equal scores rank by the smaller id.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Anchors that are searched for at once, about.
ANCHORS_PER_BLOCK = 4_096
#: Scores of rows with anchors that one task bounds at a time.
BOUNDS_AT_ONCE = 4_000_000
#: A component x becomes floor(SCALE * x).
SCALE = 256

FOUND = "anchor int, positive_id long, positive_score long, id long, score long"


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of whole numbers per vector, and which vectors may take part."""
    sizes = np.array(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(column)), sizes)
    usable = np.asarray(column.is_valid())
    usable = usable & (np.bincount(row[~np.isfinite(flat)], minlength=len(column)) == 0)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.floor(SCALE * np.nan_to_num(flat, posinf=0, neginf=0))
    return out, usable


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their ids, ties by smaller id, equal pairs once."""
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
    return scores[new][:most], ids[new][:most]


class AnchorTree:
    """A block of anchors and the shortest tree that links them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        n = len(ids)
        self.parent, self.edge, self.depth = np.full(n, -1), np.full(n, np.inf), np.zeros(n, int)
        waiting, new = np.ones(n, bool), 0
        for _ in range(n):
            waiting[new] = False
            if self.parent[new] >= 0:
                self.depth[new] = self.depth[self.parent[new]] + 1
            lengths = np.sqrt(((vectors - vectors[new]) ** 2).sum(1))
            nearer = waiting & (lengths < self.edge)
            self.edge[nearer], self.parent[nearer] = lengths[nearer], new
            new = int(np.argmin(np.where(waiting, self.edge, np.inf)))
        #: Anchors by depth, so that parents come first.
        self.levels = [np.flatnonzero(self.depth == d) for d in range(self.depth.max(initial=-1) + 1)]

    def search(
        self, rows: np.ndarray, labels: np.ndarray, same_label: bool, window: Callable[[int], tuple[float, float]],
        use: Callable[[int, np.ndarray, np.ndarray], None],
    ) -> int:
        """Hand ``use`` each anchor with the rows that may lie in its window, and their exact scores.

        Returns how many scores were computed.
        """
        shared = min(rows.shape[1], self.vectors.shape[1])
        norms, rows = np.sqrt((rows ** 2).sum(1)), np.ascontiguousarray(rows[:, :shared])
        before: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        scored = 0
        for level in self.levels:
            here = {}
            for anchor in level:
                if anchor == level[0] and self.parent[anchor] < 0:
                    known, slack = np.zeros(len(rows)), np.full(len(rows), np.inf)
                else:
                    known, slack = before[self.parent[anchor]]
                    # Rounding may not narrow the bounds, hence the little more.
                    known, slack = known.copy(), slack + self.edge[anchor] * norms * (1 + 1e-9)
                low, high = window(anchor)
                wanted = ((labels == self.labels[anchor]) == same_label) & (known + slack >= low) & (known - slack <= high)
                which = np.flatnonzero(wanted)
                if len(which):
                    known[which], slack[which] = rows[which] @ self.vectors[anchor, :shared], 0
                    scored += len(which)
                    use(anchor, which, known[which])
                here[anchor] = known, slack
            before = here
        return scored


def _table(found: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in FOUND.split(", ")]
    kinds = [pa.int32(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 5, kinds)], names)


def _rows(batches: Iterator[pa.RecordBatch], anchors: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows that take part, as many at a time as there is room for bounds."""
    for batch in batches:
        for start in range(0, batch.num_rows, step := max(1, BOUNDS_AT_ONCE // anchors)):
            part = batch.slice(start, step)
            vectors, usable = whole_numbers(part.column(2))
            yield part.column(0).to_numpy()[usable], part.column(1).to_numpy()[usable], vectors[usable]


def _positives(tree: AnchorTree, most: int):
    """Each task's best rows of an anchor's own label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {k: (np.zeros(0), np.zeros(0, np.int64)) for k in range(len(tree.ids))}

        def window(anchor):
            scores, _ = held[anchor]
            return (scores[-1] if len(scores) == most else -np.inf), np.inf

        for ids, labels, vectors in _rows(batches, len(tree.ids)):
            def use(anchor, which, scores):
                other = ids[which] != tree.ids[anchor]
                own = held[anchor]
                held[anchor] = best(np.append(own[0], scores[other]), np.append(own[1], ids[which][other]), most)

            tree.search(vectors, labels, True, window, use)
        yield _table([(k, None, None, int(i), int(s)) for k, (scores, ids) in held.items() for s, i in zip(scores, ids)])

    return run


def _negatives(tree: AnchorTree, positives: dict[int, list[tuple[int, int]]], least_percent: int, most: int):
    """Each task's best rows of other labels in the window below each positive."""
    windows = {k: (min(s for _, s in own) * least_percent / 100, max(s for _, s in own)) for k, own in positives.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {(k, p): (np.zeros(0), np.zeros(0, np.int64)) for k, own in positives.items() for p in own}
        for ids, labels, vectors in _rows(batches, len(tree.ids)):
            def use(anchor, which, scores):
                for positive in positives[anchor]:
                    fits = (scores <= positive[1]) & (100 * scores >= least_percent * positive[1])
                    if fits.any():
                        own = held[anchor, positive]
                        held[anchor, positive] = best(
                            np.append(own[0], scores[fits]), np.append(own[1], ids[which][fits]), most)

            tree.search(vectors, labels, False, lambda anchor: windows.get(anchor, (np.inf, -np.inf)), use)
        yield _table([(k, *p, int(i), int(s)) for (k, p), (scores, ids) in held.items() for s, i in zip(scores, ids)])

    return run


def _ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    """The best of what all tasks found.  Each task sends ``most`` rows per group at most."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are the ``n_positives`` best other rows of its label.
    For each of them the ``n_negatives`` best rows of other labels are
    returned that score at least ``least_percent`` percent of the positive's
    score, and no more than it.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    every = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    anchors = every.where("is_anchor").select("id", "label", "vector").distinct().checkpoint()
    blocks = anchors.count() // ANCHORS_PER_BLOCK + 1
    every = every.select("id", "label", "vector")
    out = spark.createDataFrame([], schema := (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == k).toArrow().combine_chunks()
        vectors, usable = whole_numbers(block.column(2).combine_chunks()) if block.num_rows else (None, np.zeros(0, bool))
        if not usable.any():
            continue
        tree = AnchorTree(block.column(0).to_numpy()[usable], block.column(1).to_numpy()[usable], vectors[usable])
        positives: dict[int, list[tuple[int, int]]] = {}
        for row in _ranked(every.mapInArrow(_positives(tree, n_positives), FOUND), ["anchor"], n_positives).collect():
            positives.setdefault(row["anchor"], []).append((row["id"], row["score"]))
        found = every.mapInArrow(_negatives(tree, positives, least_percent, n_negatives), FOUND)
        names = spark.createDataFrame(list(enumerate(tree.ids.tolist())), "anchor int, anchor_id long")
        ranked = _ranked(found, ["anchor", "positive_id", "positive_score"], n_negatives)
        out = out.unionByName(ranked.join(F.broadcast(names), "anchor").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).to(out.schema).checkpoint())
    return out
