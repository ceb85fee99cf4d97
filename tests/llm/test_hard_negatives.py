import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.llm import hard_negatives as H


def brute_force(rows, is_anchor):
    """Every anchor against every row, in plain Python."""
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted({(-sum(a * b for a, b in zip(vector, v)), i, own == label) for i, own, v in usable if i != anchor})
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


def rows_of(n, seed):
    """Made-up vectors around a few centres, with many ties, and odd ones among them."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(k, rng.randrange(3), [round(c + rng.choice([0, 0, 0.1, 0.2]), 2) for c in rng.choice(centres)]) for k in range(n)]
    odd = [(n, None, [1.0] * 6), (n + 1, 1, None), (n + 2, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (n + 3, 1, [float("nan")] * 6),
           (n + 4, 2, [float("inf")] * 6), (n + 5, 1, []), (n + 6, 1, [0.5, 0.5]), rows[0], rows[7]]
    return rows + odd


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("clash"))


@pytest.mark.parametrize("per_block", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, per_block):
    monkeypatch.setattr(H, "ANCHORS_PER_BLOCK", per_block)
    monkeypatch.setattr(H, "BOUNDS_AT_ONCE", 300)
    rows = rows_of(400, 3)
    found = H.hard_negatives(table(spark, rows).repartition(5), F.col("vec_id") % 10 == 0)
    wanted = brute_force(rows, lambda i: i % 10 == 0)
    assert len(wanted) > 100 and sorted(map(tuple, found.collect())) == wanted


def test_near_anchors_save_scores():
    """Rows far below the window of an anchor's neighbour aren't scored again."""
    import numpy as np
    vectors = np.array([[200.0, 0.0], [201.0, 1.0], [199.0, -1.0]])
    tree = H.AnchorTree(np.arange(3), np.zeros(3, int), vectors)
    rows = np.array([[100.0, 0.0]] * 50 + [[1.0, 1.0]] * 950)
    seen = []
    scored = tree.search(rows, np.zeros(1000, int), True, lambda _: (15_000, np.inf), lambda anchor, which, _: seen.append((anchor, len(which))))
    assert sorted(seen)[1:] == [(1, 50), (2, 50)] and scored == 1100


def test_no_rows_no_result(spark):
    none = table(spark, rows_of(20, 1)).limit(0)
    assert H.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
    assert H.hard_negatives(table(spark, rows_of(20, 1)), F.lit(False)).collect() == []
