import random

import numpy as np

from airshed.llm import quality_classifier as Q

from .texts import ODD, documents, prose


def labelled(spark, n=500):
    """Made-up texts; junk ones have marks behind many words, say the same again, or shout."""
    rng, texts, good = random.Random(4), [], []
    for k in range(n):
        text = prose(k, rng.randint(5, 120))
        good.append(int(k % 3 > 0))
        if not good[-1]:
            text = [lambda t: t.replace(" ", "### "), lambda t: " ".join([t[:30]] * 20), str.upper][k % 9 // 3](text)
        texts.append(text)
    return documents(spark, texts), spark.createDataFrame([(k, g) for k, g in enumerate(good)], "doc_id long, quality int"), good


def test_held_out_documents_are_told_apart(spark):
    docs, labels, good = labelled(spark)
    rows = Q.score(docs, Q.train(docs, labels)).where("held_out").collect()
    assert len(rows) > 70 and np.mean([r["predicted"] == good[r["doc_id"]] for r in rows]) > 0.95
    assert all((r["score"] >= 0.3) == r["predicted"] and 0 <= r["score"] <= 1 for r in rows)


def test_only_rows_outside_the_held_out_part_teach(spark):
    docs, labels, _ = labelled(spark, 200)
    turned = labels.withColumn("quality", Q.F.when(Q.held_out(), 1 - Q.F.col("quality")).otherwise(Q.F.col("quality")))
    assert sorted(Q.score(docs, Q.train(docs, labels)).collect()) == sorted(Q.score(docs, Q.train(docs, turned)).collect())


def test_odd_texts_and_missing_labels(spark):
    docs, labels, _ = labelled(spark, 100)
    odd = documents(spark, ODD)
    rows = Q.score(odd, Q.train(docs, labels)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(ODD))) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in Q.score(odd, Q.train(docs, labels.limit(0))).collect()} == {0.5}
    assert Q.score(odd.limit(0), Q.train(docs, labels.where("quality = 1"))).collect() == []


def test_dual_descent_reaches_the_least_loss():
    """The gradient of the regularised squared hinge loss vanishes at the weights found."""
    rng = np.random.default_rng(2)
    texts = [np.unique(rng.integers(0, 30, 8)) for _ in range(60)]
    values, signs = [np.ones(len(t)) / 3 for t in texts], np.where(rng.random(60) < 0.4, 1.0, -1.0)
    Q_passes, Q.PASSES = Q.PASSES, 400
    try:
        weights = Q.fit_hinge(texts, values, signs)
    finally:
        Q.PASSES = Q_passes
    cost = Q.COST * 60 / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    slope = weights.copy()
    for t, v, s, c in zip(texts, values, signs, cost):
        short = max(0, 1 - s * (weights[t] @ v + weights[-1]))
        slope[t] -= 2 * c * short * s * v
        slope[-1] -= 2 * c * short * s
    assert np.abs(slope).max() < 1e-6
