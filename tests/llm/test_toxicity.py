import random

import numpy as np
from pyspark.sql import functions as F

from airshed.llm import toxicity

from .texts import ODD, documents, prose


def labelled(spark, n=600):
    """Made-up texts; those with an invented insult are labelled toxic."""
    rng, texts, toxic = random.Random(8), [], []
    for k in range(n):
        words = prose(k % 7, 60).split()
        toxic.append(int(k % 4 == 0))
        if toxic[-1]:
            words[rng.randrange(60)] = rng.choice(["grobbel", "snarfen", "grobbelig"])
        texts.append(" ".join(words))
    return documents(spark, texts), spark.createDataFrame([(k, t) for k, t in enumerate(toxic)], "doc_id long, toxic int"), toxic


def test_held_out_documents_are_told_apart(spark):
    docs, labels, toxic = labelled(spark)
    rows = toxicity.score(docs, toxicity.train(docs, labels)).where("held_out").collect()
    right = [r["predicted"] == toxic[r["doc_id"]] for r in rows]
    assert len(rows) > 80 and np.mean(right) > 0.9
    assert all((r["score"] >= 0.5) == r["predicted"] for r in rows)


def test_long_texts_teach_as_well(spark):
    docs, labels, toxic = labelled(spark)
    long = docs.withColumn("text", F.concat("text", F.repeat(F.lit("."), 66_000)))
    rows = toxicity.score(docs, toxicity.train(long, labels)).where("held_out").collect()
    assert np.mean([r["predicted"] == toxic[r["doc_id"]] for r in rows]) > 0.9


def test_blocks_learn_together(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_TEXTS", 400)
    monkeypatch.setattr(toxicity, "PASSES", 10)
    docs, labels, toxic = labelled(spark, 1_000)
    rows = toxicity.score(docs, toxicity.train(docs, labels)).where("held_out").collect()
    assert np.mean([r["predicted"] == toxic[r["doc_id"]] for r in rows]) > 0.9


def test_odd_texts_and_stage(spark):
    docs, labels, _ = labelled(spark, 200)
    model, odd = toxicity.train(docs, labels), documents(spark, ODD)
    assert [r["doc_id"] for r in toxicity.score(odd, model).orderBy("doc_id").collect()] == list(range(len(ODD)))
    assert toxicity.score(odd.limit(0), model).collect() == []
    assert toxicity.without_toxic(odd, model).columns == odd.columns


def test_without_labels_nothing_is_toxic(spark):
    docs, labels, _ = labelled(spark, 40)
    model = toxicity.train(docs, labels.limit(0))
    assert toxicity.without_toxic(docs, model).count() == 40
