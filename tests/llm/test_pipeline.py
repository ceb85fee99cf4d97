import random

import corpus_pipeline
from airshed.llm import jobs

from .texts import ODD, prose

INSULTS = ["grobbel", "snarfen", "grobbelig"]


def toxic_text(k):
    """Made-up prose with invented insults."""
    rng, words = random.Random(k), prose(2_000 + k, 60).split()
    for at in rng.sample(range(60), 12):
        words[at] = rng.choice(INSULTS)
    return " ".join(words)


def test_each_stage_drops_what_it_is_for(spark, tmp_path):
    """Made-up documents: clean, toxic, copied, leaked, with an address, and odd; two columns have names that stages use."""
    item = prose(9_000, 40)
    texts = dict(enumerate([toxic_text(k) if k % 3 == 0 else prose(1_000 + k, 60) for k in range(450)]))
    toxic = {k for k in texts if k % 3 == 0}
    copies = {500: texts[1], 501: texts[1], 502: texts[2] + " more"}
    leaked = {510: f"{prose(41, 50)} {item} {prose(42, 50)}"}
    address = {520: f"{prose(43, 30)} anna@example.com {prose(44, 30)}"}
    texts |= copies | leaked | address | {600 + k: t for k, t in enumerate(ODD)}
    rows = [(k, t, None, "made-up", len(t or ""), 0.5, "x") for k, t in texts.items()]
    save = lambda name, rows, columns: spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    save("documents", rows, "doc_id long, text string, lang string, source string, n_chars long, score double, spans string")
    save("labels", [(k, 1, int(k in toxic)) for k in range(450)], "doc_id long, quality int, toxic int")
    save("benchmark", [(0, item), (1, None), (2, "")], "item_id long, text string")

    folder = str(tmp_path)
    docs, gone = jobs.table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, folder).checkpoint()
        ids = [r["doc_id"] for r in done.select("doc_id").collect()]
        assert len(ids) == len(set(ids))
        gone.append({r["doc_id"] for r in docs.select("doc_id").collect()} - set(ids))
        if name != "encode":
            assert done.schema == docs.schema
        if name == "mask personal data":
            row = done.where("doc_id = 520").first()
            assert "anna" not in row["text"] and row["n_chars"] == len(row["text"])
        docs = done
    assert gone == [toxic, set(copies), set(leaked), set(), set()]


def test_stages_keep_clean_documents(spark, smallest):
    docs = jobs.table(spark, smallest, "documents").cache()
    done, before = corpus_pipeline.run(spark, smallest), docs.count()
    assert done.columns == ["doc_id", "n_tokens", "ids"]
    assert 0.6 * before < done.count() < before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, smallest).schema == docs.schema
        assert stage(spark, docs.limit(0), smallest).count() == 0
