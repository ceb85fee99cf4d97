import random
import re

from airshed.llm import jaccard_join
from airshed.operators.components import components

from .texts import ODD, documents, prose


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_force(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["zu", "ze", "zo"])
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng, texts = random.Random(5), list(ODD)
    for seed in range(30):
        text = prose(seed, rng.choice([3, 7, 30, 120, 400]))
        texts += [text, text.upper(), *[edited(text, rng.randint(0, 1 + len(text) // 150), rng) for _ in range(6)]]
    passage = prose(99, 60)
    texts += [f"{passage} {prose(200 + k, 25)}" for k in range(40)]
    rng.shuffle(texts)
    found = jaccard_join.similar_groups(documents(spark, texts).repartition(5))
    assert {tuple(r) for r in found.collect()} == brute_force(texts)


def test_one_of_each_group_stays(spark):
    text = prose(1, 200)
    docs = documents(spark, [prose(2, 100), text, text, text + " end", None, None])
    kept = jaccard_join.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5]


def test_large_groups_of_copies_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_CELL", 7)
    rng, text = random.Random(3), prose(4, 300)
    texts = [edited(text, 3, rng) for _ in range(60)]
    found = jaccard_join.similar_groups(documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == brute_force(texts)


def test_texts_that_only_share_a_passage_are_laid_out_anew(spark, monkeypatch):
    """Hundreds of texts with one common line, some with a near copy, among many near copies of one text."""
    monkeypatch.setattr(jaccard_join, "SETS_PER_CELL", 20)
    rng, line, text = random.Random(8), prose(7, 12), prose(6, 60)
    texts = [f"{line} {prose(100 + k // 2 if k < 60 else 1_000 + k, 13)}{' end' * (k % 2)}" for k in range(300)]
    texts += [edited(text, rng.randint(0, 3), rng) for _ in range(120)]
    compared = []
    plain = jaccard_join._laid_out_anew
    monkeypatch.setattr(jaccard_join, "_laid_out_anew", lambda *given: compared.append(plain(*given)) or compared[-1])
    found = jaccard_join.similar_groups(documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == brute_force(texts)
    rare, _ = compared[0]
    assert rare.groupBy("tile").count().agg({"count": "max"}).first()[0] <= 20


def test_empty_table(spark):
    assert jaccard_join.similar_groups(documents(spark, []).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(201)}, 500: 500, 501: 500}
