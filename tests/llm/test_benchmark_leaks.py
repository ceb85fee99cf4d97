import random

from airshed.llm import benchmark_leaks

from .texts import ODD, documents, prose


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def found(docs, bench):
    return {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaks(docs, bench).collect()}


def test_whole_and_edited_passages_are_found(spark):
    rng, passages = random.Random(1), [prose(300 + k, 40) for k in range(12)]
    texts, wanted = list(ODD), set()
    for k, passage in enumerate(passages):
        wanted |= {(len(texts), k), (len(texts) + 1, k), (len(texts) + 2, k)}
        edited = list(passage)
        for at in range(10, len(edited), 40):
            edited[at] = rng.choice(["", "q", "zz"])
        texts += [f"{prose(k, 50)} {passage} {prose(k + 50, 50)}", passage.upper().replace(" ", "\n"), f"é {''.join(edited)} ü", prose(k + 90, 300)]
    assert found(documents(spark, texts), items(spark, [*passages, None, "", "never said"])) == wanted


def test_excerpts_are_found_wherever_they_begin(spark):
    """A few characters of every other excerpt are changed for the test."""
    passage, texts = prose(7, 60), []
    for start in range(len(passage) - 79):
        excerpt = list(passage[start: start + 80])
        if start % 2:
            excerpt[20] = excerpt[40] = excerpt[60] = "q"
        texts.append(f"{prose(start, 20)} {''.join(excerpt)} {prose(start + 50, 20)}")
    assert found(documents(spark, texts), items(spark, [passage])) == {(k, 0) for k in range(len(texts))}


def test_places_count_characters(spark):
    passage = prose(7, 40)
    row = benchmark_leaks.leaks(documents(spark, [None, f"éé {passage} end"]), items(spark, [passage])).first()
    assert tuple(row) == (1, 0, 3, 3 + len(passage), 0)


def test_blocks_of_items_change_nothing(spark, monkeypatch):
    passages = [prose(300 + k, 40) for k in range(12)]
    docs, bench = documents(spark, passages + ["clean"]), items(spark, passages)
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 700)
    assert found(docs, bench) == {(k, k) for k in range(12)}


def test_clean_documents_stay(spark):
    docs, passage = documents(spark, [prose(1, 90), prose(2, 40), None, ""]), prose(2, 40)
    kept = benchmark_leaks.without_leaks(docs, items(spark, [passage]))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert benchmark_leaks.without_leaks(docs, items(spark, [passage]).limit(0)).count() == 4
    assert found(docs.limit(0), items(spark, [passage])) == set()


def test_repetitive_text_keeps_memory_bounded():
    """Rulings of any length count alike, and a very long one costs little."""
    ruled = f"{prose(1, 12)} {'-' * 160} {prose(2, 12)}"
    passages = benchmark_leaks.Passages(["-" * 160, ruled, "=-" * 90 + prose(4, 20)])
    texts = ["-" * 300_000, f"x {ruled.replace('-' * 160, '-' * 9_000)} y", "- " * 150_000, "\n".join(["-" * 80, prose(3, 3)] * 300)]
    import pyarrow as pa
    import tracemalloc
    tracemalloc.start()
    found = [row for chunk in benchmark_leaks.W.chunks(pa.array(texts)) for row in passages.find(chunk)]
    assert tracemalloc.get_traced_memory()[1] < 1_000_000_000
    tracemalloc.stop()
    assert (0, 0, 0, 300_000, 0) in found
    assert (1, 1, 2, 2 + len(ruled) - 160 + 9_000, 0) in found
    assert not [row for row in found if row[1] == 2 or row[0] == 2]


def edits_to_find(passage, text):
    """The fewest edits that turn ``passage`` into some part of ``text``, by full alignment."""
    cost = [0] * (len(text) + 1)
    for k, letter in enumerate(passage):
        above, cost[0] = cost[0], k + 1
        for j, other in enumerate(text, 1):
            above, cost[j] = cost[j], min(above + (letter != other), cost[j] + 1, cost[j - 1] + 1)
    return min(cost)


def test_same_documents_as_full_alignment(spark):
    """Excerpts are spoilt by more and more edits, made up for the test, until they are no longer found."""
    rng, passage, texts = random.Random(11), prose(21, 14)[:80], []
    for edits in range(0, 16):
        for _ in range(3):
            spoilt = list(passage)
            for at in rng.sample(range(80), edits):
                spoilt[at] = rng.choice(["", "q", spoilt[at] + "w"])
            texts.append(f"{prose(edits, 4)} {''.join(spoilt)} {prose(edits + 40, 4)}")
    wanted = {(k, 0) for k, t in enumerate(texts) if edits_to_find(passage, t) <= 80 // benchmark_leaks.CHARS_PER_EDIT}
    assert 10 < len(wanted) < len(texts) and found(documents(spark, texts), items(spark, [passage])) == wanted


def test_short_items_are_found_exactly_and_cost_no_document(spark):
    docs = documents(spark, ["What is  2+2? he asked", "so what is 2+2", "WHAT IS 2+2?", "somewhat is 2+2?", None])
    bench = items(spark, ["what is 2+2?", " "])
    rows = {tuple(r) for r in benchmark_leaks.leaks(docs, bench).collect()}
    assert rows == {(2, 0, 0, 12, 0)}
    assert benchmark_leaks.without_leaks(docs, bench).count() == 5
