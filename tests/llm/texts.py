"""Made-up texts for the tests of the corpus jobs."""

import random

#: Odd texts that every job has to take: null, empty, blank, very short, not ASCII, and one very long.
ODD = [None, "", " \n\t ", "a", "é", "日本語 のテキスト\n\n", "\x00 nul", "x" * 300_000, "word " * 60_000, "<b>&amp;</b>", "▁▁ ▁", "👩‍👩‍👧 👍🏽 ok"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    known = ["".join(rng.choices(["ba", "ke", "lo", "mi", "tu", "né", "ra", "so"], k=rng.randint(1, 4))) for _ in range(400)]
    return " ".join(rng.choices(known, k=words))


def documents(spark, texts, **more):
    """A table of these texts with ids from 0, a clashing extra column, and whatever else is given."""
    rows = [(k, t, k % 3, *[v[k] for v in more.values()]) for k, t in enumerate(texts)]
    kinds = ["doc_id long", "text string", "key int", *[f"{n} string" for n in more]]
    return spark.createDataFrame(rows, ", ".join(kinds))
