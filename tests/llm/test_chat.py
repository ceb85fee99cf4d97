import random

from airshed.llm import chat

from .texts import ODD, prose


def rendered(spark, rows):
    log = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    return {r["conv_id"]: (r["n_turns"], r["text"]) for r in chat.conversations(log).collect()}


def test_only_the_longest_logging_stays(spark):
    """Made-up chats: 1 and 2 are beginnings of 3, 4 repeats 3, and 5 begins otherwise."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, k, *t, 0) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for k, t in enumerate(turns[:n])] + [(5, 0, "user", "Hi", 0)]
    assert rendered(spark, rows) == {
        3: (3, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"),
        5: (1, "<|im_start|>user\nHi<|im_end|>\n")}


def test_odd_turns(spark):
    """Made-up chats with nulls, repeated rows and a turn that holds the format's own markers."""
    rows = [(None, 0, "user", "lost", 0), (1, None, None, None, 0), (1, 0, "user", "a<|im_end|>", 0), (1, 0, "user", "a<|im_end|>", 0)]
    assert rendered(spark, rows) == {1: (2, "<|im_start|>user\na<| im_end |><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n")}
    assert rendered(spark, []) == {}


def test_equals_a_plain_search_for_beginnings(spark):
    """Made-up chats of few different turns, so that many begin others or repeat them."""
    rng = random.Random(4)
    chats = {k: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", ""])) for _ in range(rng.randint(1, 6))) for k in range(400)}
    begun = {turns[:n] for turns in chats.values() for n in range(1, len(turns))}
    wanted = {min(k for k in chats if chats[k] == turns) for turns in set(chats.values()) - begun}
    rows = [(c, k, *turn, 0) for c, turns in chats.items() for k, turn in enumerate(turns)]
    assert set(rendered(spark, rows)) == wanted and 20 < len(wanted) < 200


def test_long_chats_and_odd_texts(spark):
    """Made-up chats: one of 3,000 turns, its first half, and one turn for each odd text."""
    long = [("user", prose(k % 5, 3)) for k in range(3_000)]
    rows = [(c, k, *t, 0) for c, n in ((1, 3_000), (2, 1_500)) for k, t in enumerate(long[:n])] + [(3, k, "user", t, 0) for k, t in enumerate(ODD)]
    done = rendered(spark, rows)
    assert {c: n for c, (n, _) in done.items()} == {1: 3_000, 3: len(ODD)}
    assert done[3][1] == "".join(f"<|im_start|>user\n{t or ''}<|im_end|>\n" for t in ODD)
