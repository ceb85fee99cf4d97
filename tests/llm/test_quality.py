import re
from collections import Counter

from airshed.llm import quality

from .texts import ODD, documents, prose


def plainly(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_and_base_rules(spark):
    texts = [*ODD, *[prose(k, 120) for k in range(10)], "a b c\na b c\n\n \nx a b c", "one line\n" * 40, "$$$ ### <b> " * 30, f"{prose(3, 70)}\n{prose(3, 70)}"]
    rows = {r["doc_id"]: r for r in quality.judge(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        row, (n, chars, symbols, same, repeated) = rows[k], plainly(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (n, chars, symbols, same, repeated), text
        assert row["base_failed"] == (n < 50 or 100 * repeated > 50 * n) and not (row["base_failed"] and row["kept"])


def test_prose_stays_and_junk_goes(spark):
    good = [f"{prose(k, 90)}.\n{prose(k + 500, 60)}." for k in range(80)]
    junk = [" ".join(w + "###"[: k % 3 + 1] for k, w in enumerate(prose(s, 150).split())) for s in range(10)]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(documents(spark, good + junk)).collect()}
    assert all(kept[k] for k in range(80)) and not any(kept[k] for k in range(80, 90))


def test_empty_table(spark):
    assert quality.judge(documents(spark, ODD).limit(0)).collect() == []
