import bisect
import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from airshed.llm import jobs
from airshed.llm import token_alignment as T

from .texts import ODD, documents, prose


@pytest.fixture(scope="module")
def libraries():
    first = tokenizers.Tokenizer.from_str(jobs.byte_level_model())
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())


def aligned_plainly(text, libraries):
    """Ids of both libraries cut at their common ends, by comparing sets of ends."""
    first, second = libraries
    if not text:
        return []
    a, b, known = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text), T.byte_characters()
    sides = [[(i, bytes(known[c] for c in first.id_to_token(i))) for i in a],
             [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in b for p in [second.id_to_piece(i)]]]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at = 0
        ends.append([at := at + len(t) for _, t in side])
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [[[], []] for _ in common]
    for k, (side, own) in enumerate(zip(sides, ends)):
        for (i, _), end in zip(side, own):
            groups[bisect.bisect_left(common, end)][k].append(i)
    return groups


@pytest.mark.parametrize("at_once", [2_000_000, 50])
def test_equals_plain_alignment(spark, libraries, monkeypatch, at_once):
    monkeypatch.setattr(T, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(5)
    letters = "ab é日\n\t .,'s1\x00▁😀"
    texts = [*ODD, " " * 20_000 + "a", "a <|endoftext|> b", *["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(200)],
             *[prose(k, 60) for k in range(20)], prose(1, 60)]
    groups = [aligned_plainly(t, libraries) for t in texts]
    links = [[(a[-1], b[-1]) for a, b in own] for own in groups]
    count = collections.Counter(pair for own in links for pair in own)
    most = collections.defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    digest = lambda own: hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in own).encode()).hexdigest() if own else ""
    wanted = [(k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(count[p] == most[p[1]] for p in own),
               sum(count[p] for p in own), digest(g)) for k, (g, own) in enumerate(zip(groups, links))]
    found = T.alignment(documents(spark, texts).repartition(3), jobs.byte_level_model(), jobs.piece_model())
    assert sorted(map(tuple, found.drop("n_overlaps").collect())) == wanted


def test_groups_hold_all_tokens(spark, libraries):
    texts = ["naïve tokenizers disagree", None, "x"]
    rows = T.token_groups(documents(spark, texts), jobs.byte_level_model(), jobs.piece_model()).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        groups, a, b = [], list(row["a_ids"]), list(row["b_ids"])
        for n, m in zip(row["a_sizes"], row["b_sizes"]):
            groups.append([a[:n], b[:m]])
            a, b = a[n:], b[m:]
        assert groups == aligned_plainly(text, libraries) and not a and not b


def test_overlaps_are_counted():
    """Two against three tokens that end together only at the last byte share bytes in four pairs."""
    assert [list(x) for x in T.common_ends([3, 6], [2, 4, 6])] == [[1], [2]]
    assert [list(x) for x in T.common_ends([5], list(range(100)))] == [[0], [5]]
    assert [list(x) for x in T.common_ends([], [1])] == [[], []]


def test_links_are_unpacked_in_bounded_slices(monkeypatch):
    monkeypatch.setattr(T, "LINKS_IN_HAND", 10)
    kind, sizes = np.dtype("uint16"), [0, 4, 6, 0, 25, 3, 3, 5]
    links = [np.arange(2 * n, dtype=kind).tobytes() for n in sizes]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), pa.array(links, pa.binary())], ["row", "links"])
    slices = [part.column("row").to_pylist() for part in T._in_hand([batch, batch.slice(0, 0)], kind)]
    assert sum(slices, []) == list(range(len(sizes)))
    assert all(len(rows) == 1 or sum(sizes[r] for r in rows) <= 10 for rows in slices)


def test_empty_table(spark):
    none = documents(spark, ["a"]).limit(0)
    assert T.alignment(none, jobs.byte_level_model(), jobs.piece_model()).collect() == []
