"""Align the tokens of a byte-level vocabulary with those of a SentencePiece vocabulary, text by text.

Both tokenizers cut the same bytes, so tokens correspond where both end.  The
shorter of the two lists of ends drives the search: for each end, growing steps
and then a binary search find its place in the longer list.  The common ends
cut both token lists into groups, and the differences of their ranks say which
tokens of one side lie over which of the other.

Over a whole corpus, counts of the pairs that end together tell which token
usually stands for which.  They are looked up in blocks of bounded size, so
memory doesn't grow with the number of different pairs.

Nulls and odd rows: a null or empty text has no tokens, and so has one that a
tokenizer doesn't give back byte for byte (U+2581 stands for the space in
pieces).  A null id passes through; repeated rows are aligned row by row and
count as often; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, fresh_folder
from .pieces import SPACE, Vocabulary
from .worker_memory import giving_back

#: Different token pairs whose counts are looked up at once.
PAIRS_AT_ONCE = 2_000_000
#: Links of which a task counts the different ones at once.
LINKS_AT_ONCE = 2_000_000
#: Links that a task unpacks at once, if they aren't of a single text.
LINKS_IN_HAND = 250_000

#: How a byte-level vocabulary's texts fall into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster library can't take longer runs of white space.
_LONG_SPACE = re.compile(r"\s{10000}")


def byte_characters() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Visible Latin-1 characters stand for themselves, and the characters from
    U+0100 on for the remaining bytes in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(rest)}


def common_ends(short: list[int], long: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending lists of every value that both hold."""
    places, low, last = [], 0, len(long)
    for end in short:
        if low < last and long[low] < end:
            step, high = 1, low
            while high < last and long[high] < end:
                low, high, step = high + 1, high + step, 2 * step
            low = bisect_left(long, end, low, min(high + 1, last))
        if low < last and long[low] == end:
            places.append(low)
            low += 1
        else:
            places.append(-1)
    found = np.array(places)
    both = np.flatnonzero(found >= 0)
    return both, found[both]


class ByteLevel:
    """A byte-level merge vocabulary, given as the text of its file."""

    def __init__(self, file: str):
        model, known = json.loads(file)["model"], byte_characters()
        self.file = file
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        from_bytes = {*merged, *[i for t, i in model["vocab"].items() if t in known]}
        ranks = {bytes(known[c] for c in t): i for t, i in model["vocab"].items() if i in from_bytes}
        self.fast = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(model["vocab"].values()) + 1)
        for data, i in ranks.items():
            self.bytes[i] = data

    @functools.cached_property
    def library(self) -> tokenizers.Tokenizer:
        """The slower library takes a lot of memory, so it is loaded only where a text needs it."""
        library = tokenizers.Tokenizer.from_str(self.file)
        library.encode_special_tokens = True
        return library

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Alignment(NamedTuple):
    """Token ids of both sides, and the places of the tokens that end together."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of each side every group has."""
        return np.diff(self.a_ends, prepend=-1), np.diff(self.b_ends, prepend=-1)


_NO_TOKENS = Alignment(*[np.zeros(0, np.int64)] * 4)


class Aligner:
    """Both tokenizers, and how their tokens are written."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first, vocabulary = ByteLevel(byte_level), Vocabulary(pieces)
        self.second = vocabulary.library
        self.second_bytes = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in vocabulary.bytes.items():
            self.second_bytes[i] = bytes([value])
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in known]) for known in (self.first.bytes, self.second_bytes))
        #: Each id is written before a comma or, as the last of its side in a group, before the group's next mark.
        self.written = [f"{i}{mark}".encode() for known, marks in ((self.first.bytes, ",|"), (self.second_bytes, ",;"))
                        for i in range(len(known)) for mark in marks]
        #: The smallest type that holds the ids of both sides.
        self.kind = np.min_scalar_type(max(len(self.first.bytes), len(self.second_bytes)) - 1)

    def align(self, text: str | None) -> Alignment:
        if not text:
            return _NO_TOKENS
        a, b = self.first.encode(f" {text}"), self.second.encode(text)
        if self.first.fast.decode_bytes(a) != f" {text}".encode() or self.second.decode(b) != text:
            return _NO_TOKENS
        a, b = np.array(a), np.array(b)
        ends = [np.cumsum(self.first_sizes[a]).tolist(), np.cumsum(self.second_sizes[b]).tolist()]
        if len(a) <= len(b):
            a_ends, b_ends = common_ends(*ends)
        else:
            b_ends, a_ends = common_ends(*reversed(ends))
        return Alignment(a, b, a_ends, b_ends)

    def links(self, found: Alignment) -> bytes:
        """Pairs of ids whose tokens end together, as two numbers of type ``kind`` each."""
        return np.stack([found.a[found.a_ends], found.b[found.b_ends]], axis=1).astype(self.kind).tobytes()

    def groups(self, found: Alignment) -> bytes:
        """The groups written as ``a1,a2|b1;a3|b2,b3``."""
        a_sizes, b_sizes = found.sizes()
        every = np.arange(len(a_sizes))
        codes = np.empty(len(found.a) + len(found.b), np.int64)
        last_a, last_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
        last_a[found.a_ends] = last_b[found.b_ends] = 1
        # A token stands behind its own side's earlier ones and the other side's tokens of earlier groups; the first side leads.
        codes[np.arange(len(found.a)) + (np.cumsum(b_sizes) - b_sizes)[np.repeat(every, a_sizes)]] = 2 * found.a + last_a
        codes[np.arange(len(found.b)) + np.cumsum(a_sizes)[np.repeat(every, b_sizes)]] = 2 * (len(self.first.bytes) + found.b) + last_b
        return b"".join(map(self.written.__getitem__, codes.tolist()))[:-1]

    def summary(self, found: Alignment) -> tuple[int, int, str, bytes]:
        if not len(found.a):
            return 0, 0, "", b""
        return len(found.a), len(found.b), hashlib.sha256(self.groups(found)).hexdigest(), self.links(found)


@functools.lru_cache(maxsize=1)
def aligner_of(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(byte_level, pieces)


def _mapped(docs: DataFrame, byte_level: str, pieces: bytes, make: Callable[[Aligner, Alignment], tuple],
            columns: dict[str, tuple[str, pa.DataType]], id_col: str, text_col: str) -> DataFrame:
    """One row per text: its id, and the ``columns`` that ``make`` gets from its alignment."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*shared.value)
        for batch in batches:
            rows = [make(aligner, aligner.align(value.as_py())) for value in batch.column(1)]
            arrays = [pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [id_col, *columns])

    schema = ", ".join([f"{id_col} long", *[f"{name} {sql}" for name, (sql, _) in columns.items()]])
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(giving_back(run), schema)


def token_groups(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``a_ids`` and ``b_ids``, the token ids of each text, and how many of them each group has, in order."""
    ids = "array<int>", pa.list_(pa.int32())
    return _mapped(docs, byte_level, pieces, lambda _, found: (found.a, found.b, *found.sizes()),
                   {"a_ids": ids, "b_ids": ids, "a_sizes": ids, "b_sizes": ids}, id_col, text_col)


def pair_counts(links: DataFrame, kind: np.dtype) -> DataFrame:
    """``pair`` (the first id times 2^32 plus the second), ``n`` links of it, and whether no pair of its second id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner_of.cache_clear()  # the texts are aligned, and the tokenizers take much memory
        waiting, size = [], 0

        def counted():
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

        for batch in _in_hand(batches, kind):
            waiting.append(_pairs(batch.column("links"), kind)[0])
            size += len(waiting[-1])
            if size >= LINKS_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if size:
            yield counted()

    counts = links.select("links").mapInArrow(giving_back(run), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # A second id has no more pairs than there are first ids.
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    return counts.withColumn("best", F.col("n") == most)


def _in_hand(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``LINKS_IN_HAND`` links or a single text: unpacked, links take many times the bytes."""
    for batch in batches:
        ends, start, done = np.cumsum(pc.binary_length(batch.column("links")).to_numpy(), dtype=np.int64) // (2 * kind.itemsize), 0, 0
        while start < len(ends):
            stop = max(int(np.searchsorted(ends, done + LINKS_IN_HAND, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]


def _pairs(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all rows, and how many each row has."""
    sizes = pc.binary_length(column).to_numpy() // (2 * kind.itemsize)
    links = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, 2).astype(np.int64)
    return links[:, 0] << 32 | links[:, 1], sizes


def alignment(
    docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """How each text's tokens correspond, and how usual its links are in the whole of ``docs``.

    Columns: ``n_a`` and ``n_b`` tokens, ``n_groups`` between common ends,
    ``n_links`` (token pairs that end together), ``n_best`` of them that no
    other pair of the same second id exceeds in number, ``count_sum`` (how often
    each link's pair is linked anywhere, added up), ``n_overlaps`` (token
    pairs that share bytes) and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    columns = {"n_a": ("long", pa.int64()), "n_b": ("long", pa.int64()), "groups_sha256": ("string", pa.string()), "links": ("binary", pa.binary())}
    where = fresh_folder(checkpoint_dir(spark), "aligned")
    _mapped(docs, byte_level, pieces, Aligner.summary, columns, id_col, text_col).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(where)
    stored = spark.read.parquet(where)
    kind = Aligner(byte_level, pieces).kind
    counts = pair_counts(stored, kind).checkpoint()
    blocks = counts.count() // PAIRS_AT_ONCE + 1
    looked_up = spark.createDataFrame([], "row long, n_best long, count_sum long")
    for k in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k).toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([block[name].to_numpy() for name in ("pair", "n", "best")])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            aligner_of.cache_clear()
            known, n, best = shared.value
            for batch in _in_hand(batches, kind):
                pairs, sizes = _pairs(batch.column("links"), kind)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                sums = []
                for values in (best, n):
                    total = np.append(0, np.cumsum(np.where(here, values[at], 0) if len(known) else here, dtype=np.int64))
                    ends = np.cumsum(sizes)
                    sums.append(total[ends] - total[ends - sizes])
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

        looked_up = looked_up.unionByName(stored.select("row", "links").mapInArrow(giving_back(run), looked_up.schema).checkpoint())
        shared.destroy()
    sums = looked_up.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    links = (F.octet_length("links") / (2 * kind.itemsize)).cast("long")
    return stored.withColumn("n_links", links).drop("links").join(sums, "row").select(
        id_col, "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        # Within a group tokens overlap like stairs: each step is one more pair.
        (F.col("n_a") + F.col("n_b") - F.col("n_links")).alias("n_overlaps"), "groups_sha256")
