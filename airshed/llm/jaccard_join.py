"""Exact similarity join of texts on word shingles, and the groups it links.

Two texts link if their sets of five-word shingles have a Jaccard similarity of
at least 0.8.  No pair that links is missed, and none is compared that can't.

1. Texts with equal sets share one key and are compared once.
2. Shingles are ordered by hash.  Two similar sets share at least ``_least``
   of their first ``_prefix`` shingles.  These are dealt out by hash; where
   several sets meet at a shingle, the one with the least key leads.  A set
   whose first shingles are mostly its own has no partner and is done.
3. The rest meet in tiles, one per leader, ordered by size.  Only sets of
   fitting size are compared: first their hashed bitmaps, whose differing bits
   bound the overlap from above, then the sorted shingles themselves.  A pair
   that the tile has already linked over others is left out.
4. A tile of too many sets is laid out anew by its own common shingles: they
   come last in the order, so texts that merely share a passage no longer meet.
   Sets that consist of common shingles nearly alone stay together, in cells.
   Those that their cell links to one pivot are one group already; only the
   others visit the other cells.
5. The links' connected components are the groups.

Nulls and odd rows: a null or empty text has no shingles and is alone.  A text
with fewer than five words has its whole word sequence as its one shingle.  A
row without an id has no group id and links nothing, though its copies do.
Repeated rows each get their group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from ..operators.components import components
from ..session import checkpoint_dir
from . import words as W
from .worker_memory import giving_back

SHINGLE_WORDS = 5
#: Shingles of all sets that one task looks through at a time.
SHINGLES_PER_BUCKET = 2_000_000
#: Sets that one task compares with each other; a tile with more is laid out anew.
SETS_PER_CELL = 4_000


def _least(n):
    """How many of their first shingles two similar sets share at least, by the size of either."""
    return np.maximum(1, n // 10)


def _prefix(n):
    return n - (4 * n + 4) // 5 + _least(n)


def shingle_sets(chunk: W.Chunk) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    found = W.words(chunk, fold=W.LOWER)
    size = np.bincount(found.text, minlength=len(chunk))
    first, hashes = W.windows(found, SHINGLE_WORDS)
    text = found.text[first]
    for n in range(1, SHINGLE_WORDS):
        if (size == n).any():
            at, more = W.windows(found, n)
            whole = size[found.text[at]] == n
            text, hashes = np.append(text, found.text[at][whole]), np.append(hashes, more[whole])
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(1, len(chunk)))
    return [np.unique(s) for s in np.split(hashes[order], cuts)]


def set_key(shingles: np.ndarray) -> int:
    """One number per distinct set."""
    total = W.mixed(shingles).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(shingles))
    return int(W.mixed(total).view(np.int64)[0])


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for chunk in W.chunks(column):
        yield from shingle_sets(chunk)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), set_key(s) if len(s) else None) for s in _sets(batch.column(1))]
        sizes, keys = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "key"])


def _deal(buckets: int):
    """First shingles of each distinct set, packed by bucket: one row per batch and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, sizes, parts = [], [], []
            for s in _sets(batch.column(0)):
                if len(s) and (key := set_key(s)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    sizes.append(len(s))
                    parts.append(s[:_prefix(len(s))])
            if not keys:
                continue
            shingles, owner = np.concatenate(parts), np.repeat(np.arange(len(keys)), [len(p) for p in parts])
            bucket = (shingles % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            places = np.searchsorted(bucket[order], np.arange(buckets + 1))
            keys, sizes = np.array(keys, np.int64), np.array(sizes, np.int32)
            # Within a bucket 32 further bits tell shingles apart; a rare mix-up costs a comparison and loses nothing.
            shingles = (shingles // np.uint64(buckets)).astype(np.uint32)
            rows = []
            for b in np.flatnonzero(np.diff(places)):
                own = order[places[b]: places[b + 1]]
                who, counts = np.unique(owner[own], return_counts=True)
                rows.append((int(b), keys[who].tobytes(), sizes[who].tobytes(), counts.astype(np.int32).tobytes(), shingles[own].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])],
                ["bucket", "keys", "sizes", "counts", "shingles"])

    return run


def _meet(packed: pa.Table) -> pa.Table:
    """For each set of a bucket and each leader it meets, at how many shingles they meet."""
    keys, sizes, counts, shingles = (
        np.frombuffer(b"".join(packed.column(name).to_pylist()), kind)
        for name, kind in (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32), ("shingles", np.uint32)))
    keys, first, index = np.unique(keys, return_index=True, return_inverse=True)
    kept = np.zeros(len(index), bool)
    kept[first] = True
    kept = np.repeat(kept, counts)  # a set that came from several tasks counts once
    at = (shingles[kept].astype(np.uint64) << np.uint64(32)) | np.repeat(index, counts)[kept].astype(np.uint64)
    at.sort()
    shingle, who = at >> np.uint64(32), (at & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    ends = np.append(starts[1:], len(at))
    shared = np.repeat(ends - starts > 1, ends - starts)
    leader = np.repeat(who[starts], ends - starts)[shared]
    pair, times = np.unique(leader * len(keys) + who[shared], return_counts=True)
    leader, who = np.divmod(pair, len(keys))
    return pa.table({
        "key": keys[who], "leader": keys[leader], "n": sizes[first][who].astype(np.int64), "times": times.astype(np.int64)})


def linked(keys: np.ndarray, sets: list[np.ndarray], visits: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all similar sets of a tile.  With ``visits``, only visitors and residents are compared."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, keys, sets = sizes[order], keys[order], [sets[i] for i in order]
    if visits is not None:
        visits = visits[order]
    bits = 1 << int(np.clip(np.ceil(np.log2(8 * np.median(sizes) + 1)), 6, 15))
    marks = np.zeros((len(sets), bits), bool)
    marks[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(bits)).astype(np.int64)] = True
    marks = np.packbits(marks, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        low = np.searchsorted(sizes, (4 * sizes[i] + 4) // 5)
        # Sets with a similarity of 0.8 differ in a ninth of their joint size at most, and no more bits than elements differ.
        maybe = group[low:i] != group[i]
        if visits is not None:
            maybe &= visits[low:i] != visits[i]
        maybe = low + np.flatnonzero(maybe)
        differ = np.bitwise_count(marks[maybe] ^ marks[i]).sum(1, dtype=np.int64)
        maybe = maybe[9 * differ <= sizes[maybe] + sizes[i]]
        while len(maybe):
            j, maybe = maybe[-1], maybe[:-1]
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            common = np.count_nonzero(both[1:] == both[:-1])
            if 100 * common >= 80 * (len(both) - common):
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
                maybe = maybe[group[maybe] != group[i]]
    return links


def _tile(tile: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    return tile.column("key").to_numpy(), [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()]


def _pairs(links: list[tuple[int, int | None]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _link(tile: pa.Table) -> pa.Table:
    return _pairs(linked(*_tile(tile)))


def _link_visitors(tile: pa.Table) -> pa.Table:
    visits = tile.column("visits").to_numpy()
    return _pairs([] if visits.all() or not visits.any() else linked(*_tile(tile), visits))


def _link_cell(tile: pa.Table) -> pa.Table:
    """The links of a cell, and a row without ``b`` for each set that they don't join to the pivot."""
    links = linked(*_tile(tile))
    near: dict[int, list[int]] = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    pivot = tile.column("pivot")[0].as_py()
    joined, ahead = {pivot}, [pivot]
    while ahead:
        ahead = [k for k in {k for key in ahead for k in near.get(key, ())} if k not in joined]
        joined.update(ahead)
    found = _pairs(links + [(k, None) for k in tile.column("key").to_pylist() if k not in joined])
    return found.append_column("tile", pa.array([tile.column("tile")[0].as_py()] * len(found), pa.int64()))


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in _sets(batch.column(0)) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "shingles"])


def _listed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in _sets(batch.column(0)) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["key", "listed"])


def _tiles(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``key`` and ``leader``: the tiles that each set with a possible partner joins."""
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(texts.sparkSession.sparkContext.defaultParallelism, int(0.3 * total / SHINGLES_PER_BUCKET) + 1)
    dealt = texts.select("text").mapInArrow(
        _deal(buckets), "bucket int, keys binary, sizes binary, counts binary, shingles binary")
    met = dealt.groupBy("bucket").applyInArrow(_meet, "key long, leader long, n long, times long")
    met = met.repartition("key").groupBy("key", "leader").agg(F.max("n").alias("n"), F.sum("times").alias("times"))
    own = Window.partitionBy("key")
    # A partner may have four fifths of the set's size, and so share fewer shingles.
    least = F.greatest(F.lit(1), F.expr("((4 * n + 4) div 5) div 10"))
    met = met.withColumn("all_times", F.sum("times").over(own)).where(F.col("all_times") >= least)
    # Each of two partners may leave out four tenths of the shingles they are sure to share and still meet the other.
    running = F.sum("times").over(own.orderBy("times", "leader"))
    return met.withColumn("running", running).where("running > (4 * greatest(1, n div 10)) div 10").select("key", "leader")


def _laid_out_anew(large: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tiles (``tile``, ``key``) of bounded size, and those of sets made of common shingles nearly alone.

    A shingle is common if more than ``SETS_PER_CELL`` sets of its tile have it.
    With the common ones last, two similar sets share one of their first
    shingles, as many as a partner may lack and one more.  Either it is rare,
    and few sets meet there, or both sets reach into their common ones.
    """
    held = large.join(sets.dropDuplicates(["key"]), "key").select("leader", "key", F.size("listed").alias("n"), F.explode("listed").alias("shingle"))
    common = held.groupBy("leader", "shingle").agg(F.count("*").alias("n_held")).where(F.col("n_held") > SETS_PER_CELL)
    common = bounded_broadcast(common.select("leader", "shingle", F.lit(True).alias("common")))
    of_set = Window.partitionBy("leader", "key").orderBy(F.col("common").isNotNull(), "shingle")
    first = held.join(common, ["leader", "shingle"], "left").withColumn("at", F.row_number().over(of_set)).where(
        "at <= n - (4 * n + 4) div 5 + 1")
    first = first.withColumn("reaches", F.max(F.col("common").isNotNull()).over(Window.partitionBy("leader", "key"))).checkpoint()
    # Shingles at which the same sets meet make one tile.
    meeting = Window.partitionBy("leader", "shingle")
    rare = first.where("common is null").select(
        "key", F.count("*").over(meeting).alias("n_sets"), F.min("reaches").over(meeting).alias("all_reach"),
        F.xxhash64(F.bit_xor(F.xxhash64("key")).over(meeting), F.min("key").over(meeting)).alias("tile"))
    return (rare.where("n_sets > 1 and not all_reach").select("tile", "key").distinct(),
            first.where("common").select(F.col("leader").alias("tile"), "key").distinct())


def _links_over_cells(alike: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within tiles of any size, whose sets are mostly alike."""
    sizes = alike.groupBy("tile").agg(F.min("key").alias("pivot"), F.ceil(F.count("*") / SETS_PER_CELL).cast("int").alias("cells"))
    placed = alike.join(bounded_broadcast(sizes), "tile").join(sets, "key").withColumn(
        "cell", F.pmod(F.xxhash64("key"), "cells").cast("int")).checkpoint()
    every_cell = F.sequence(F.lit(0), F.col("cells") - 1)
    at_home = placed.withColumn("at", F.explode(F.when(F.col("key") == F.col("pivot"), every_cell).otherwise(F.array("cell"))))
    found = at_home.groupBy("tile", "at").applyInArrow(_link_cell, "a long, b long, tile long").checkpoint()
    apart = found.where("b is null").select("tile", F.col("a").alias("key"))
    parties = bounded_broadcast(apart.groupBy("tile").agg(F.ceil(F.count("*") / SETS_PER_CELL).cast("int").alias("parties")))
    known = placed.join(parties, "tile")
    visitors = known.join(apart, ["tile", "key"], "left_semi").withColumn("at", F.explode(every_cell)).where("at <> cell").withColumn(
        "party", F.pmod(F.xxhash64("key", F.lit(1)), "parties").cast("int"))
    residents = known.withColumn("at", F.col("cell")).withColumn("party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)))
    columns = ["tile", "at", "party", "key", "shingles"]
    met = visitors.select(*columns, F.lit(True).alias("visits")).unionByName(residents.select(*columns, F.lit(False).alias("visits")))
    across = met.groupBy("tile", "at", "party").applyInArrow(_link_visitors, "a long, b long")
    return found.where("b is not null").select("a", "b").unionByName(across)


def links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``a`` and ``b``: keys of similar sets, enough of them to connect every group."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tiles = _tiles(texts, members).checkpoint()
    sizes = tiles.groupBy("leader").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    tiles = tiles.join(bounded_broadcast(sizes), "leader").checkpoint()

    def sets_of(keys: DataFrame, few: bool = False, kind=_packed_sets, columns: str = "key long, shingles binary") -> DataFrame:
        """The sets with these keys.  If they are ``few`` beside all, their ids go to the texts, not the texts to them."""
        wanted = members.join(keys.select("key").distinct(), "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        ids = wanted.select("doc_id").distinct()
        return texts.join(bounded_broadcast(ids) if few else ids, "doc_id", "left_semi").select("text").mapInArrow(giving_back(kind), columns)

    small = tiles.where(F.col("n_sets") <= SETS_PER_CELL).select(F.col("leader").alias("tile"), "key")
    large = tiles.where(F.col("n_sets") > SETS_PER_CELL).select("leader", "key")
    more = None
    if not large.isEmpty():
        rare, alike = _laid_out_anew(large, sets_of(large, True, _listed_sets, "key long, listed array<long>"))
        small, more = small.unionByName(rare), _links_over_cells(alike, sets_of(alike, True))
    found = small.join(sets_of(small), "key").groupBy("tile").applyInArrow(_link, "a long, b long")
    return found if more is None else found.unionByName(more)


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id in the row's group, for each row of ``docs``."""
    checkpoint_dir(docs.sparkSession)
    members = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _members, "doc_id long, n_shingles long, key long").checkpoint()
    named = members.where("key is not null and doc_id is not null")
    groups = components(links(docs, named))
    least = named.groupBy("key").agg(F.min("doc_id").alias("least")).join(
        groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    whole = least.groupBy("component").agg(F.min("least").alias("component_id"))
    by_key = least.join(whole, "component").select("key", "component_id")
    return members.join(by_key, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for near copies: of each group the row with the least id stays.

    Rows without an id stay, and so do all rows that repeat a kept id.
    """
    groups = similar_groups(docs)
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"].cast("long") == copies["copy"], "left_anti")
