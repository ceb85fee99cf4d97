"""Find passages of evaluation benchmarks in training documents, also where a few characters differ.

Each benchmark item is cut into overlapping passages.  A text region within a
few edits of a passage shares many character q-grams with it, and those lie
close to one diagonal (text position minus passage position).  So shared
q-grams are counted in overlapping diagonal bands, regions with fewer than the
edit budget allows are dropped, and the rest are verified by an alignment that
stays in the band.  Case and the kind of white space don't count.

Table rulings and other short patterns said over and over count as if they were
``RUN`` characters long, on both sides, so their length doesn't matter.

Every document is compared with every item.  Items are taken in blocks of
bounded size, and shared q-grams in slices of bounded size, so memory grows
neither with the benchmark nor with repetitive text.

An item of fewer than ``LEAST_CHARS`` characters is found where it stands
exactly and between other words.  Such a find can be chance, so it doesn't cost
a document its place in ``without_leaks``.

Nulls and odd rows: a null text holds nothing; a null or blank item is never
found; null ids pass through; a repeated document or item has its rows as
often; an empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from . import words as W
from .worker_memory import giving_back

#: Characters of a passage, and between the starts of two.  Wherever an excerpt begins, a passage begins within half a step,
#: so most of the edit budget is left for real edits.
PASSAGE, STEP = 80, 4
#: Characters for each edit that a passage may differ by.
CHARS_PER_EDIT = 13
GRAM = 10
LEAST_CHARS = 40
#: Characters of all items that are compared at once.
BLOCK_CHARS = 400_000

#: Shared q-grams that are counted at once, and regions that are aligned at once.
HITS_AT_ONCE, REGIONS_AT_ONCE = 1_000_000, 50_000
#: A pattern of up to ``PERIOD`` characters that goes on for longer than this is cut to this length.
RUN, PERIOD = 32, 4

_FOLD = np.where(W.NOT_SPACE, W.LOWER, 32).astype(np.uint8)


def characters(data: np.ndarray) -> np.ndarray:
    """Code points of UTF-8 bytes, with A to Z lower-cased and white space as the space."""
    return np.frombuffer(_FOLD[data].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def without_long_runs(codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Places of the characters that are left when long repetitions within a text are cut."""
    dropped = np.zeros(len(codes), bool)
    for period in range(1, PERIOD + 1):
        same = codes[period:] == codes[:-period]
        # A long run shows at three places near some multiple of 16; most texts have none and are done.
        at = np.arange(0, max(len(same) - 12, 0), 16)
        if not (same[at] & same[at + 5] & same[at + 11]).any():
            continue
        starts = borders[:-1, None] + np.arange(period) - period
        same[starts[(starts >= 0) & (starts < len(same))]] = False
        place = np.arange(len(same))
        since = place - np.maximum.accumulate(np.where(same, -1, place))
        dropped[period:] |= since > RUN - period
    return np.flatnonzero(~dropped)


def gram_hashes(codes: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A hash of the q-gram at each character that has one."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    return W.Hasher(codes).of(slice(0, len(codes) - size + 1), slice(size, len(codes) + 1))


class Passages:
    """The passages of a block of items, and where each q-gram occurs in them."""

    def __init__(self, texts: list[str]):
        self.item, codes, grams, places = [], [], [], []
        #: By length, the hashes of short items and which items they are.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, text in enumerate(texts):
            own = characters(np.frombuffer(text.strip().encode("utf-8", "replace"), np.uint8))
            own = own[without_long_runs(own, np.array([0, len(own)]))]
            if len(own) < LEAST_CHARS:
                if len(own):
                    self.short.setdefault(len(own), {}).setdefault(int(gram_hashes(own, len(own))[0]), []).append(item)
                continue
            last, seen = max(len(own) - PASSAGE, 0), set()
            for start in sorted({*range(0, last, STEP), last}):
                passage = own[start: start + PASSAGE]
                if passage.tobytes() in seen:
                    continue
                seen.add(passage.tobytes())
                grams.append(gram_hashes(passage))
                places.append(len(codes) * PASSAGE + np.arange(len(grams[-1])))
                codes.append(np.pad(passage, (0, PASSAGE - len(passage))))
                self.item.append((item, len(passage)))
        if not codes:
            return
        self.codes = np.stack(codes)
        self.item, self.size = np.array(self.item).T
        self.edits = self.size // CHARS_PER_EDIT
        #: Each edit destroys at most ``GRAM`` of a passage's q-grams.
        self.least = self.size - GRAM + 1 - GRAM * self.edits
        grams, places = np.concatenate(grams), np.concatenate(places)
        order = np.argsort(grams, kind="stable")
        self.grams, self.places = grams[order], places[order]
        #: Whether any q-gram has a hash that starts so: most of a text is dismissed by one look here.
        self.known = np.zeros(1 << 22, bool)
        self.known[grams >> np.uint64(42)] = True

    def hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text position and passage place of every shared q-gram, in slices."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.known[hashes >> np.uint64(42)])
        low, high = (np.searchsorted(self.grams, hashes[at], side) for side in ("left", "right"))
        times, start = high - low, 0
        total = np.cumsum(times)
        while start < len(at):
            end = max(start + 1, int(np.searchsorted(total, HITS_AT_ONCE + (total[start - 1] if start else 0), "right")))
            own = times[start: end]
            first = np.repeat(low[start: end] - np.cumsum(own) + own, own)
            yield np.repeat(at[start: end], own), self.places[first + np.arange(len(first))]
            start = end

    def regions(self, codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Rows of text, passage and first diagonal of each band that meets the budget.

        ``borders`` are the positions where texts start, and the end of the last.
        """
        known, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Text, passage and band as one number; no band begins more than a passage before the text.
        wide, before = len(codes) + 2 * PASSAGE, PASSAGE + 1
        for at, place in self.hits(codes):
            text = np.searchsorted(borders, at, "right") - 1
            inside = at + GRAM <= borders[text + 1]
            passage, offset = np.divmod(place[inside], PASSAGE)
            # A band covers twice the edits, and starts every so many; a region drifts by its edits at most, so one band holds it whole.
            band = (at[inside] - offset) // self.edits[passage]
            keys = (text[inside] * len(self.size) + passage) * wide + band + before
            keys, more = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
            if len(known):
                keys, where = np.unique(np.concatenate([known, keys]), return_inverse=True)
                more = np.bincount(where, np.concatenate([times, more])).astype(np.int64)
            known, times = keys, more
        owner, band = np.divmod(known, wide)
        text, passage = np.divmod(owner, len(self.size))
        return np.stack([text, passage, (band - before) * self.edits[passage]])[:, times >= self.least[passage]]

    def aligned(self, codes: np.ndarray, borders: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Rows of text, passage, start, end and edits of the regions that keep within the budget."""
        text, passage, diagonal = regions
        wide, at = 2 * int(self.edits.max()), np.arange(2 * int(self.edits.max()))
        unit = 2 * wide  # costs are edits in units of this, plus the diagonal that the alignment began on
        here = diagonal[:, None] + at
        outside = at >= 2 * self.edits[passage][:, None]
        never = unit * PASSAGE * 2
        cost = np.where(outside, never, at)
        best = cost.copy()
        low, high = borders[text][:, None], borders[text + 1][:, None]
        for i in range(PASSAGE):
            where = here + i
            same = (where >= low) & (where < high) & (codes[np.clip(where, 0, len(codes) - 1)] == self.codes[passage, i][:, None])
            skipped = np.pad(cost[:, 1:], ((0, 0), (0, 1)), constant_values=never) + unit
            cost = np.minimum(cost + np.where(same, 0, unit), skipped)
            cost = np.minimum.accumulate(cost - unit * at, axis=1) + unit * at
            cost[outside] = never
            ends = self.size[passage] == i + 1
            best[ends] = cost[ends]
        last = best.argmin(1)
        edits, began = np.divmod(best.min(1), unit)
        start = np.maximum(diagonal + began, borders[text])
        end = np.minimum(diagonal + last + self.size[passage], borders[text + 1])
        return np.stack([text, passage, start, end, edits])[:, edits <= self.edits[passage]]

    def exact(self, codes: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, short item, start and end wherever such an item stands between other words."""
        part_of_word = np.append((codes >= 128) | W.LETTER[codes % 128] | ((codes >= 48) & (codes <= 57)), False)
        for size, known in self.short.items():
            hashes = gram_hashes(codes, size)
            at = np.flatnonzero(np.isin(hashes, np.array(list(known), np.uint64)))
            text = np.searchsorted(borders, at, "right") - 1
            alone = (at + size <= borders[text + 1]) & ((at == borders[text]) | ~part_of_word[at - 1] | ~part_of_word[at])
            alone &= (at + size == borders[text + 1]) | ~part_of_word[at + size - 1] | ~part_of_word[np.minimum(at + size, len(codes))]
            for t, start in zip(text[alone], at[alone]):
                for item in known[int(hashes[start])]:
                    yield int(t), item, int(start), int(start) + size

    def find(self, chunk: W.Chunk) -> list[tuple[int, int, int, int, int]]:
        """Text, item, start, end (in the text's characters) and most edits of each found stretch of an item."""
        codes = characters(chunk.data)
        firsts = np.append(0, np.cumsum((chunk.data & 0xC0) != 0x80))
        whole = firsts[chunk.offsets]
        left = without_long_runs(codes, whole)
        codes, borders = codes[left], np.searchsorted(left, whole)
        rows = [[t, i, start, end, 0] for t, i, start, end in self.exact(codes, borders)]
        if self.item is not None and len(self.item):
            regions = self.regions(codes, borders)
            for k in range(0, regions.shape[1], REGIONS_AT_ONCE):
                text, passage, start, end, edits = self.aligned(codes, borders, regions[:, k: k + REGIONS_AT_ONCE])
                rows += np.stack([text, self.item[passage], start, end, edits], axis=1).tolist()
        found: list[list[int]] = []
        for row in sorted(rows):
            if found and found[-1][:2] == row[:2] and row[2] <= found[-1][3]:
                found[-1][3:] = max(found[-1][3], row[3]), max(found[-1][4], row[4])
            else:
                found.append(row)
        # Back to places in the text as it was; what was cut belongs to what stands before it.
        left = np.append(left, whole[-1])
        return [(t, i, int(left[s] - whole[t]), int(left[e] - whole[t]), n) for t, i, s, e, n in found]


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per stretch of an item in a document: both ids, ``start`` and ``end`` in characters, and ``edits``.

    ``edits`` is the largest number of any passage of the stretch.  Where a
    document holds only part of an item, passages that reach a little beyond
    that part count too, and what they miss counts as edits.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    items = benchmark.where(F.length(F.trim(item_text)) > 0).select(F.col(item_col).cast("long").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], schema := f"{id_col} long, {item_col} long, start long, end long, edits long")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        passages = Passages([row["text"] for row in block])
        if not len(passages.item) and not passages.short:
            continue
        shared = spark.sparkContext.broadcast((passages, [row["item"] for row in block]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages, items = shared.value
            for batch in batches:
                first = 0
                for chunk in W.chunks(batch.column(1)):
                    rows = [(batch.column(0)[first + t].as_py(), items[i], *rest) for t, i, *rest in passages.find(chunk)]
                    first += len(chunk)
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.int64()) for c in zip(*rows)], [id_col, item_col, "start", "end", "edits"])

        found = found.unionByName(texts.mapInArrow(giving_back(run), schema).checkpoint())
        shared.destroy()
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no passage of a benchmark item of ``LEAST_CHARS`` characters or more; one without an id stays."""
    long_items = benchmark.where(F.length(F.trim("text")) >= LEAST_CHARS)
    leaky = leaks(docs, long_items, id_col, text_col).select(id_col).distinct()
    return docs.join(leaky, docs[id_col].cast("long") == leaky[id_col], "left_anti")
