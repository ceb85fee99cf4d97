"""Words of many texts at once, as positions and 64-bit hashes in numpy.

A text column arrives from Spark as one Arrow buffer of UTF-8 bytes.  Every
function here works on such a buffer as a whole, so the cost per word is a few
array operations and no Python string is made.  Separators and the letters
A to Z are single bytes in UTF-8, so byte positions are safe for both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone and whole.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}

_EVERY_BYTE = np.arange(256, dtype=np.uint8)
#: A to Z as a to z, every other byte as it is.
LOWER = np.where((_EVERY_BYTE >= 65) & (_EVERY_BYTE <= 90), _EVERY_BYTE + 32, _EVERY_BYTE).astype(np.uint8)
#: Everything but the space and the controls from tab to carriage return.
NOT_SPACE = ~np.isin(_EVERY_BYTE, [32, 9, 10, 11, 12, 13])
#: Letters: a to z in either case, and every character beyond ASCII.
LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (_EVERY_BYTE >= 128)


@dataclass
class Chunk:
    """Consecutive texts of a column: their bytes, and where each text starts and ends."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: first byte, byte after the last, text and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole texts of about ``most`` bytes.  Null reads as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Chunk(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, factor: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


class Hasher:
    """Hashes of any stretch of a chunk from one running sum over its bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("base", _BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power("inverse", _INVERSE, len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * inverse[starts])


def stretches(chunk: Chunk, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of ``inside`` bytes (a mask over the chunk) within each text: starts, ends, texts."""
    n = len(chunk.data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = chunk.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < n)]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(chunk.offsets, starts, "right") - 1


def words(chunk: Chunk, inside: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
    """The words of a chunk: runs of bytes that ``inside`` marks, hashed after ``fold``."""
    starts, ends, text = stretches(chunk, inside[chunk.data])
    return Words(starts, ends, text, Hasher(chunk.data if fold is None else fold[chunk.data]).of(starts, ends))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words within one text: index of the first word, and hash of each run."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.text[:n] == found.text[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + found.hashes[first + k]
    return first, mixed(total)


def per_text(flags: np.ndarray, chunk: Chunk) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[chunk.offsets[1:]] - total[chunk.offsets[:-1]]
