"""Encode whole texts with a SentencePiece merge vocabulary, and decode them again.

Every prefix of a text has exactly one last token, whatever follows it.  An
automaton over the vocabulary lists the pieces that end at each character; the
one that may follow the last token of what stands before it is the prefix's
last token.  Two tokens may be neighbours if merging their joined text gives
the same two back.  Reading the table from the end recovers the ids, in time
proportional to the text however long it is.

Nulls and odd rows: a null text encodes like an empty one, as the begin and end
ids alone; a null id passes through; repeated rows are encoded row by row; an
empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import SPACE, Remembering, Vocabulary, stretches
from .worker_memory import giving_back


class Neighbours(Remembering):
    """Whether one token may follow another; the key is the first id times the vocabulary's size plus the second.

    Each token was built by merges, the best scored first.  Undoing them from
    the latest on shows which parts met at the border at each time.  If two
    such parts would have merged before the next step, the tokens can't have
    come to stand side by side.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(lambda pair: self.stay_apart(*divmod(pair, len(self.pieces))))
        self.pieces, self.ids = vocabulary.pieces, vocabulary.ids
        #: How late a token's last merge comes, and its parts; a character is there from the start.
        self.late = {i: -vocabulary.scores[p] if len(p) > 1 else -np.inf for p, i in self.ids.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        for piece, i in self.ids.items():
            if len(piece) > 1 and vocabulary.merged(piece) == [piece]:
                left, right = vocabulary.last_split
                self.parts[i] = self.ids[left], self.ids[right]

    def stay_apart(self, left: int, right: int) -> bool:
        pieces, ids, late = self.pieces, self.ids, self.late
        # A merge across the border wins if it comes before ``until``, or at the same time but further left.
        until, ties = np.inf, False
        while True:
            joined = ids.get(pieces[left] + pieces[right])
            if joined is not None and (late[joined] < until or ties and late[joined] == until):
                return False
            if late[left] > late[right]:
                until, ties, left = late[left], False, self.parts[left][1]
            elif late[right] > -np.inf:
                until, ties, right = late[right], True, self.parts[right][0]
            else:
                return True


class Encoder(Remembering):
    """Ids of stretches of text, as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__(self.ids_of)
        self.vocabulary = vocabulary = Vocabulary(model)
        self.begin, self.end = (np.uint32(i).tobytes() for i in (vocabulary.library.bos_id(), vocabulary.library.eos_id()))
        self.automaton = ahocorasick.Automaton()
        self.neighbours = Neighbours(vocabulary)
        for piece, i in vocabulary.ids.items():
            if len(piece) == 1 or i in self.neighbours.parts:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.texts = [b"" if vocabulary.library.is_control(i) else p.replace(SPACE, " ").encode()
                      for i, p in enumerate(vocabulary.pieces)]
        for value, i in vocabulary.bytes.items():
            self.texts[i] = bytes([value])

    def last_tokens(self, text: str) -> list[int | None]:
        """For each prefix of ``text`` the id of its last token; none after a character that is in no piece."""
        last: list[int | None] = [None] * (len(text) + 1)
        neighbours, size = self.neighbours, len(self.texts)
        for at, (piece, length) in self.automaton.iter(text):
            if last[at + 1] is None:
                before = last[at + 1 - length]
                # Nothing merges with the start of the text or with a character that is in no piece.
                if before is None or neighbours[before * size + piece]:
                    last[at + 1] = piece
        return last

    def ids_of(self, text: str) -> bytes:
        last, at, found = self.last_tokens(text), len(text), []
        while at:
            piece = last[at]
            if piece is None:
                at -= 1
                found.extend(self.vocabulary.bytes[b] for b in reversed(text[at].encode()))
            else:
                at -= len(self.vocabulary.pieces[piece])
                found.append(piece)
        return np.array(found[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with the begin and end ids, as little-endian 32-bit integers."""
        return self.begin + b"".join(map(self.__getitem__, stretches(text))) + self.end

    def decode(self, ids: bytes) -> str:
        """The text behind ids, without the leading space that encoding adds."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder_of(model: bytes) -> Encoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    return Encoder(model)


def encoded(
    docs: DataFrame,
    model: bytes,
    columns: dict[str, tuple[pa.DataType, Callable[[Encoder, bytes], object]]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per text: its id, and what each of ``columns`` makes of the encoder and the ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            made: list[list] = [[] for _ in columns]
            for value in batch.column(1):
                ids = encoder.encode(value.as_py() or "")
                for column, (_, make) in zip(made, columns.values()):
                    column.append(make(encoder, ids))
            arrays = [pa.array(values, kind) for values, (kind, _) in zip(made, columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [id_col, *columns])

    sql = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}
    schema = ", ".join([f"{id_col} long", *[f"{name} {sql[kind]}" for name, (kind, _) in columns.items()]])
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(giving_back(run), schema)


def token_ids(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids``, the token ids of each text, and ``n_tokens``, how many there are."""
    return encoded(docs, model, {
        "n_tokens": (pa.int64(), lambda _, ids: len(ids) // 4),
        "ids": (pa.list_(pa.int32()), lambda _, ids: np.frombuffer(ids, "<i4")),
    }, id_col, text_col)


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests that tell whether an encoding and its decoding are those expected, without shipping either."""
    return encoded(docs, model, {
        "n_tokens": (pa.int64(), lambda _, ids: len(ids) // 4),
        "ids_sha256": (pa.string(), lambda _, ids: hashlib.sha256(ids).hexdigest()),
        "decoded_sha256": (pa.string(), lambda encoder, ids: hashlib.sha256(encoder.decode(ids).encode()).hexdigest()),
    }, id_col, text_col)
