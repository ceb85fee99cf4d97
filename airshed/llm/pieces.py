"""A merge-based SentencePiece vocabulary, and how texts fall apart under it.

A merge never joins two characters that stand side by side in no piece.  Where
a space follows another character, and on both sides of a line break, no piece
reaches across, so a text is encoded stretch by stretch and equal stretches
are encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import sentencepiece

SPACE = "▁"
_STRETCH = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


class Remembering(dict):
    """A dict that computes what it lacks and, once full, forgets what was not asked for lately.

    At most twice ``most`` entries stay, half of them for a second chance, and
    no long texts.
    Forgetting costs time and changes nothing else.
    """

    def __init__(self, compute: Callable, most: int = 150_000):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if isinstance(key, str) and len(key) > 64:
            return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def stretches(text: str) -> list[str]:
    """The parts of a text that are encoded on their own, with the leading space the model adds."""
    return _STRETCH.findall(SPACE + text.replace(" ", SPACE)) if text else []


class Vocabulary:
    """The pieces of a model file, given as bytes so that only the driver reads the file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.library.vocab_size())
        self.pieces = [self.library.id_to_piece(i) for i in every]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in every]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i] and not self.library.is_unused(i)}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.library.is_byte(i)}
        self.characters = {p for p in self.ids if len(p) == 1}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids) or len(self.bytes) != 256:
            raise ValueError("texts can't be cut at spaces and line breaks under this vocabulary")
        if not self.characters.issuperset("".join(self.ids)):
            raise ValueError("a piece holds a character that is no piece of its own")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by plain merging: best score first, leftmost among equals.

        ``last_split`` keeps the two parts that the last merge joined.
        """
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            self.last_split = parts[k], parts[k + 1]
            parts[k: k + 2] = [parts[k] + parts[k + 1]]
        return parts


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
