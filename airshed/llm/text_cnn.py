"""A small convolutional text classifier in numpy.

A word is the sum of hashed embeddings of itself and of its beginnings, so
that unseen forms of a known word are understood.  Filters of several widths
slide over the words, each filter reports its strongest response in the text,
and a linear layer turns the responses into one score.
"""

from __future__ import annotations

import numpy as np

from . import words as W

BUCKETS, SIZE = 1 << 16, 8
#: Bytes of a word's beginnings that have embeddings of their own.
BEGINNINGS = (4, 6, 8)
WIDTHS, FILTERS = (1, 2, 3), 8
#: Texts that training goes through in all passes, about, and the share of their words that each pass blanks.
PASSED_TEXTS, BLANKED = 30_000, 0.3


class Features:
    """The words of some texts as embedding rows, each text followed by blank words so that every filter fits."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray):
        self.rows, self.starts = rows, starts

    @classmethod
    def of(cls, chunk: W.Chunk) -> Features:
        data = W.LOWER[chunk.data]
        starts, ends, text = W.stretches(chunk, W.LETTER[chunk.data])
        hasher, pad = W.Hasher(data), max(WIDTHS) - 1
        rows = np.full((len(starts) + pad * len(chunk), 1 + len(BEGINNINGS)), BUCKETS, np.int32)
        at = np.arange(len(starts)) + pad * text
        for k, most in enumerate((1 << 40, *BEGINNINGS)):
            hashes = hasher.of(starts, np.minimum(ends, starts + most))
            rows[at, k] = W.mixed(hashes + np.uint64(k)) >> np.uint64(64 - 16)
        before = np.searchsorted(text, np.arange(len(chunk))) + pad * np.arange(len(chunk))
        return cls(rows, before)

    def pick(self, which: np.ndarray) -> Features:
        """The features of the texts at these positions."""
        ends = np.append(self.starts[1:], len(self.rows))[which]
        sizes = ends - self.starts[which]
        starts = np.cumsum(sizes) - sizes
        return Features(self.rows[np.repeat(self.starts[which] - starts, sizes) + np.arange(sizes.sum())], starts)


def joined(parts: list[Features]) -> Features:
    sizes = np.cumsum([0] + [len(p.rows) for p in parts])
    return Features(np.concatenate([p.rows for p in parts]), np.concatenate([p.starts + s for p, s in zip(parts, sizes)]))


class TextCnn:
    """Weights, the score of texts, and training."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "words": rng.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32),
            "filters": rng.normal(0, 0.3, (max(WIDTHS), SIZE, FILTERS * len(WIDTHS))).astype(np.float32),
            "bias": np.zeros(FILTERS * len(WIDTHS), np.float32),
            "out": rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32),
            "base": np.zeros(1, np.float32),
        }
        self.weights["words"][BUCKETS] = 0
        #: A filter of width w sees no more than its first w words.
        self.seen = np.repeat(np.arange(max(WIDTHS))[:, None] < np.array(WIDTHS), FILTERS, axis=1)[:, None, :]
        self.weights["filters"] *= self.seen

    def responses(self, texts: Features) -> tuple[np.ndarray, np.ndarray]:
        """The embedded words, and every filter's response at each of them."""
        w = self.weights
        embedded = w["words"][texts.rows[:, 0]]
        for k in range(1, texts.rows.shape[1]):
            embedded += w["words"][texts.rows[:, k]]
        found = embedded @ w["filters"][0]
        for k in range(1, max(WIDTHS)):
            first = FILTERS * sum(width <= k for width in WIDTHS)
            found[:-k, first:] += embedded[k:] @ w["filters"][k][:, first:]
        return embedded, found

    def logits(self, texts: Features) -> np.ndarray:
        strongest = np.maximum.reduceat(self.responses(texts)[1], texts.starts, axis=0)
        return np.maximum(strongest + self.weights["bias"], 0) @ self.weights["out"] + self.weights["base"][0]

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.weights.values()])

    def with_flat(self, row: np.ndarray) -> TextCnn:
        """Take the weights from such a row."""
        ends = np.cumsum([v.size for v in self.weights.values()])
        for (name, old), part in zip(self.weights.items(), np.split(row, ends[:-1])):
            self.weights[name] = part.reshape(old.shape).astype(np.float32)
        return self

    def fit(self, texts: Features, wanted: np.ndarray, batch: int = 32, seed: int = 0, passes: int | None = None) -> TextCnn:
        """Minimise the logistic loss, both labels weighing the same.

        Training goes on from the present weights.

        Words move by plain gradient steps, so that one seen once hardly moves
        while one that recurs does; for the same reason some words are blanked
        in each pass.  The few other weights take steps scaled to their past
        gradients.
        """
        rng = np.random.default_rng(seed)
        w = self.weights
        past = {name: np.full_like(v, 1e-4) for name, v in w.items() if name != "words"}
        weight = np.where(wanted > 0, 0.5 / max(wanted.mean(), 1e-9), 0.5 / max(1 - wanted.mean(), 1e-9))
        for _ in range(passes or min(max(PASSED_TEXTS // len(wanted), 5), 20)):
            order = rng.permutation(len(wanted))
            for first in range(0, len(order), batch):
                which = order[first: first + batch]
                part = texts.pick(which)
                part.rows[rng.random(len(part.rows)) < BLANKED] = BUCKETS
                embedded, found = self.responses(part)
                ends = np.append(part.starts[1:], len(found))
                at = np.stack([s + found[s:e].argmax(0) for s, e in zip(part.starts, ends)])
                strongest = np.take_along_axis(found, at, 0) + w["bias"]
                logit = np.maximum(strongest, 0) @ w["out"] + w["base"][0]
                off = (weight[which] * (1 / (1 + np.exp(-logit)) - wanted[which]) / len(which)).astype(np.float32)
                back = off[:, None] * w["out"] * (strongest > 0)
                step = {"out": off @ np.maximum(strongest, 0), "base": off.sum(keepdims=True), "bias": back.sum(0)}
                step["filters"] = np.zeros_like(w["filters"])
                rows, grads = [], []
                for k in range(max(WIDTHS)):
                    there = np.minimum(at + k, len(found) - 1)
                    step["filters"][k] = np.einsum("tfd,tf->df", embedded[there], back) * self.seen[k]
                    rows.append(part.rows[there].reshape(-1, part.rows.shape[1]))
                    grads.append((back[:, :, None] * w["filters"][k].T).reshape(-1, SIZE))
                np.subtract.at(w["words"], np.concatenate(rows), np.concatenate(grads)[:, None, :])
                w["words"][BUCKETS] = 0
                for name, grad in step.items():
                    past[name] += grad * grad
                    w[name] -= 0.05 * grad / np.sqrt(past[name])
        return self
