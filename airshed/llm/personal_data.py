"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts, and mask them.

Base patterns find what is written plainly.  Each takes the longest stretch
that fits and drops it whole if its digits don't check out, so they miss what
stands side by side or is written loosely.  For those cases, narrower
candidates are judged.  Three labelers vote on each candidate or abstain: its
form, a gazetteer, and the words before it.  Expectation-maximisation over the
votes of all texts estimates how far each labeler can be trusted, and its
verdicts train a classifier on the candidate's traits, which decides.

Nulls and odd rows: a null or empty text has no spans; a null id passes
through; repeated rows are searched row by row; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import fit_votes
from .worker_memory import giving_back

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look behind keep the search linear on long runs; neither changes what is found.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL_HERE = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(rf"(?<!{_LOCAL}){_EMAIL_HERE.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_AT = re.compile(r"[(\[]at[)\]]", re.I)

#: Narrower or looser forms than the base patterns.
CANDIDATES = {
    "email": re.compile(
        r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{2,63}){1,4}", re.I),
    "ip": re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])", re.I),
    "card": re.compile(r"(?<!\w)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?!\w)"),
    "phone": re.compile(r"(?<![\w+.,-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\) ?)?[0-9]{1,4}([ .-])[0-9]{2,4}(?:\1[0-9]{2,4}){0,3}(?![\w-])"),
}
#: Words before a candidate that speak for personal data of its kind, and against any.
CUES = {
    "email": "mail email e-mail contact write courriel correo kontakt",
    "ip": "ip address host client login adresse",
    "card": "card visa mastercard amex credit debit payment carte karte kreditkarte tarjeta",
    "phone": "phone tel telephone call mobile cell fax whatsapp téléphone telefon handy teléfono móvil llamar appeler",
}
COUNTER_CUES = frozenset("isbn issn version order invoice page pages section chapter lines figure $ € £ = no nr id sku part build between from".split())
TOP_DOMAINS = frozenset("com org net edu gov info biz io eu de fr es uk us ca ch at it nl be pt mx ar".split())
#: First digits of the cards that large issuers hand out.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CALLING_CODES = ("+1", "+33", "+34", "+41", "+43", "+44", "+49", "+52", "+54")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


def digits_of(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := (at and _EMAIL_HERE.match(text, at)) or _EMAIL.search(text, at):
        at = found.end()
        yield found.span()


def base_spans(text: str) -> list[Span]:
    """What the base patterns find, by kind and start."""
    found = [Span("email", *s, True) for s in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
                found.append(Span("ip", *m.span(), True))
        for m in _CARD.finditer(text):
            if len(m[0]) >= 13 and 13 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                found.append(Span("card", *m.span(), True))
        if "+" in text:
            found.extend(Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15)
    return found


def candidates(text: str, taken: list[Span]) -> Iterator[Span]:
    """Candidates of every kind that overlap neither a taken span nor each other."""
    loose = _AT.search(text)
    if not loose and not _DIGIT.search(text):
        return
    taken = sorted((s.start, s.end) for s in taken)
    starts, ends = [s for s, _ in taken], [e for _, e in taken]
    for kind, pattern in CANDIDATES.items():
        if kind == "email" and not loose:
            continue
        new = []
        for m in pattern.finditer(text):
            k = int(np.searchsorted(starts, m.end()))
            if not k or max(ends[:k][-len(KINDS):]) <= m.start():
                new.append(m.span())
                yield Span(kind, *m.span(), False)
        if new:
            taken = sorted([*zip(starts, ends), *new])
            starts, ends = [s for s, _ in taken], [e for _, e in taken]


class Judged(NamedTuple):
    """The labelers' votes on a span (1, 0 or -1) and its traits."""

    form: int
    gazetteer: int
    context: int
    kind: str
    size: int
    spaced: bool
    whole: bool


def judged(text: str, span: Span) -> Judged:
    found, before = text[span.start: span.end], text[max(0, span.start - 40): span.start].lower()
    digits = digits_of(found)
    form, known = 0, False
    if span.kind == "email":
        form, known = int(span.base), re.split(r"[^a-z]+", found.lower())[-1] in TOP_DOMAINS
    elif span.kind == "ip":
        form, known = 1, not found.startswith(("10.", "127.", "192.168.", "0."))
    elif span.kind == "card":
        form, known = (1 if luhn(digits) else -1), found.startswith(ISSUERS)
    else:
        fits = 9 <= len(digits) <= 15
        form, known = (1 if found[0] == "+" and fits else 0 if fits else -1), found.startswith(CALLING_CODES)
    words = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*|[$€£=]", before)[-4:]
    context = 1 if any(w in CUES[span.kind].split() for w in words) else -1 if COUNTER_CUES & set(words) else 0
    around = text[max(0, span.start - 1): span.start] + text[span.end: span.end + 1]
    return Judged(form, int(known), context, span.kind, min(len(digits), 20) // 3, " " in found, not around.strip(" .,;:()\n"))


#: Taught besides what the texts hold, which may have no case of this: a form that is wrong, with nothing in its favour.
WRONG = [(Judged(-1, 0, context, kind, size, spaced, True), 1) for kind in KINDS for context in (-1, 0) for size in (2, 5) for spaced in (True, False)]


class SpanModel:
    """A logistic regression on the traits of a span, taught by the labelers' joint verdict."""

    def __init__(self, seen: list[tuple[Judged, int]]):
        self.weights: dict[str, float] = {}
        seen = [*seen, *WRONG]
        votes, counts = np.array([j[:3] for j, _ in seen]), np.array([n for _, n in seen], float)
        prior, weights = fit_votes(votes, counts, start=1 / (1 + np.exp(-2.0 * votes.sum(1) + 1)))
        truth = 1 / (1 + np.exp(-(prior + (votes < 0) @ weights[:, 0] + (votes > 0) @ weights[:, 1])))
        names = sorted({t for j, _ in seen for t in self.traits(j)})
        rows = np.array([[t in self.traits(j) for t in names] for j, _ in seen], float)
        fitted = np.zeros(len(names))
        # Rare patterns count more than their share, or the plain cases would teach all there is.
        share = np.sqrt(counts) / np.sqrt(counts).sum()
        for _ in range(2000):
            off = share * (1 / (1 + np.exp(-(rows @ fitted))) - truth)
            fitted -= 2 * (off @ rows + 1e-4 * fitted)
        self.weights = dict(zip(names, fitted))

    @staticmethod
    def traits(j: Judged) -> set[str]:
        return {"any", f"form {j.form}", f"gazetteer {j.gazetteer}", f"context {j.context}", f"{j.kind} {j.form}",
                f"{j.kind} size {j.size}", f"{j.kind} spaced {j.spaced}", f"whole {j.whole}"}

    def accepts(self, found: Judged) -> bool:
        return sum(self.weights.get(t, 0.0) for t in self.traits(found)) > 0

    def spans(self, text: str) -> list[Span]:
        """All spans of a text, by kind and start."""
        base = base_spans(text)
        more = [s for s in candidates(text, base) if self.accepts(judged(text, s))]
        return sorted(base + more, key=lambda s: (KINDS.index(s.kind), s.start)) if more else base


def train(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit on the votes and traits of every span of every text.

    Spans with equal votes and traits are counted together, so the driver gets
    one row per pattern, of which there are a few hundred at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py() or ""
                base = base_spans(text)
                rows.extend(judged(text, s) for s in [*base, *candidates(text, base)])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], Judged._fields)

    schema = "form long, gazetteer long, context long, kind string, size long, spaced boolean, whole boolean"
    seen = docs.select(F.col(text_col).alias("text")).mapInArrow(giving_back(run), schema).groupBy(*Judged._fields).count().collect()
    return SpanModel(sorted((Judged(*row[:-1]), row[-1]) for row in seen))


def personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` per text: kind, ``start`` and ``end`` in characters, and whether a base pattern found it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in shared.value.spans(value.as_py() or "")] for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [id_col, "spans"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(
        run, f"{id_col} long, spans array<struct<kind: string, start: long, end: long, base: boolean>>")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; where spans overlap, the first one's kind stands for all."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at: span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def masked(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with all their columns, and the personal data in their texts masked."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(place):
                text = value.as_py()
                spans = shared.value.spans(text) if text else []
                texts.append(mask(text, spans) if spans else text)
            yield batch.set_column(place, batch.schema.names[place], pa.array(texts, pa.string()))

    return docs.mapInArrow(giving_back(run), docs.schema)
