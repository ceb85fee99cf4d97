import re

from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import personal_data as P

from .texts import ODD, documents

#: Made-up addresses and numbers, whole and in parts.
PARTS = ["a", "@", ".", "1", "55", "+", " ", "-", "(", ")", "%", "b.c", "é", "1.2.3.4", "4111111111111111", "x@y.z", "+1 (555) 555-0100"]


def plainly(text):
    """The base patterns as they are defined."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and P.luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_spans(text):
    assert [tuple(s[:3]) for s in P.base_spans(text)] == plainly(text)


def test_check_digit():
    assert P.luhn("4111111111111111") and not P.luhn("4111111111111112")


def test_written_out_addresses_are_candidates_in_any_case():
    """Made-up addresses."""
    for address in ("anna (at) example (dot) com", "anna (AT) example (DOT) com", "ANNA[At]EXAMPLE.COM"):
        assert [tuple(s) for s in P.candidates(f"write to {address}", [])] == [("email", 9, 9 + len(address), False)]


def test_the_model_adds_what_the_patterns_run_together(spark):
    """Made-up numbers side by side, which the base patterns take for one and drop."""
    text = "ring +1 (555) 555-0100 4111111111111111 or write to jo@mail.example.com, 1999-2001, version 10 20 30"
    docs = documents(spark, [*ODD, *["call +1 (555) 555-0111 now"] * 5, *["card 4111111111111111"] * 5, "from 10.0.0.1", text])
    model = P.train(docs)
    rows = {r["doc_id"]: r["spans"] for r in P.personal_data(docs, model).collect()}
    assert [(s["kind"], text[s["start"]: s["end"]], s["base"]) for s in rows[len(rows) - 1]] == [
        ("email", "jo@mail.example.com", True), ("card", "4111111111111111", False), ("phone", "+1 (555) 555-0100", False)]
    hidden = {r["doc_id"]: r["text"] for r in P.masked(docs, model).collect()}
    assert hidden[len(rows) - 1] == "ring [PHONE] [CARD] or write to [EMAIL], 1999-2001, version 10 20 30"
    assert [hidden[k] for k in range(len(ODD))] == ODD


def test_empty_table(spark):
    none = documents(spark, ODD).limit(0)
    assert P.personal_data(none, P.train(none)).collect() == P.masked(none, P.train(none)).collect() == []
