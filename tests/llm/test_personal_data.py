"""Personal data: strict spans against a plain reading, loose ones on made-up addresses and numbers."""

import random
import re

import pytest

from orrery.llm.personal_data import KINDS, find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
LONG = ["7" * 200_000, "a" * 200_000 + "@", "+1" + "(" * 200_000]  # a plain reading would take minutes
SCHEMA = "doc_id long, text string, kind string, match string, score double"


def holds(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(PLAIN[kind], text or "")
            if holds(kind, m.group())]


@pytest.fixture(scope="module")
def found(spark):
    random.seed(3)
    pieces = ["1", "23", "255", "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.1", "300.1.1.1", "+1 (555) 010-9999",
              "a@b.cd", "x_y@mail-1.example.org", ".", "-", " ", "@", "+", "(", ")", "_", "é", "𝒳", "\n", "q", "007"]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "no data", "1.2.3.4 " * 3_000, *LONG]
    rows = [(i, t, "x", "y", 1.0) for i, t in enumerate(texts)] + [(None, "mail a@b.cd", "x", "y", 1.0)] * 2
    judged = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == len(texts) + 1  # the repeated row counts once
    return texts, {r["doc_id"]: r["spans"] for r in judged}


def test_strict_spans_match_a_plain_reading(found):
    texts, spans = found
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in spans[i] if s["strict"]] == (
            [] if text in LONG else plain_spans(text)), text[:200]
    assert [(s["kind"], s["start"], s["end"]) for s in spans[None]] == [("email", 5, 11)]


def test_loose_spans_overlap_nothing(found):
    for spans in found[1].values():
        for loose in (s for s in spans if not s["strict"]):
            assert all(s is loose or s["end"] <= loose["start"] or s["start"] >= loose["end"] for s in spans[:50])


def test_trees_tell_loose_notation_from_other_numbers(spark):
    # Made up for the test; none is a real address or number.
    personal = {"please phone (628) 555-3692 after noon": ("phone", "(628) 555-3692"),
                "write to anna (at) mail7.example.com today": ("email", "anna (at) mail7.example.com"),
                "the host 10[.]20[.]30[.]40 is down": ("ip", "10[.]20[.]30[.]40"),
                "my visa 4111.1111.1111.1111 was charged": ("card", "4111.1111.1111.1111")}
    other = ["it happened on 2024-05-17 - 2024-05-19 in town", "order 4111111111111112 is late", "isbn 978-3-16-148410-0",
             "sold 3 @ 4.50 each", "pages 120 - 130 / 140 of 200", "only 30 people came", "she looked at him dot"]
    rows = [(i, t) for i, t in enumerate([*personal, *other])]
    plain = [(i, f"{random.choice(['some', 'more', 'other'])} words of text number {'x' * i}") for i in range(20, 220)]
    spans = {r["doc_id"]: r["spans"] for r in find_personal_data(
        spark.createDataFrame(rows + plain, "doc_id long, text string")).collect()}
    for i, (text, expected) in enumerate(personal.items()):
        assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans[i]] == [expected]
    assert not any(spans[i] for i in range(len(personal), len(rows))), spans


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
