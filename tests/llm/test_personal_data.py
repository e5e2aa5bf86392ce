"""Strict matches equal the plain patterns; the trees recognise held-out examples and spare plain text.

All personal data here is made up for the tests.
"""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capgrid.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (2 * int(d)) // 10 + (2 * int(d)) % 10
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a@.-+% 012(4é", max_size=40))
def test_strict_matches(text):
    assert pd.base_spans(text) == plain_spans(text)


def test_known_cards():
    text = "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (942) 555-3818"
    assert pd.base_spans(text) == plain_spans(text) == [("card", 4, 23), ("phone", 48, 65)]


def test_zeros_before_an_address_do_not_count():
    assert pd.base_spans("0" * 5000 + "10.1.2.3") == [("ip", 0, 5008)]


@pytest.fixture(scope="module")
def forest(spark):
    return pd.train(spark)


def test_held_out_accuracy(forest):
    rows = pd.made_up_examples(2000, seed=99)
    proposed = np.array([f is not None for f, _ in rows])
    said = proposed.copy()
    said[proposed] = forest.margins(np.array([f for f, _ in rows if f])) >= forest.threshold
    true = np.array([y for _, y in rows]) > 0
    assert (said & true).sum() / said.sum() > 0.97 and (said & true).sum() / true.sum() > 0.8


def test_spans_and_redaction(spark, forest):
    secret = 'er token = "0641917ea4e9feb9cda83477b57ac2654884f485" die'
    texts = [
        None,
        "",
        "Ünï mail a.b@c-d.example.com, now",
        secret,
        "Licensed under the Apache License, Version 2.0.\nIn 1999-2004 we sold 12 500 items.",
        "x" * 200_000 + " 10.0.0.1",
        "call 555-123-4567 now, " * 30_000,
    ]
    rows = [(i, t, "keep") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, kind string")
    spans = {r.doc_id: [tuple(s) for s in r.s] for r in table.select("doc_id", pd.find("text", forest).alias("s")).collect()}
    assert spans[0] == spans[1] == spans[4] == []
    assert spans[2] == [("email", 9, 28, True)]
    assert ("secret", 12, 52, False) in spans[3]
    assert spans[5][0][0] == "ip"
    assert spans[6] == [("phone", 23 * i + 5, 23 * i + 17, False) for i in range(30_000)]
    clean = {r.doc_id: r.text for r in pd.redact(table, forest).collect()}
    assert clean[0] is None and clean[2] == "Ünï mail [EMAIL], now" and "0641" not in clean[3]
    assert clean[4] == texts[4] and pd.redact(table.limit(0), forest).count() == 0


def test_long_keys_are_redacted_whole(spark, forest):
    key = "".join(random.Random(5).choices(string.ascii_letters + string.digits, k=344))
    table = spark.createDataFrame([(f"token = {key} end",), (f'token="{key}" end',)], "text string")
    assert [r.text for r in pd.redact(table, forest).collect()] == ["token = [SECRET] end", 'token="[SECRET]" end']


@pytest.mark.parametrize(
    "text, span",
    [
        ("write to jane at example.com. Thanks", "jane at example.com"),
        ("mail jane @ example.com now", "jane @ example.com"),
        ("mail josé@example.com now", "josé@example.com"),
        ("mail jane at example (dot) com now", "jane at example (dot) com"),
        ('my password = "correcthorsebattery" now', "correcthorsebattery"),
        ("my password: hunterab now", "hunterab"),
    ],
)
def test_personal_data_without_digits(spark, forest, text, span):
    assert span in [text[a:b] for _, a, b in pd.proposals(text)]
    clean = pd.redact(spark.createDataFrame([(text,)], "text string"), forest).first().text
    assert clean in [text.replace(span, "[EMAIL]"), text.replace(span, "[SECRET]")]
