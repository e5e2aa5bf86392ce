"""Weights, scores and ranks equal a plain computation text by text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from capgrid.llm.importance import resample


def _features(text, longest):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(documents, target, longest):
    ours, theirs = Counter(), Counter()
    for _, text in documents:
        ours.update(_features(text, longest)[1])
    for _, text in target:
        theirs.update(_features(text, longest)[1])
    n, m = sum(ours.values()) + 10_000, sum(theirs.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * n / ((ours[b] + 1) * m)))
    rows = []
    for doc_id, text in documents:
        words, features = _features(text, longest)
        h = int(hashlib.sha256(f"2024:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        rows.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(able[: len(able) // 10], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_same_as_text_by_text(spark, longest):
    random = np.random.default_rng(8)
    text = lambda low, n: " ".join(f"Wörd{x}" if x % 3 else f"{x}-x\0y" for x in random.integers(low, low + 300, n))
    documents = [(i, text(100 * (i % 7), int(random.integers(0, 80)))) for i in range(400)]
    documents += [(500, None), (501, ""), (502, "... !"), (503, "a b " * 30_000), (7, documents[7][1]), (None, "one two " * 12)]
    target = [(i, text(0, 60)) for i in range(30)] + [(99, None)]
    tables = [spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, score int") for rows in (documents, target)]
    found = resample(*tables, longest=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(documents, target, longest)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "word " * 25)], "doc_id bigint, text string")
    assert resample(empty, one).collect() == []
    assert [r.rank for r in resample(one, empty, percent=100).collect()] == [1]
