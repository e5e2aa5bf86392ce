"""Repeated passages are removed exactly as by comparing every window with every other."""

import numpy as np

from capgrid.llm.long_repeats import remove_repeats

SCHEMA = "doc_id bigint, text string, version string, spans int"


def _expected(rows, width):
    words = [(text or "").encode().split() for _, text in rows]
    seen = {}
    for i, text in enumerate(words):
        for at in range(len(text) - width + 1):
            seen.setdefault(tuple(text[at : at + width]), []).append((i, at))
    gone = [set() for _ in rows]
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            gone[i].update(range(at, at + width))
    kept = [b" ".join(w for at, w in enumerate(text) if at not in gone[i]).decode() for i, text in enumerate(words)]
    return sorted(((rows[i][0], len(w), len(gone[i]), kept[i]) for i, w in enumerate(words)), key=str)


def _found(spark, rows, width):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted((tuple(r) for r in remove_repeats(table, width).collect()), key=str)


def test_same_as_comparing_all_windows(spark):
    rng = np.random.default_rng(5)
    text = lambda kinds, n: " ".join(f"w{x}" for x in rng.integers(0, kinds, n))
    passages = [text(1000, n) for n in (20, 35, 36, 60, 200)]
    rows = [(i, text(1000, 50) + " " + " ".join(rng.permutation(passages)[: i % 4]) + "\n" + text(1000, 30)) for i in range(40)]
    rows += [(100 + i, text(3, 120)) for i in range(10)]  # few different words
    rows += [(200, "a " * 34), (201, "b " * 35), (202, "c " * 36), (203, "x " + "b " * 40 + "y"), (204, "a b " * 60)]
    rows += [(300, passages[3]), (300, passages[3]), (301, passages[2] + " "), (302, passages[2].upper())]
    for width in (35, 12):
        assert _found(spark, rows, width) == _expected(rows, width)


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(60_000))
    rows = [(None, None), (None, ""), (1, " \t\n"), (2, "one"), (None, long), (None, long), (3, "é　ü " + long)]
    assert _found(spark, rows, 35) == _expected(rows, 35)
    assert _found(spark, [], 35) == []
