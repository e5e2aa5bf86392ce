"""Notices are found wherever they stand, also changed a little; other texts have none."""

import random

import numpy as np

from capgrid.llm import licenses

GPL = "This work is licensed under the GNU General Public License, version 3."


def test_scan(spark):
    texts = [
        None,
        "",
        "a b c\nReleased under the MIT License.\nmore words here and there",
        f"{GPL} x y z {GPL}",
        "So THIS WORK is licensed under the GNU General Public License, version three.",
        "This work is not under the usual General Public rules, version 3.",
        "word " * 50_000 + "Licensed under CC BY-NC 4.0.",
        "Licensed under the Apache",
        "License, Version 2.0.",
        f"{GPL} x y z " * 2_000,
    ]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    found = sorted(map(tuple, licenses.scan(table, licenses.NOTICES).collect()))
    found, repeated = [r for r in found if r[0] != 9], [r for r in found if r[0] == 9]
    assert [(r[2], r[3]) for r in repeated] == [(15 * i, 1.0) for i in range(2_000)]
    assert [(r[0], r[1], r[2]) for r in found] == [
        (2, "MIT", 3),
        (3, "GPL-3.0", 0),
        (3, "GPL-3.0", 15),
        (4, "GPL-3.0", 0),  # as much of it as the window from word 1
        (6, "CC-BY-NC-4.0", 50_000),
    ]
    assert found[3][3] == 7 / 8 and found[0][3] == 1
    assert licenses.scan(table.limit(0), licenses.NOTICES).count() == 0


def test_common_licences(spark):
    gnu = "you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version {} of the License"
    wanted = {
        "MIT": "This is released under the MIT License, as before",
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"),
        "GPL-2.0": gnu.format("General Public License", "2"),
        "GPL-3.0": next(text for name, text in licenses.NOTICES if name == "GPL-3.0"),
        "Apache-2.0": next(text for name, text in licenses.NOTICES if name == "Apache-2.0"),
    }
    table = spark.createDataFrame(list(enumerate(wanted.values())), "doc_id bigint, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.scan(table, licenses.NOTICES).collect())
    assert found == list(enumerate(wanted))


def test_no_wording_at_the_limit_is_missed(spark):
    """Texts hold 15 of a notice's 20 shingles, each followed by other words."""
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    notices = [words(24) for _ in range(20)]
    texts = [" ".join([*notice[:19], *words(5)]) for notice in notices for _ in range(500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = licenses.scan(table, [(str(i), " ".join(notice)) for i, notice in enumerate(notices)]).collect()
    assert sorted((r.doc_id, r.license, r.containment) for r in found) == [(i, str(i // 500), 0.75) for i in range(len(texts))]


def test_bands_retrieve_windows_by_their_lowest_shingle():
    random = np.random.default_rng(2)
    keys, factor = random.integers(0, 2**63, 60, dtype=np.uint64), licenses._FACTORS[0]
    hashes = licenses.mix(keys * factor)
    for size in (1, 7, 60, 90):
        windows = [range(i, min(i + size, 60)) for i in range(max(60 - size, 0) + 1)]
        lowest = {min(window, key=lambda i: hashes[i]) for window in windows}
        assert lowest == {i for i in range(60) if licenses._is_lowest(keys, i, size, factor)}
