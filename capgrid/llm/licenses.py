"""Licence notices and full licence texts in texts, also reworded or embedded in longer lines.

A notice of n five-word shingles is looked for in all windows of n shingles of a text. MinHash bands retrieve the
notices: one band, a single hash function, finds a notice if its lowest shingle is also the lowest of some window.
A window that holds 75% of a notice has a Jaccard similarity of 0.6 to it, so all ``BANDS`` miss it with odds
of 0.4 ** 13, under 1 in 100,000. Each window's share of a retrieved notice's shingles is then counted exactly.
Punctuation does not count, so comment signs and full stops make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capgrid.llm.words import mix, read_words, shingle_sets, slices, window_keys

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS = 13
_FACTORS = np.random.default_rng(19).integers(0, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_PUNCTUATION = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def _full(name: str) -> str:
    return (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")


def _gnu_header(name: str, version: str) -> str:
    return (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software"
        f" Foundation, either version {version} of the License, or (at your option) any later version."
    )


_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

NOTICES = [
    ("Apache-2.0", _full("Apache-2.0")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _full("BSD")),
    ("CC0-1.0", _full("CC0-1.0")),
    *((f"CC-{x}-4.0", f"Licensed under CC {x} 4.0.") for x in _CREATIVE_COMMONS),
    *((f"CC-{x}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for x, name in _CREATIVE_COMMONS.items()),
    ("GPL-2.0", _full("GPL-2")),
    ("GPL-2.0", _gnu_header("General Public License", "2")),
    ("GPL-3.0", _full("GPL-3")),
    ("GPL-3.0", _gnu_header("General Public License", "3")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    # the terms of both are the same but for the name and one section
    ("AGPL-3.0", _full("GPL-3").replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")),
    ("AGPL-3.0", _gnu_header("Affero General Public License", "3")),
    ("LGPL-2.1", _full("LGPL-2.1")),
    ("LGPL-2.1", _gnu_header("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _full("LGPL-3")),
    ("LGPL-3.0", _gnu_header("Lesser General Public License", "3")),
    ("ISC", _ISC),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", _full("MPL-2.0")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
"""Licence names with their full texts, standard headers and the sentences that announce them."""


def _without_punctuation(texts: pa.Array) -> pa.Array:
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    kept = ~_IS_PUNCTUATION[data]
    places = np.concatenate([[0], np.cumsum(kept)])[bounds - bounds[0]]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), pa.py_buffer(data[kept])])


def _is_lowest(keys: np.ndarray, at: int, size: int, factor: np.uint64) -> bool:
    """Whether some window of ``size`` of the ``keys``, or all of them if they are fewer, has its lowest hash at ``at``."""
    begin = max(at - size + 1, 0)
    lower = np.flatnonzero(mix(keys[begin : at + size] * factor) < mix(keys[at : at + 1] * factor)) + begin
    place = int(np.searchsorted(lower, at))
    before = lower[place - 1] if place else begin - 1
    after = lower[place] if place < len(lower) else min(at + size, len(keys))
    return after - before - 1 >= min(size, len(keys))


def _best_windows(at: np.ndarray, keys: np.ndarray, begin: np.ndarray, size: int, least: float) -> Iterator[tuple[int, int]]:
    """Where the number of different ``keys`` in a window of ``size`` places peaks at ``least`` or more, and that number.

    Keys stand at the ascending places ``at``, in texts that begin at ``begin``; no window crosses into another text.
    """
    order = np.lexsort((at, keys))
    last = np.full(len(at), -1)
    same = keys[order[1:]] == keys[order[:-1]]
    last[order[1:][same]] = at[order[:-1][same]]
    # each key counts for the windows that start after its last occurrence and reach it
    starts = np.maximum(np.maximum(last + 1, at - size + 1), begin)
    places, index = np.unique(np.concatenate([starts, at + 1]), return_inverse=True)
    change = np.bincount(index, np.repeat([1, -1], len(at)), len(places))
    count = np.cumsum(change).round().astype(int)
    peak = (count >= least) & (change > 0) & (np.append(count[1:], 0) <= count)
    return zip(places[peak].tolist(), count[peak].tolist(), strict=True)


def scan(documents: DataFrame, notices: list[tuple[str, str]], similarity: float = SIMILARITY) -> DataFrame:
    """A row for each notice found: ``doc_id``, ``license``, ``first_word`` (its place in the text, from 0, among
    the words that are not only punctuation) and ``containment``, the share of the notice's shingles that the window holds.

    Where notices overlap, the one with the most shingles in the text counts, then the best and the first. Letters A to Z
    count as a to z. Notices have five words at least. Null and empty texts have no rows; repeated documents have theirs each.
    """
    texts = pa.concat_arrays([_without_punctuation(x) for x in slices(pa.array([text for _, text in notices]))])
    sets = [keys[a:b] for keys, bounds in shingle_sets(texts, SHINGLE_WORDS) for a, b in zip(bounds, bounds[1:])]
    names = [name for name, _ in notices]
    every = np.unique(np.concatenate(sets))
    holds = np.stack([np.isin(every, s) for s in sets])
    # of each notice, the lowest shingle by every band, as places in ``every``
    lowest = [np.searchsorted(every, [keys[mix(keys * factor).argmin()] for factor in _FACTORS]) for keys in sets]
    wanted = np.zeros(1 << 20, bool)
    wanted[every >> np.uint64(44)] = True

    def find(part: pa.Array) -> Iterator[tuple[int, str, int, float]]:
        words = read_words(_without_punctuation(part), fold_case=True)
        keys, whole = window_keys(words, SHINGLE_WORDS)
        at = np.flatnonzero(wanted[keys >> np.uint64(44)] & whole)
        place = np.minimum(np.searchsorted(every, keys[at]), len(every) - 1)
        at, place = at[every[place] == keys[at]], place[every[place] == keys[at]]
        text = np.searchsorted(words.first, at, "right") - 1
        found = []
        for i, shingles in enumerate(sets):
            size, retrieved = len(shingles), set()
            for factor, low in zip(_FACTORS, lowest[i], strict=True):
                for hit in np.flatnonzero(place == low).tolist():
                    begin, end = words.first[text[hit]], words.first[text[hit] + 1] - SHINGLE_WORDS + 1
                    if text[hit] not in retrieved and _is_lowest(keys[begin:end], int(at[hit] - begin), size, factor):
                        retrieved.add(int(text[hit]))
            mine = holds[i][place] & np.isin(text, list(retrieved))
            hits = at[mine]
            if not len(hits):
                continue
            for start, count in _best_windows(hits, place[mine], words.first[text[mine]], size, similarity * size):
                end = min(start + size, int(words.first[np.searchsorted(words.first, start, "right")]))
                a, b = np.searchsorted(hits, [start, end])
                found.append((-count, -count / size, start, i, int(hits[a]), int(hits[b - 1]) + SHINGLE_WORDS))
        taken = np.zeros(len(keys) + 1, bool)
        for _, share, start, i, first, end in sorted(found):
            if not taken[first:end].any():
                taken[first:end] = True
                of = int(np.searchsorted(words.first, start, "right")) - 1
                yield of, names[i], start - int(words.first[of]), -share

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                rows = list(find(part))
                text, name, at, share = zip(*rows, strict=True) if rows else ((),) * 4
                ids = batch["doc_id"].take(pa.array([done + i for i in text], pa.int64()))
                columns = [ids, pa.array(name, pa.string()), pa.array(at, pa.int64()), pa.array(share, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "first_word", "containment"])
                done += len(part)

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return rows.mapInArrow(matches, "doc_id bigint, license string, first_word bigint, containment double")
