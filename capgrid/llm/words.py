"""Vectorised word and shingle hashing over Arrow string arrays.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Texts are read as one UTF-8
buffer, so the cost is a few numpy passes over the bytes and no Python work per word. Hashes are
64 bits wide: an accidental collision inside a corpus of 10^9 different words has odds of about 3%,
and comparisons inside one pair of documents are exact for practical purposes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\t\n\x0b\x0c\r "
_STEP = np.uint64(6364136223846793005)
_STEP_INVERSE = np.uint64(pow(6364136223846793005, -1, 2**64))
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _STEP), ("down", _STEP_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Words:
    """The words of consecutive texts, in order."""

    bytes: np.ndarray
    """UTF-8 bytes of all texts, one after the other."""
    bounds: np.ndarray
    """Where each text starts in ``bytes``, and the end of the last one."""
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    """64-bit hash of each word."""
    first: np.ndarray
    """Index of each text's first word, and the number of all words."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a batch into runs of texts of about ``max_bytes`` (one text at least), to bound memory."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
        yield texts.slice(at, stop - at)
        at = stop


def read_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of a slice of texts; ``fold_case`` makes the letters A to Z equal to a to z."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # a text's end also ends its last word, and the next text's first byte begins another
    touching = inside[bounds] & inside[bounds + 1]
    begins[bounds[touching]] = ends[bounds[touching]] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * up[:-1], out=sums[1:])
    key = mix((sums[end] - sums[start]) * down[start])
    return Words(data, bounds, start, end, key, np.searchsorted(start, bounds))


def window_keys(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words from each word on, and whether they lie in one text."""
    n = len(words.key)
    keys, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    if n >= width:
        total = np.zeros(n - width + 1, np.uint64)
        for i in range(width):
            total = total * _STEP + words.key[i : n - width + 1 + i]
        keys[: n - width + 1] = mix(total)
        text = words.text_of
        whole[: n - width + 1] = text[: n - width + 1] == text[width - 1 :]
    return keys, whole


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts, their distinct shingles: hashes sorted within each text, and bounds.

    Letters A to Z count as a to z. A text with fewer words than ``width`` has its whole word
    sequence as its only shingle; one without words has none.
    """
    for part in slices(texts):
        words = read_words(part, fold_case=True)
        keys, whole = window_keys(words, width)
        text = words.text_of
        short = np.flatnonzero((words.counts > 0) & (words.counts < width))
        extra = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            has = words.counts[short] > i
            extra[has] = extra[has] * _STEP + words.key[words.first[short[has]] + i]
        text = np.concatenate([text[whole], short])
        keys = np.concatenate([keys[whole], mix(extra)])
        order = np.lexsort((keys, text))
        text, keys = text[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        yield keys[new], np.searchsorted(text[new], np.arange(len(part) + 1))
