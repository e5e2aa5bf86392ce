"""Locally consistent symbols for word sequences, by recompression.

A text's words are its first symbols. Each round names every run of equal symbols and then every pair
whose first symbol falls on the left and second on the right side of a coin thrown for their names.
A name is a hash of what it stands for, so equal runs and pairs have one name in all texts and tasks.

How a place is compressed depends on the words around it. Every symbol carries the stretch of words
that decides it: wherever these words stand, they hold that symbol at that place. So two equal windows
hold the same symbols among those decided inside the window, whatever surrounds them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from capgrid.llm.words import Words, mix, powers

ANCHOR_ROUNDS = (4, 3)
ANCHOR_WORDS = 4
"""Anchors are symbols of these rounds, the first ones first, that stand for so many words at least."""
_RUN, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Symbols:
    """Symbols in text order: names, the words they stand for, and the words that decide them (ends exclusive)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def joined(self, first: np.ndarray, last: np.ndarray, name: np.ndarray) -> Symbols:
        return Symbols(name, self.start[first], self.end[last], self.low[first], self.high[last])


def _name_runs(x: Symbols, text: np.ndarray, words: np.ndarray) -> Symbols:
    """A symbol for every longest run of equal symbols in one text."""
    n = len(x.name)
    home = text[x.start]
    apart = home[1:] != home[:-1]
    new = np.concatenate([[True], apart | (x.name[1:] != x.name[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    length = (last - first + 1).astype(np.uint64)
    runs = x.joined(first, last, np.where(length > 1, mix(x.name[first] * _RUN + length), x.name[first]))
    # Where a run ends is decided by the word beyond it, if that differs from the same word of the run;
    # else by the whole next symbol. The end of a text decides nothing: it counts as a word outside.
    low, high = np.minimum(runs.low, runs.start - 1), np.maximum(runs.high, runs.end + 1)
    inner = np.flatnonzero(~(apart[first[1:] - 1]))
    left = inner[words[runs.end[inner] - 1] == words[runs.end[inner + 1] - 1]] + 1
    right = inner[words[runs.start[inner + 1]] == words[runs.start[inner]]]
    low[left] = np.minimum(low[left], runs.low[left - 1])
    high[right] = np.maximum(high[right], runs.high[right + 1])
    return Symbols(runs.name, runs.start, runs.end, low, high)


def _name_pairs(x: Symbols, text: np.ndarray, turn: int) -> Symbols:
    """A symbol for every pair of a left and a right one in one text."""
    n = len(x.name)
    goes_right = (mix(x.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    home = text[x.start]
    together = home[1:] == home[:-1]
    merged = np.append(~goes_right[:-1] & goes_right[1:] & together, False)
    # a symbol stays alone because of its neighbour on the side where it could have merged
    low, high = x.low.copy(), x.high.copy()
    right = np.flatnonzero(goes_right[1:] & goes_right[:-1] & together) + 1
    left = np.flatnonzero(~goes_right[1:] & ~goes_right[:-1] & together)
    low[right], high[left] = x.low[right - 1], x.high[left + 1]
    begins, ends = np.append(True, ~together), np.append(~together, True)
    low[begins & goes_right] = np.minimum(low, x.start - 1)[begins & goes_right]
    high[ends & ~goes_right] = np.maximum(high, x.end + 1)[ends & ~goes_right]
    alone = Symbols(x.name, x.start, x.end, low, high)
    first = np.flatnonzero(~np.concatenate([[False], merged[:-1]]))
    second = first + merged[first]
    pair = merged[first]
    names = np.where(pair, mix(x.name[first] * _PAIR + x.name[second]), x.name[first])
    out = alone.joined(first, second, names)
    out.low[pair], out.high[pair] = x.low[first[pair]], x.high[second[pair]]
    return out


def levels(words: Words, rounds: int) -> list[Symbols]:
    """The symbols after every round, the words themselves first."""
    at = np.arange(len(words.key))
    found = [Symbols(words.key, at, at + 1, at, at + 1)]
    text = words.text_of
    for turn in range(rounds if len(at) else 0):
        found.append(_name_pairs(_name_runs(found[-1], text, words.key), text, turn))
    return found


def sequence_keys(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from ``start`` up to ``end``, the same wherever they stand."""
    up, down = powers(len(words.key) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.key * up[:-1], dtype=np.uint64)])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def anchored_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``width`` words in stretches that share an anchor: first window, number of windows, anchor.

    A window's anchor is the symbol whose name has the lowest hash among those decided inside the window. Equal
    windows so have equal anchors, and most neighbours share theirs. A window without such a symbol, as in long
    repetitions of a few words, is its own anchor.
    """
    counts = np.maximum(words.counts - width + 1, 0)
    shift = np.cumsum(counts) - counts
    window = np.arange(counts.sum()) + np.repeat(words.first[:-1] - shift, counts)
    anchor, place = np.zeros(len(window), np.uint64), np.full(len(window), -1)
    left, after = np.arange(len(window)), levels(words, max(ANCHOR_ROUNDS))
    for x in (after[turn] for turn in ANCHOR_ROUNDS if len(words.key)):
        useful = np.flatnonzero(x.end - x.start >= ANCHOR_WORDS)
        first = np.searchsorted(x.low[useful], window[left])
        last = np.searchsorted(x.high[useful], window[left] + width, "right") - 1
        some = first <= last
        found, left, best, last = left[some], left[~some], first[some], last[some]
        order = mix(x.name[useful])
        for step in range(1, width):
            other = np.minimum(first[some] + step, last)
            if (first[some] + step > last).all():
                break
            best = np.where(order[other] < order[best], other, best)
        anchor[found], place[found] = x.name[useful[best]], x.start[useful[best]]
    anchor[left] = sequence_keys(words, window[left], window[left] + width)
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1)
    new[left] = True
    first = np.flatnonzero(new)
    return window[first], np.diff(np.append(first, len(window))), anchor[first]
