"""Groups of near copies equal those of a comparison of all pairs of shingle sets."""

import random
import re

from capgrid.llm.components import components
from capgrid.llm.near_duplicates import near_duplicates


def shingle_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def made_up_texts():
    """Copies with few to many changed words, chains of small changes, shared passages, odd texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    texts = ["", None, " \n", "one two", "One TWO", "one two three four five", "É x", "é x", "z" * 50_000]
    for changes in [0, 0, 1, 2, 3, 4, 5, 6, 7, 8] * 8:
        copy = list(base)
        for _ in range(changes):
            copy[draw.randrange(150)] = word()
        texts.append(" ".join(copy))
    chain = [word() for _ in range(150)]
    for _ in range(12):
        chain = chain[6:] + [word() for _ in range(6)]
        texts.append(" ".join(chain))
    texts += [" ".join(passage + [word() for _ in range(60)]) for _ in range(40)]
    draw.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in texts.items()]
    table = spark.createDataFrame(rows + rows[:9], "doc_id bigint, text string, component_id string")
    found = near_duplicates(table).collect()
    assert len(found) == len(rows) + 9
    want = brute(texts)
    wrong = {r.doc_id: (tuple(r)[1:], want[r.doc_id]) for r in found if tuple(r)[1:] != want[r.doc_id]}
    assert not wrong


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(3, 3), (5, 4)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 400)]} | {4: 4, 5: 4}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
