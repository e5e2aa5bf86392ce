"""Quality counts equal a plain loop over words; verdicts follow the hosts."""

import re
from collections import Counter

from capgrid.llm import quality

GOOD = " ".join(f"word{i}" for i in range(80))
STARRED = GOOD + " ***" * 4  # fails the symbol rule alone
TEXTS = [
    "",
    None,
    " \n\t ",
    "a b c a b c\n\na b c\na b c\r\nx",
    "é é é é\x0bö #*$%&|<>",
    GOOD,
    STARRED,
    GOOD + "\n" + GOOD,
    "same line here\n" * 40,
    "x" * 100_000,
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeat = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    symbols = sum(text.count(x) for x in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(repeat) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeat), failed


def test_counts_and_verdicts(spark):
    rows = [(i, t, None if i % 2 else "host", "old") for i, t in enumerate(TEXTS)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id int, text string, source string, quality string"))
    assert judged.columns == ["doc_id", "text", "source", "quality"]
    for row in judged.collect():
        assert tuple(row.quality)[:-1] == brute(TEXTS[row.doc_id]), row.doc_id
        assert row.quality.kept == (row.doc_id == 5), row.doc_id  # both hosts are distrusted


def test_a_bad_host_makes_one_failure_count(spark):
    rows = [(STARRED, "bad")] * 30 + [(GOOD, "bad")] * 5 + [(GOOD, "fine")] * 60 + [(STARRED, "fine")]
    rows += [(GOOD, f"other{i}") for i in range(20)]
    judged = quality.judge(spark.createDataFrame(rows, "text string, source string"))
    kept = Counter((r.source[:4], r.text == GOOD) for r in judged.filter("quality.kept").collect())
    assert kept == {("bad", True): 5, ("fine", True): 60, ("fine", False): 1, ("othe", True): 20}
    assert quality.judge(judged.limit(0)).count() == 0


def test_hosts_are_judged_by_their_own_record_once_they_have_one(spark):
    word = lambda i, j: f"word{i}x{j}"
    text = lambda i, symbols: " ".join([word(i, j) for j in range(60)] + ["#"] * symbols)
    # one minor failure, too many symbols, on some of many hosts with one document, and on half of a large host
    rows = [(i, text(i, 8 if i % 20 == 0 else 0), f"host{i}") for i in range(400)]
    rows += [(1000 + i, text(i + 1000, 8 if i % 2 else 0), "large") for i in range(300)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    dropped = {r.doc_id for r in judged.select("doc_id", "quality.kept").collect() if not r.kept}
    assert dropped == {1000 + i for i in range(1, 300, 2)}
