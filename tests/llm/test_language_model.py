"""Base scores equal a plain count; the model predicts held-out texts better than single words do."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from capgrid.llm import language_model


def made_up_texts():
    """Sentences in which words come in fixed pairs, so that a word helps to predict the next."""
    draw = random.Random(2)
    pairs = [(f"left{i}", f"right{i}") for i in range(20)]
    rare = lambda: "".join(draw.choice("abcdef") for _ in range(6))
    texts = [None, "", " \n", "É é A a", "never" * 9]
    texts += [" ".join(w for _ in range(30) for w in (*draw.choice(pairs), rare())) for _ in range(300)]
    return dict(enumerate(texts))


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^ \t-\r]+", lower), None]


def plain_scores(texts):
    """The model in plain Python: counts in dictionaries, weights fitted token by token."""
    crc = {i: zlib.crc32(str(i).encode()) for i in texts}
    pairs = {i: list(zip([None, *tokens(t)], tokens(t), strict=False)) for i, t in texts.items()}
    training = [i for i in texts if crc[i] % 5 != 1]
    fitted = [i for i in training if crc[i] % 7]
    context = lambda n: int(math.log2(n + 1))

    def estimates(ids):
        both = Counter(p for i in ids for p in pairs[i])
        own = Counter(t for i in ids for _, t in pairs[i])
        total = sum(own.values())
        return lambda b, t: (context(own[b]), both[b, t] / max(own[b], 1), own[t] / total, uniform)

    uniform = 1 / (len({t for i in training for _, t in pairs[i]}) + 1)
    of = estimates(fitted)
    left_out = [of(*p) for i in training if i not in fitted for p in pairs[i]]
    weights = {c: [1 / 3] * 3 for c in range(64)}
    for _ in range(language_model.EM_ROUNDS):
        sums = {c: [1e-3] * 3 for c in range(64)}
        for c, *parts in left_out:
            mixed = [w * p for w, p in zip(weights[c], parts, strict=True)]
            sums[c] = [s + m / sum(mixed) for s, m in zip(sums[c], mixed, strict=True)]
        weights = {c: [x / sum(s) for x in s] for c, s in sums.items()}
    of = estimates(training)
    mixed = lambda c, *parts: math.log10(sum(w * p for w, p in zip(weights[c], parts, strict=True)))
    return {i: sum(mixed(*of(*p)) for p in pairs[i]) for i in texts}


@pytest.mark.parametrize("chunk_tokens, bucket_tokens", [(2**20, 2**21), (1000, 2**21), (1000, 500), (1, 10)])
def test_scores(spark, chunk_tokens, bucket_tokens, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk_tokens)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    texts = made_up_texts()
    model = plain_scores(texts)
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, text in texts.items() if not held_out[i] for t in tokens(text))
    total = sum(counts.values())
    table = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id bigint, text string, score double")
    rows = language_model.score(table.repartition(3)).collect()
    assert len(rows) == len(texts)
    gain = 0.0
    for row in rows:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        known = sum(counts[t] > 0 for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[row.doc_id], len(own), known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(model[row.doc_id], rel=0.002)
        gain += row.held_out * (row.score - base)
    assert gain > 100


def test_without_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert language_model.score(empty).count() == 0


def test_rare_words_predict_rare_words(spark):
    """Each of 4,000 words is always followed by the same other word, and is under 1/4000 of all tokens."""
    draw = random.Random(3)
    texts = [" ".join(f"left{i} right{i}" for i in draw.choices(range(4000), k=50)) for _ in range(1500)]
    rows = language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).filter("held_out").collect()
    assert sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows) > 1
