"""The corpus pipeline on a few made-up documents, odd ones among them."""

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, source string, lang string, n_chars bigint"


def _text(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))


def test_one_of_each_group_stays(spark):
    near = _text(1) + " another end"
    texts = [(1, _text(1)), (1, _text(1)), (2, near), (None, _text(1)), (None, _text(2)), (3, _text(3)), (3, _text(4)), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "s", "en", 0) for i, text in texts], COLUMNS).coalesce(1)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    of_first_group = [x for x in found if x[1] in (_text(1), near)]
    assert len(of_first_group) == 1
    assert [x for x in found if x not in of_first_group] == sorted(
        [(None, _text(2)), (3, _text(3)), (3, _text(4)), (4, None), (5, "")], key=str
    )


def test_whole_pipeline(spark, tmp_path):
    # an invented address, a text that is too short, and a near copy
    texts = [_text(i) for i in range(20)] + [_text(21) + " write to jane@mail.example now", "too short", None, _text(3) + " end"]
    rows = [(i, text, "ab"[i % 2], "en", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "source", "lang", "token_ids"]
    ids = {r.doc_id for r in found.collect()}
    assert ids and ids <= set(range(21))
    assert found.filter("size(token_ids) = 0").count() == 0
