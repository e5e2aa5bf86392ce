"""Tokens: ids equal the libraries' own on whole texts, and both forms decode to what went in."""

import json
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from capgrid.llm import byte_bpe, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "",
    None,
    "Hello  world's end.\n\n  Two spaces , then\ttabs \n",
    " " * 25_000 + "x",
    "a" + "\n" * 20_000,
    "b   " + "　" * 12_000 + " c 12 345",
    "one\x1ctwo \x1c three\x85four é é ΑΣ ",
    "word " * 3000,
    "<|endoftext|> IT'S we'll 'S ½ 漢字 🙂",
    "x" * 30_000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")


def test_byte_tokens_equal_the_library(spark, texts):
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    encoder = byte_bpe._encoder(ranks, byte_bpe.SPLIT_PATTERN).encoding
    assert isinstance(encoder, tiktoken.Encoding)
    for row in byte_bpe.round_trip(texts, ranks).collect():
        assert row.token_ids == encoder.encode_ordinary(TEXTS[row.doc_id] or "")
        assert row.decoded.decode() == (TEXTS[row.doc_id] or "")
    assert byte_bpe.round_trip(texts.limit(0), ranks).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t \x1c'sab1.é", max_size=40))
def test_cutting_texts_changes_no_id(text):
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    encoder = byte_bpe._encoder(ranks, byte_bpe.SPLIT_PATTERN)
    assert encoder.ids(text, piece_chars=3) == encoder.encoding.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_packed_ids_come_back(ids):
    words, escaped, frame_words = token_files.pack(np.array(ids, np.uint64))
    assert token_files.unpack(words, escaped, frame_words, len(ids)).tolist() == ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t \x1c'SsTt1,.éÉàßñÜ´×́ª", max_size=30))
def test_word_pieces_have_the_ids_of_whole_texts(text):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files._word_ids(file.read())
    assert words.known_rules and words.ids(text) == words.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_all_documents_in_order(spark, texts, tmp_path, tokenizer):
    path = os.path.join(FOLDER, tokenizer)
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(texts.repartition(3), json.dumps(json.load(file)), 1, f"{tmp_path}/ids")
    library, start = Tokenizer.from_file(path), 0
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row in rows:
        ids = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_an_empty_table_makes_empty_token_files(spark, texts, tmp_path):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_token_files(texts.limit(0), file.read(), 1, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
