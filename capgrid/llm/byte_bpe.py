"""Byte-level BPE: whole texts to token ids and back, by a local rank file.

Texts are cut where no match of the split pattern can cross: before a space that follows a
character that is no white space. Long texts are encoded in such pieces, which bounds the memory they
take. Runs of white space too long for the pattern's look-ahead are cut as the pattern would cut them.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000
LONG_RUN = 10_000

_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
# Unicode's White_Space characters, which the split pattern's \s stands for
_WHITE = r"\t-\r \x85\xa0  -     　"
_LONG_RUN = re.compile(rf"[{_WHITE}]{{{LONG_RUN},}}")


class TextEncoder:
    """Encodes whole texts with ``tiktoken``, piece by piece."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.one_match = tiktoken.Encoding("match", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
        ids, at = [], 0
        while len(text) - at > piece_chars and (cut := _SAFE_CUT.search(text, at + piece_chars)):
            ids += self._piece(text[at : cut.start()])
            at = cut.start()
        return ids + self._piece(text[at:])

    def _piece(self, piece: str) -> list[int]:
        """A white-space run is one match up to its last character, which the next match may take."""
        ids, at = [], 0
        for run in _LONG_RUN.finditer(piece) if len(piece) >= LONG_RUN else ():
            stop = run.end() - (run.end() < len(piece))
            ids += self.encoding.encode_ordinary(piece[at : run.start()])
            ids += self.one_match.encode_ordinary(piece[run.start() : stop])
            at = stop
        return ids + self.encoding.encode_ordinary(piece[at:])


@lru_cache(maxsize=4)
def _encoder(rank_lines: bytes, pattern: str) -> TextEncoder:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return TextEncoder(ranks, pattern)


def read_ranks(path: str) -> bytes:
    """The rank file's lines (a base64 token and its rank), sent to the workers with the plan."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column | str, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text, as ``tiktoken`` gives them without special tokens. Null: none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        each = [np.array(encoder.ids(x.as_py() or ""), np.int32) for x in texts]
        ends = np.cumsum([0, *map(len, each)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*each, np.zeros(0, np.int32)]))

    return token_ids(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for; they need not be whole UTF-8 characters. Null: null."""

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        decode_bytes = _encoder(ranks, SPLIT_PATTERN).encoding.decode_bytes
        return pa.array([decode_bytes(x.as_py()) if x.is_valid else None for x in lists], pa.binary())

    return token_bytes(ids)


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``documents`` with the columns ``token_ids`` and ``decoded``, which replace any of that name."""
    encoded = documents.withColumn("token_ids", encode("text", ranks))
    return encoded.withColumn("decoded", decode("token_ids", ranks))
