"""Token ids in files: Simple-8b words, in ascending document order.

A file row is a block of consecutive documents. Its ids are packed into 64-bit words: the top four
bits (the selector) say how many ids of how many bits the other 60 hold. The last selector is an
escape for ids wider than 60 bits, which are kept whole beside the words. Packing starts anew every
``FRAME`` ids, and the block keeps each frame's first word, so that all frames are
packed in step, and a reader can unpack any part of a block with a few array operations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FRAME = 256
BLOCK_IDS = 1 << 18
MEMO_PARTS = 500_000
MEMO_CHARS = 64
ESCAPE = 14
# ids in a word, by selector; each takes 60 // count bits
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS

FILE_SCHEMA = (
    "shard int, start bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
    "words binary, escaped binary, frame_words binary"
)

# byte-level vocabularies write the bytes that have no visible Latin-1 character as U+0100 and up
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned 64-bit ids, the escaped ids, and each frame's first word."""
    n, frames = len(ids), -(-len(ids) // FRAME)
    grid = np.zeros((frames, FRAME), np.uint64)
    grid.ravel()[:n] = ids
    left = np.minimum(n - np.arange(frames) * FRAME, FRAME)
    # the first selector wide enough for each id, then for the ids that each selector would take there
    needed = np.zeros((frames, FRAME + 60), np.uint8)
    for width in WIDTHS[:ESCAPE]:
        needed[:, :FRAME] += grid >> np.uint64(width) != 0
    best, widest = np.full((frames, FRAME), ESCAPE, np.uint8), needed[:, :FRAME].copy()
    for count in range(1, 61):
        np.maximum(widest, needed[:, count - 1 : count - 1 + FRAME], out=widest)
        for selector in np.flatnonzero(COUNTS[:ESCAPE] == count):
            best[widest <= selector] = selector
    # all frames go from word to word together
    frame, at, places = np.arange(frames), np.zeros(frames, np.int64), []
    while len(frame):
        places.append(frame * FRAME + at)
        at += COUNTS[best[frame, at]]
        more = at < left[frame]
        frame, at = frame[more], at[more]
    place = np.sort(np.concatenate([*places, np.zeros(0, np.int64)]))
    selectors, flat = best.ravel()[place], np.append(grid.ravel(), np.zeros(60, np.uint64))
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors[selectors != ESCAPE]):
        which, lane = np.flatnonzero(selectors == s), np.arange(COUNTS[s])
        values = flat[place[which, None] + lane]
        values[place[which, None] % FRAME + lane >= FRAME] = 0
        words[which] |= np.bitwise_or.reduce(values << (lane * WIDTHS[s]).astype(np.uint64), axis=1)
    return words, flat[place[selectors == ESCAPE]], np.searchsorted(place, np.arange(frames) * FRAME).astype(np.uint32)


def unpack(words: np.ndarray, escaped: np.ndarray, frame_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    frame = np.repeat(np.arange(len(frame_words)), np.diff(np.append(frame_words, len(words))))
    place = before - before[frame_words[frame]] + frame * FRAME
    ids = np.zeros(len(frame_words) * FRAME, np.uint64)
    for s in np.unique(selectors):
        which, lane = np.flatnonzero(selectors == s), np.arange(COUNTS[s])
        if s == ESCAPE:
            ids[place[which]] = escaped
            continue
        values = words[which, None] >> (lane * WIDTHS[s]).astype(np.uint64) & np.uint64((1 << int(WIDTHS[s])) - 1)
        inside = place[which, None] % FRAME + lane < FRAME  # a frame's last word may have unused lanes
        ids[(place[which, None] + lane)[inside]] = values[inside]
    return ids[:n]


# The rules of word tokenizers that WordIds can follow itself: composed, lower-cased text, cut into
# contractions, runs of letters, single digits and runs of other characters.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
CUTS = [
    {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]


class WordIds(dict):
    """Token ids of whole texts, which remembers those of each part that the rules cut a text into.

    Texts of ASCII and accented Latin letters are cut here, by the same rules, and only new parts go to the
    tokenizer's model. Of other texts, the words with other characters go through the whole tokenizer. A tokenizer
    with other rules encodes every text itself.
    """

    simple = re.compile(r"[ \t-\r!-~À-ÖØ-öø-ÿ]*")
    parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.one_of_each = list(range(self.tokenizer.get_vocab_size()))
        rules = json.loads(tokenizer)
        steps = [(rules.get(x) or {}).get(y) for x, y in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        added = [token["content"] for token in rules.get("added_tokens", [])]
        self.known_rules = steps == [NORMALIZERS, CUTS] and not rules.get("truncation") and all(x.startswith("<|") for x in added)

    def __missing__(self, part: str) -> tuple[int, ...]:
        text = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = tuple(self.one_of_each[token.id] for token in self.tokenizer.model.tokenize(text))
        if len(part) <= MEMO_CHARS:
            if len(self) >= MEMO_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, text: str) -> list[int]:
        if not self.known_rules:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if self.simple.fullmatch(text) and "<|" not in text:
            return list(chain.from_iterable(map(self.__getitem__, self.parts.findall(text.lower()))))
        ids = []
        for word in text.replace("\n", " ").split(" "):
            if self.simple.fullmatch(word) and "<|" not in word:
                ids.extend(chain.from_iterable(map(self.__getitem__, self.parts.findall(word.lower()))))
            else:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON text of a tokenizer. Null texts count as empty; rows with a null ``doc_id`` come first; rows with
    equal ids stay separate documents, in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer)
        shard, start, docs, sizes, ids = 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            packed = [x.tobytes() for x in pack(np.array(ids, np.uint64))]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, [shard, start, docs, sizes, *packed]))], schema)

        for batch in batches:
            shard = batch["shard"][0].as_py() if len(batch) else shard
            for doc, text in zip(batch["doc_id"], batch["text"]):
                new = encoder.ids(text.as_py() or "")
                if ids and len(ids) + len(new) >= BLOCK_IDS:
                    yield block()
                    start, docs, sizes, ids = start + len(ids), [], [], []
                docs.append(doc.as_py())
                sizes.append(len(new) + 1)
                ids += new
                ids.append(end_id)
        if docs:
            yield block()

    longs, binary = pa.list_(pa.int64()), pa.binary()
    types = [pa.int32(), pa.int64(), longs, longs, binary, binary, binary]
    schema = pa.schema([(x.split()[0], t) for x, t in zip(FILE_SCHEMA.split(", "), types, strict=True)])
    ordered = (
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
    )
    ordered.mapInArrow(blocks, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    ids_in_block = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)
    shards = files.groupBy("shard").agg(F.max(F.col("start") + ids_in_block).alias("size"))
    # one row for each file of the table, so the running sum over them stays small
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                words, escaped = (np.frombuffer(row[x], np.uint64) for x in ("words", "escaped"))
                ids = unpack(words, escaped, np.frombuffer(row["frame_words"], np.uint32), ends[-1]).astype("<u4")
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["start"] + row["base"]),
                    "n_tokens": pa.array(row["n_tokens"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                }
                yield pa.record_batch(columns)

    placed = files.join(F.broadcast(shards), "shard")
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
