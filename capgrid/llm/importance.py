"""Drawing documents that resemble a target collection, by importance resampling.

Texts are bags of hashed word runs. A bucket's gain is the log ratio of its frequencies in the target and in
the documents; a document's weight is the sum of its gains. Gumbel noise, fixed by the document's id, turns
the highest scores into a draw without replacement in proportion to the weights.

Batches of texts are joined with a separator that is no word, so one regular expression finds the words of all;
the texts' offsets tell which runs lie in one text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capgrid.llm.tables import save, small
from capgrid.llm.words import slices

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# digits, letters and everything beyond ASCII, in UTF-8; A to Z are lower-cased before
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_runs(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all runs of 1, 2, ... ``longest`` words, and the text that each is from, one length after the other."""
    joined = b"\0".join(texts.to_pylist()).translate(_LOWER)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts.to_pylist())])
    found = list(_WORD.finditer(joined))
    words = [match[0] for match in found]
    text = np.searchsorted(offsets, np.fromiter(map(re.Match.start, found), np.int64, len(found)), "right") - 1
    checksums = list(map(zlib.crc32, words))
    for length in range(1, longest + 1):
        if length > 1:  # a checksum goes on from that of the run without its last word
            checksums = list(map(zlib.crc32, (b" " + word for word in words[length - 1 :]), checksums))
        within = text[: len(checksums)] == text[length - 1 :]
        yield np.array(checksums, np.int64)[within] % buckets, text[: len(checksums)][within]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                for bucket, _ in word_runs(part, longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    counts = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # a row for each bucket at most
    return np.bincount(counts["bucket"], counts["n"], buckets).astype(np.int64)


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed frequencies in the target and the documents, rounded down."""
    ours, theirs = (counts.astype(float) for counts in (documents, target))
    ratio = (theirs + 1) * (ours.sum() + len(ours)) / ((ours + 1) * (theirs.sum() + len(theirs)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(documents: DataFrame, target: DataFrame, longest: int = 1, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_features`` (its word runs), ``weight``, ``score``, and ``rank`` for those drawn.

    Of the documents with ``MIN_WORDS`` words or more, ``percent`` in a hundred are drawn, the highest scores first and
    the smaller ``doc_id`` first among equals. Null texts have no words, and a null id has the noise of the text
    ``null``. Repeated rows are documents of their own. Without a target or documents all frequencies are equal.
    """
    gain = gains(bucket_counts(documents, longest), bucket_counts(target, longest))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((3, 0), np.int64)]
        for part in slices(texts):
            row = np.zeros((3, len(part)), np.int64)
            for length, (bucket, text) in enumerate(word_runs(part, longest, BUCKETS)):
                found = np.bincount(text, minlength=len(part))
                row[0] += found if length == 0 else 0
                row[1] += found
                row[2] += np.bincount(text, gain[bucket], len(part)).astype(np.int64)
            rows.append(row)
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(rows, axis=1)], ["n_words", "n_features", "weight"])

    doc_id = F.col("doc_id").cast("bigint")
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    weighed = documents.select(doc_id.alias("doc_id"), weigh(F.col("text").cast("string")).alias("x")).select("doc_id", "x.*")
    scored = save(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    able = F.col("n_words") >= MIN_WORDS
    drawn = scored.filter(able).count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id")]
    # ranks: ranges of rows in order, numbered each and set off by the sizes of the ranges before
    ranges = save(scored.filter(able).repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "score-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").count()
    sizes = small(sizes.select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(sizes, "range").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.filter(~able).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(others.columns).unionByName(others).drop("n_words")
