"""Removing passages that stand more than once in the corpus, in one text or in several.

A window is ``width`` consecutive words of one text; every word of a window that also stands elsewhere goes.
Windows are compared by the symbols that recompression gives them (see ``recompression``):

1. Consecutive windows with the same anchor symbol are one part. Equal windows have equal anchors, so the
   parts whose anchor stands only once, most of a clean corpus, are settled by a count of anchors.
2. Parts with equal words repeat as a whole. Copies of any number count as one from here on.
3. What is left is the edge of a repeat: parts that share an anchor but not all words. Their
   windows are compared one by one, taking one part of each different content.

Word sequences are compared by 64-bit hashes, and every repeat is confirmed on its whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.llm.recompression import anchored_windows, sequence_keys
from capgrid.llm.tables import discard, save
from capgrid.llm.words import read_words, slices

WIDTH = 35


def _parts(texts: DataFrame, width: int) -> DataFrame:
    """Stretches of windows with one anchor: their text, first word, number of windows, ``anchor`` and ``content``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                words = read_words(part)
                start, windows, anchor = anchored_windows(words, width)
                text = np.searchsorted(words.first, start, "right") - 1
                content = sequence_keys(words, start, start + windows + width - 1)
                of = pa.array(text + done)
                columns = {
                    "text_id": batch["text_id"].take(of),
                    "start": pa.array(start - words.first[text]),
                    "windows": pa.array(windows),
                    "anchor": pa.array(anchor.view(np.int64)),
                    "content": pa.array(content.view(np.int64)),
                }
                done += len(part)
                yield pa.record_batch(columns)

    return texts.mapInArrow(cut, "text_id bigint, start bigint, windows bigint, anchor bigint, content bigint")


def _by_document(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "windows", *columns))).alias("spans"))


def _windows(texts: DataFrame, width: int) -> DataFrame:
    """Every window of the texts' ``spans``, by the hash of its words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                words = read_words(part)
                spans = batch["spans"].slice(done, len(part))
                lists, spans = np.repeat(np.arange(len(part)), spans.value_lengths()), spans.flatten()
                start, windows = (spans.field(x).to_numpy() for x in ("start", "windows"))
                span = np.repeat(np.arange(len(start)), windows)
                inside = np.arange(len(span)) - np.repeat(np.cumsum(windows) - windows, windows)
                place = start[span] + inside
                at = words.first[lists[span]] + place
                of = pa.array(lists[span] + done)
                columns = {
                    "text_id": batch["text_id"].take(of),
                    "start": pa.array(place),
                    "single": spans.field("single").take(pa.array(span)),
                    "key": pa.array(sequence_keys(words, at, at + width).view(np.int64)),
                }
                done += len(part)
                yield pa.record_batch(columns)

    return texts.mapInArrow(keys, "text_id bigint, start bigint, single boolean, key bigint")


def repeated_windows(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Stretches of windows of ``texts`` (``text_id``, ``text``) whose words also stand elsewhere: ``text_id``,
    ``start`` (the first window's first word, from 0) and ``windows``."""
    place = ["text_id", "start", "windows"]
    parts = save(_parts(texts, width), "text-parts")
    anchors = save(parts.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared-anchors")
    shared = save(parts.join(anchors, "anchor", "left_semi"), "shared-parts")
    discard(parts, anchors)

    contents = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("place"))
    contents = save(contents, "part-contents")
    copied = contents.filter("n > 1").select("content")
    whole = save(shared.join(copied, "content", "left_semi").select(*place), "repeated-parts")
    discard(shared)

    edges = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("n").alias("least"))
    edges = save(edges.filter("contents > 1 and least = 1").select("anchor"), "edge-anchors")
    edges = contents.join(edges, "anchor", "left_semi").select("place.*", (F.col("n") == 1).alias("single"))
    edges = save(_by_document(edges, "single"), "repeat-edges")
    windows = save(_windows(texts.join(edges, "text_id"), width), "edge-windows")
    discard(contents, edges)
    again = save(windows.groupBy("key").count().filter("count > 1").select("key"), "repeated-windows")
    found = windows.filter("single").join(again, "key", "left_semi")
    return whole.unionByName(found.select("text_id", "start", F.lit(1).cast("bigint").alias("windows")))


def remove_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its other words joined by one space.

    Every word goes that a repeated window covers, in all places where the window stands. Windows are judged on
    the texts as given. Words are compared as written. Null texts have no words; texts of fewer than
    ``width`` words lose nothing. Repeated rows are texts of their own, which repeat each other.
    """
    text = F.col("text").cast("string")
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    # rows with equal ids and texts lose the same words
    texts = documents.select(doc_id, text.alias("text"), F.xxhash64(doc_id, text).alias("text_id"))

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def covered(lists: pa.Array) -> pa.Array:
        """The words under each text's windows, as few stretches as possible."""
        spans, text = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths())
        start = spans.field("start").to_numpy()
        end = start + spans.field("windows").to_numpy() + width - 1
        # spans come in order, so each reaches as far as the furthest one of its text so far
        far = int(end.max(initial=0)) + 1
        reach = np.maximum.accumulate(end + text * far)
        new = np.ones(len(start), bool)
        new[1:] = start[1:] + text[1:] * far > reach[:-1]
        first = np.flatnonzero(new)
        ends = reach[np.append(first[1:], len(start)) - 1] - text[first] * far if len(start) else start
        bounds = np.searchsorted(text[first], np.arange(len(lists) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(ends)], ["start", "end"])
        return pa.ListArray.from_arrays(bounds, values)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"], strict=True):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                for span in reversed(spans.as_py() or []):
                    del words[span["start"] : span["end"]]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            columns.append(pa.array(kept, pa.binary()).cast(pa.string(), safe=False))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    spans = _by_document(repeated_windows(texts.select("text_id", "text"), width)).withColumn("spans", covered("spans"))
    found = texts.join(save(spans, "repeated-words"), "text_id", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
