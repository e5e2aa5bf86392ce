"""One job per operator: ``(spark, root) -> DataFrame``, over the tables in the folder ``root``.

Each job runs its operator over the whole table and returns digests of what it made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capgrid.llm import (
    byte_bpe,
    importance,
    language_model,
    licenses,
    long_repeats,
    mixing,
    near_duplicates,
    near_vectors,
    personal_data,
    quality,
    token_files,
    warc,
    whitening,
)
from capgrid.session import configure, new_output_dir

DOCUMENT_END = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)  # small batches for the Python stages, whose memory grows with them
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a WARC archive and read back: its digest, and which record holds its payload."""
    path = new_output_dir(spark, "warc")
    warc.write_archive(_table(spark, root, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every text encoded to byte-level BPE ids and decoded again: counts and digests of both."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.round_trip(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every text written to token files, and each document's place and checksum read back."""
    path = new_output_dir(spark, "token-files")
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_token_files(_table(spark, root, "documents"), file.read(), DOCUMENT_END, path)
    files = token_files.read_token_files(spark, path)
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text: counts and a digest of the strict matches, and all spans."""
    found = personal_data.find("text", personal_data.train(spark))
    spans = _table(spark, root, "documents").select("doc_id", found.alias("spans"))
    strict = F.filter("spans", lambda span: span["base"])
    joined = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return spans.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts of every text, and whether the rules of its source keep it."""
    judged = quality.judge(_table(spark, root, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", "quality.*").drop("n_lines")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and each source's target."""
    plan = mixing.plan_mix(_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice found in the texts, with its place and how much of the notice is there."""
    return licenses.scan(_table(spark, root, "documents"), licenses.NOTICES)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal embeddings that every vector belongs to, and whether it is the one to keep."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every text under a model of the training texts."""
    return language_model.score(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the leading principal components of all, each scaled to variance one."""
    blocks = whitening.whole_steps(_table(spark, root, "embeddings"))
    model = whitening.fit(blocks)
    rows = whitening.whiten(blocks, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist() or [0.0])), F.col("at") + 1)
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every text without its passages that stand more than once in the corpus: counts and a digest of what is kept."""
    kept = long_repeats.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the draw of those that do most."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
