"""From raw documents to token ids: quality, near duplicates, personal data, source mix, encoding.

Every stage takes the documents that the one before it kept, and writes what it keeps as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capgrid.llm import byte_bpe, mixing, near_duplicates, personal_data, quality
from capgrid.llm.tables import save, small
from capgrid.session import configure


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules of their source reject."""
    configure(spark)  # small batches for the Python stages, whose memory grows with them
    return quality.judge(docs).filter("quality.kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies. Rows are told apart by number, not by ``doc_id``,
    so that repeated rows are copies too, and rows without an id are judged each."""
    row = max(docs.columns, key=len) + "_row"  # no column has this name
    numbered = save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    copies = small(save(found.filter("not kept").select(F.col("doc_id").alias(row)), "near-copies"))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    redacted = personal_data.redact(docs, personal_data.train(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target; documents may be repeated."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", "lang", byte_bpe.encode("text", ranks).alias("token_ids"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
