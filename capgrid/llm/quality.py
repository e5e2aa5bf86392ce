"""Quality rules whose strictness follows the host that a document comes from.

Rules count words, symbols and repetition in each document. Their failure rates by host, shrunk
towards the rate of all hosts by a beta prior fitted to them, say which hosts are
untrustworthy in which rule: on those, one failure of that rule rejects a document, elsewhere it
takes two different failures. Documents that fail nothing are kept on every host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from capgrid.llm.tables import save, small
from capgrid.llm.words import SPACES, read_words, slices, window_keys

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
DISTRUSTED_RATE = 0.2
PRIOR_DOCUMENTS = (10, 100)
"""The prior counts as much as so many documents of a host, at least and at most."""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts per text; null and empty texts count nothing.

    ``word_chars``: code points in words. ``n_lines``: lines with a word; ``n_dup_lines``: those equal
    to an earlier one. ``n_repeat_words``: words in three-word windows found more than once.
    """
    columns = [[] for _ in COUNTS]
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    starts_char = np.array([b & 0xC0 != 0x80 and b not in SPACES for b in range(256)])
    for part in slices(texts):
        words = read_words(part)
        per_text = lambda flags, bounds=words.bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        lines = [[x for x in text.as_py().split(b"\n") if x.strip(SPACES)] for text in part]
        keys, whole = window_keys(words, 3)
        text = words.text_of
        at = np.flatnonzero(whole)
        order = at[np.lexsort((keys[at], text[at]))]
        same = (keys[order[1:]] == keys[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        repeated = np.zeros(len(keys) + 2, bool)  # by a window's first word, behind two empty places
        repeated[2 + order[1:][same]] = repeated[2 + order[:-1][same]] = True
        covered = repeated[2:] | repeated[1:-1] | repeated[:-2]
        counts = [
            words.counts,
            per_text(starts_char[words.bytes]),
            per_text(is_symbol[words.bytes]),
            [len(x) for x in lines],
            [len(x) - len(set(x)) for x in lines],
            np.bincount(text[covered], minlength=len(part)),
        ]
        for column, new in zip(columns, counts, strict=True):
            column.append(np.asarray(new, np.int64))
    arrays = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in columns]
    return pa.StructArray.from_arrays(arrays, COUNTS)


def failures(counts: Column) -> dict[str, Column]:
    """The rules that only count together or on a distrusted host, true where a text fails."""
    n_words = counts["n_words"]
    chars_per_word = counts["word_chars"] / F.greatest(n_words, F.lit(1))
    return {
        "symbols": counts["n_symbols"] * 10 > n_words,
        "mostly_symbols": counts["n_symbols"] * 2 > n_words,
        "repeated_lines": counts["n_dup_lines"] * 10 > counts["n_lines"] * 3,
        "repeated_words": counts["n_repeat_words"] * 10 > n_words * 3,
        "word_length": (chars_per_word < 2) | (chars_per_word > 15),
    }


def host_rates(documents: DataFrame, host: str, counts: str) -> DataFrame:
    """Per host, the shrunk failure rate of every rule: (failures + a) / (documents + a + b).

    The prior's mean a / (a + b) is the mean of the hosts' own rates. Its strength a + b follows from how much they
    differ beyond what chance explains, given each host's number of documents, and stays within ``PRIOR_DOCUMENTS``:
    so a few failures never condemn a small host, and a large one is judged by its own record.
    """
    rules = failures(F.col(counts))
    sums = [F.sum(failed.cast("long")).alias(name) for name, failed in rules.items()]
    hosts = save(documents.groupBy(F.col(host).alias("_host")).agg(F.count("*").alias("_n"), *sums), "hosts")
    moments = [f(F.col(x) / F.col("_n")).alias(f"{x}_{f.__name__}") for x in rules for f in (F.mean, F.var_pop)]
    prior = hosts.agg(*moments, F.mean(1 / F.col("_n")).alias("_by_chance")).first()
    rates = []
    for name in rules:
        mean, spread = prior[f"{name}_mean"] or 0.0, prior[f"{name}_var_pop"] or 0.0
        most, chance = mean * (1 - mean), prior["_by_chance"] or 1.0
        differ = (spread - most * chance) / (1 - chance) if chance < 1 else 0.0
        least, limit = PRIOR_DOCUMENTS
        strength = min(max(most / differ - 1, least), limit) if differ > 0 else limit
        rates.append(((F.col(name) + mean * strength) / (F.col("_n") + strength)).alias(name))
    return hosts.select("_host", F.struct(*rates).alias("_rates"))


def judge(documents: DataFrame, host: str = "source") -> DataFrame:
    """``documents`` with the column ``quality``: the counts, ``base_failed`` and ``kept``.

    A column of that name is replaced. Null hosts are one host. The texts are read twice, once for the
    hosts' rates and once for the verdicts, and are never shuffled while the hosts' table is small.
    """
    counted = documents.withColumn("quality", text_counts(F.col("text").cast("string")))
    rates = small(host_rates(counted, host, "quality"))
    judged = counted.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
    counts = F.col("quality")
    rules = failures(counts)
    too_short = counts["n_words"] < MIN_WORDS
    too_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    strikes = sum(
        F.when(failed, F.when(F.col("_rates")[name] >= DISTRUSTED_RATE, 2).otherwise(1)).otherwise(0)
        for name, failed in rules.items()
    )
    base_failed = too_short | too_repetitive
    kept = ~base_failed & (strikes < 2)
    verdict = counts.withField("base_failed", base_failed).withField("kept", kept)
    return judged.withColumn("quality", verdict).drop("_host", "_rates")
