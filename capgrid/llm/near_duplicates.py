"""Near-duplicate documents by an inverted join over MinHash signatures.

Two documents are linked if their sets of five-word shingles overlap by ``PERCENT`` of their union.
Documents with equal sets are one class, and only one document of each class takes part:

1. Each class is posted under its signature's coordinate-value pairs. Linked documents share at least
   ``LEAST_SHARED`` of the ``COORDINATES`` pairs (all but about 3 in a million that overlap by just
   75%), so each class needs its rarest shared pairs only; the longest ``LEAST_SHARED - 1`` lists are
   skipped, and their collisions are counted when two signatures are compared.
2. Within each list, every member is compared with one hub, the member whose pairs are most
   common. A list of n members gives n pairs, however large a group of near copies is.
3. Members that the hubs leave in different groups are compared by an exact prefix join: two sets
   that overlap enough must share a shingle among the rarest few of each, and how many follows from
   both sizes.

Every link is confirmed on the full shingle sets of the whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from capgrid.llm.components import components
from capgrid.llm.tables import save, small
from capgrid.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 75
COORDINATES = 48
LEAST_SHARED = 22
_FACTORS = np.random.default_rng(11).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@F.arrow_udf(
    StructType(
        [
            StructField("n_shingles", LongType()),
            StructField("set_a", LongType()),
            StructField("set_b", LongType()),
            StructField("signature", ArrayType(IntegerType())),
        ]
    )
)
def sketch(texts: pa.Array) -> pa.Array:
    """Size, 128-bit key and MinHash signature of each text's shingle set."""
    sizes, keys_a, keys_b, signatures = ([np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.int32))
    for shingles, bounds in shingle_sets(texts, SHINGLE_WORDS):
        n = np.diff(bounds)
        for keys, salt in ((keys_a, 1), (keys_b, 2)):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(salt)))])
            keys.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
        signature = np.zeros((len(n), COORDINATES), np.uint32)
        if len(shingles):
            for i, factor in enumerate(_FACTORS):
                values = (shingles * factor >> np.uint64(32)).astype(np.uint32)
                signature[n > 0, i] = np.minimum.reduceat(values, bounds[:-1][n > 0])
        sizes.append(n.astype(np.int64))
        signatures.append(signature.view(np.int32).ravel())
    ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES)
    columns = [pa.array(np.concatenate(x)) for x in (sizes, keys_a, keys_b)]
    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(signatures))))
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_a", "set_b", "signature"])


def _sets(texts: pa.Array) -> list[np.ndarray]:
    return [keys[a:b] for keys, bounds in shingle_sets(texts, SHINGLE_WORDS) for a, b in zip(bounds, bounds[1:])]


@F.arrow_udf(ArrayType(LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    sets = _sets(texts)
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))


@F.arrow_udf(BooleanType())
def alike(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Whether two texts' shingle sets overlap by ``PERCENT`` of their union."""
    same = []
    for a, b in zip(_sets(texts), _sets(others), strict=True):
        shared = len(np.intersect1d(a, b, assume_unique=True))
        same.append(shared > 0 and 100 * shared >= PERCENT * (len(a) + len(b) - shared))
    return pa.array(same, pa.bool_())


def confirm(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) that share enough of their signatures and, on whole texts, of their shingles."""
    for end in ("a", "b"):
        signatures = classes.select(F.col("doc_id").alias(end), F.col("signature").alias(f"signature_{end}"))
        pairs = pairs.join(signatures, end)
    shared = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    pairs = save(pairs.filter(shared >= LEAST_SHARED).select("a", "b"), "similar-signatures")
    needed = small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = save(documents.join(needed, "doc_id").select("doc_id", "text"), "texts-to-compare")
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return save(pairs.filter(alike("text_a", "text_b")).select("a", "b"), "near-duplicates")


def _postings(classes: DataFrame) -> DataFrame:
    """Each class under the rarest of its shared coordinate-value pairs; ``weight``: how common all are."""
    every = classes.select("doc_id", F.posexplode("signature").alias("at", "value"))
    every = every.select("doc_id", (F.col("at").cast("bigint") * 2**32 + F.col("value")).alias("pair"))
    shared = every.groupBy("pair").agg(F.count("*").alias("n")).filter("n > 1")
    lists = every.join(shared, "pair").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    lists = lists.filter(F.size("pairs") >= LEAST_SHARED)
    weight = F.aggregate("pairs", F.lit(0).cast("bigint"), lambda total, x: total + x["n"])
    rarest = F.slice("pairs", 1, F.size("pairs") - LEAST_SHARED + 1)
    return lists.select("doc_id", weight.alias("weight"), F.explode(rarest["pair"]).alias("pair"))


def _prefix_pairs(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs of documents from different groups whose shingle sets may overlap enough.

    With sizes m and n, linked sets share at least o = 75 (m + n) / 175 shingles, so in any common order
    of all shingles they share one among the first m - o + 1 and n - o + 1. The rarest come first.
    """
    texts = documents.join(small(groups), "doc_id").select("doc_id", "group", shingles("text").alias("shingles"))
    every = save(texts.select("doc_id", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "shingles")
    shared = every.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    ordered = every.join(shared, "shingle").groupBy("doc_id", "group", "size")
    ordered = ordered.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    placed = ordered.select("*", F.posexplode("shared").alias("at", "x"))
    at = F.col("at") + F.col("size") - F.size("shared")  # those found nowhere else come before
    placed = placed.select("doc_id", "group", "size", F.col("x.shingle").alias("shingle"), at.alias("at"))
    placed = save(placed.filter(F.col("at") * 100 <= F.col("size") * (100 - PERCENT)), "rarest-shingles")
    a, b = placed.alias("a"), placed.alias("b")
    least = F.ceil((F.col("a.size") + F.col("b.size")) * PERCENT / (100 + PERCENT))
    fits = (F.col("a.at") <= F.col("a.size") - least) & (F.col("b.at") <= F.col("b.size") - least)
    apart = (F.col("a.group") != F.col("b.group")) & (F.col("a.doc_id") < F.col("b.doc_id"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & fits)
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is the document itself).

    Null texts and texts without words have no shingles and no links. Rows that repeat a document get
    the same result each. Letters A to Z count as a to z.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sketched = save(documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    same_set = sketched.filter("n_shingles > 0").groupBy("set_a", "set_b")
    classes = save(same_set.agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")

    postings = save(_postings(classes), "postings")
    hub = F.max_by("doc_id", F.struct("weight", -F.col("doc_id")))
    hubs = save(postings.groupBy("pair").agg(hub.alias("hub")), "hubs")
    listed = postings.join(hubs, "pair").filter("doc_id <> hub")
    pairs = listed.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    links = confirm(pairs, classes, documents)

    groups = save(components(links), "groups").withColumnRenamed("node", "doc_id")
    grouped = listed.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    apart = grouped.groupBy("pair").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    unsettled = save(grouped.join(apart.select("pair"), "pair").select("doc_id", "group").distinct(), "unsettled")
    more = confirm(_prefix_pairs(unsettled, documents), classes, documents)
    groups = components(links.unionByName(more)).withColumnRenamed("node", "doc_id")

    of_class = classes.select("set_a", "set_b", "doc_id").join(groups, "doc_id", "left")
    of_class = save(of_class.select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id")), "class-groups")
    found = sketched.join(of_class, ["set_a", "set_b"], "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
