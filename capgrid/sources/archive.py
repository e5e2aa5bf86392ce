"""Input tables: the target catalog, cycle code lists, submitted runs and the response archive.

``Tables`` reads them from one folder of Parquet files. Catalog tables are tiny and
fixed-size, so they are broadcast, but only after their row count is checked;
``runs`` and ``responses`` grow with the data and are never broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest catalog table we are willing to broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000

RESPONSE_META = (
    "response_id",
    "run_id",
    "source",
    "target",
    "post_date",
    "cycle",
    "kind",
    "step",
    "attempt",
    "status",
    "content_type",
    "encoding",
    "error",
    "fetched_at",
    "archived_at",
)

# The step key of the archive: one logical fetch, retried under rising attempts.
STEP_KEY = ("run_id", "target", "post_date", "cycle", "kind", "step")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when ``row_bound``, an upper bound on its rows, is within ``limit``."""
    return F.broadcast(df) if row_bound <= limit else df


@dataclass
class Tables:
    """The four inputs, read once; catalog tables deduplicated and size-checked."""

    spark: SparkSession
    runs: DataFrame
    pipelines: DataFrame
    cycle_codes: DataFrame
    responses: DataFrame
    index: DataFrame | None = None
    """``response_id`` and ``body_bytes`` of every response, if they are known without reading bodies."""
    documents: DataFrame | None = None
    """Parsed report documents by the ``content`` that the index names for each response."""
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(
            spark=spark,
            runs=read_table(spark, root, "runs"),
            pipelines=read_table(spark, root, "pipelines"),
            cycle_codes=read_table(spark, root, "cycle_codes"),
            responses=read_table(spark, root, "responses"),
        )

    def with_responses(self, responses: DataFrame) -> "Tables":
        """The same catalog and runs over another archive (for example a cut-off)."""
        return replace(self, responses=responses, index=None, documents=None, _cache=dict(self._cache))

    def with_runs(self, runs: DataFrame) -> "Tables":
        return replace(self, runs=runs, _cache=dict(self._cache))

    # ----------------------------------------------------------------- catalog

    def row_bound(self, name: str) -> int:
        """Row count of a catalog table as read (from Parquet footers), once per load.

        Derived catalog frames (deduplicated or grouped) have at most this many rows.
        """
        key = f"rows:{name}"
        if key not in self._cache:
            self._cache[key] = getattr(self, name).count()
        return self._cache[key]

    def catalog(self) -> DataFrame:
        """Targets with their exchange and site parameters (broadcast)."""
        if "catalog" not in self._cache:
            self._cache["catalog"] = bounded_broadcast(self.pipelines, self.row_bound("pipelines"))
        return self._cache["catalog"]

    def exchanges(self) -> DataFrame:
        """source -> exchange (broadcast)."""
        if "exchanges" not in self._cache:
            df = self.pipelines.groupBy("source").agg(F.min("exchange").alias("exchange"))
            self._cache["exchanges"] = bounded_broadcast(df, self.row_bound("pipelines"))
        return self._cache["exchanges"]

    def hosts(self) -> DataFrame:
        """(source, target) -> host, exchange, target_ord (broadcast)."""
        return self.catalog().select("source", "target", "host", "exchange", "target_ord")

    def cycles(self) -> DataFrame:
        """(source, cycle) -> cycle_name, copies removed (broadcast)."""
        if "cycles" not in self._cache:
            df = self.cycle_codes.dropDuplicates(["source", "cycle"]).select("source", "cycle", "cycle_name")
            self._cache["cycles"] = bounded_broadcast(df, self.row_bound("cycle_codes"))
        return self._cache["cycles"]

    def cycle_names(self) -> DataFrame:
        """source -> ``names``, an array of its cycle names (broadcast)."""
        names = self.cycles().groupBy("source").agg(F.collect_set("cycle_name").alias("names"))
        return bounded_broadcast(names, self.row_bound("cycle_codes"))

    # ----------------------------------------------------------------- facts

    def unique_runs(self) -> DataFrame:
        """Runs with repeated submissions (same run_id, identical rows) once."""
        return self.runs.dropDuplicates(["run_id"])

    def unique_responses(self) -> DataFrame:
        """Archive rows with copies (same response_id, identical rows) once."""
        return self.responses.dropDuplicates(["response_id"])

    def response_meta(self) -> DataFrame:
        """Archive rows without the body, copies once, with the body's byte length.

        The length comes from the index of the archive, if there is one. Without it Parquet also
        reads the bodies; the deduplicating shuffle moves none of their bytes either way.
        """
        if self.index is None:
            length = F.octet_length("body").alias("body_bytes")
            return self.responses.select(*RESPONSE_META, length).dropDuplicates(["response_id"])
        meta = self.responses.select(*RESPONSE_META).dropDuplicates(["response_id"])
        return meta.join(self.index.select("response_id", "body_bytes"), "response_id", "left")

    def bodies_of(self, wanted: DataFrame, key: str, kind: str | None = None) -> DataFrame:
        """``wanted`` (one row per response id in column ``key``) with that response's body.

        The archive is first narrowed to the wanted responses by the join, then copies
        of a response (same id, identical rows) are removed; so only the bodies that
        are used move through the shuffle, not every retry and failed attempt.
        """
        rows = self.responses if kind is None else self.responses.where(F.col("kind") == kind)
        rows = rows.select(F.col("response_id").alias(key), "body")
        return wanted.join(rows, key).dropDuplicates([key])

    def bodies(self, kind: str | None = None) -> DataFrame:
        """(response_id, body) with copies once, optionally of one kind only."""
        rows = self.responses if kind is None else self.responses.where(F.col("kind") == kind)
        return rows.select("response_id", "body").dropDuplicates(["response_id"])


def good(prefix: str = "") -> Column:
    """A fetch that succeeded: no error, a status below 400 and a non-empty body."""
    p = prefix
    length = F.col(f"{p}body_bytes")
    return (
        F.col(f"{p}error").isNull()
        & F.col(f"{p}status").isNotNull()
        & (F.col(f"{p}status") < 400)
        & length.isNotNull()
        & (length > 0)
    )


def failed_fetch() -> Column:
    """A fetch that failed as a request: error set, no status, or status >= 400."""
    return F.col("error").isNotNull() | F.col("status").isNull() | (F.col("status") >= 400)


def null_safe_join(left: DataFrame, right: DataFrame, plain: list[str], nullable: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``plain`` keys and null-equal-null keys ``nullable``; right keys dropped."""
    r = right
    renames = {}
    for k in plain + nullable:
        renames[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renames[k])
    cond = [left[k] == r[renames[k]] for k in plain] + [left[k].eqNullSafe(r[renames[k]]) for k in nullable]
    joined = left.join(r, cond, how)
    return joined.drop(*renames.values())
