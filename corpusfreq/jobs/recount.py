"""Incrementally update stored raw word counts as corpus files are replaced, added and deleted.

The totals and the latest revision of each revised file are committed atomically, so revisions can
arrive out of order or be replayed. The store also holds each file's initial counts, bucketed by
``file_id``. An update never rescans the corpus: it reads the buckets of the affected files and
writes only the changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, when

from corpusfreq.operators.counting import count_text
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.tokens import tokenize
from corpusfreq.scratch import materialize
from corpusfreq.session import shuffle_partitions
from corpusfreq.sources.running_table import IncrementalTable, commit_table_updates
from corpusfreq.sources.store import Change, Store
from corpusfreq.sources.tables import empty_table

TOTALS = IncrementalTable(["word"], {"cnt": F.sum}, "totals", keep="cnt != 0")
REVISIONS = IncrementalTable(["bucket", "file_id"], {"latest": F.max}, "revisions")

_INITIAL_COUNTS_SCHEMA = "bucket int, file_id bigint, word string, cnt bigint"
_INITIAL_COUNT_CHANGE = Change("first count")


def store_initial_counts(
    lines: DataFrame, path: str, n_buckets: int | None = None
) -> None:
    """Store the word counts of the unrevised corpus, unless they already exist.

    ``n_buckets`` defaults to the shuffle partition count, which is tuned to the corpus size.
    """
    spark = lines.sparkSession
    store = Store(spark, path)
    if not store.tables:
        n_buckets_col = lit(n_buckets or shuffle_partitions(spark)).alias("n_buckets")
        store.commit({"layout": spark.range(1).select(n_buckets_col)})
    if not store.has_applied(_INITIAL_COUNT_CHANGE):
        counts_by_file = count_text(lines, by=["file_id"]).withColumn(
            "bucket", _bucket(store)
        )
        store.commit_split(counts_by_file, "bucket", "file_id", _INITIAL_COUNT_CHANGE)
    if not TOTALS.levels(store):
        TOTALS.add(_read_initial_counts(spark, store, store.tables), store)


def apply_revisions(revisions: DataFrame, path: str) -> bool:
    """Subtract each revised file's old word counts from the totals and add its new ones.

    Return False if no revision is newer than the current revision of its file.
    """
    spark = revisions.sparkSession
    store = Store(spark, path)
    version = struct("revised_at", "revision_id").alias("stamp")
    content = when(~col("deleted"), col("text")).alias("text")
    versioned = revisions.withColumns(
        {"bucket": _bucket(store), "latest": struct(version, content)}
    )
    incoming = materialize(REVISIONS.merge(versioned))

    stored = REVISIONS.unmerged(store) if REVISIONS.levels(store) else incoming.limit(0)
    pruned = stored.filter(col("bucket").isin(_collect_buckets(incoming)))
    current = REVISIONS.merge(
        join_lookup(pruned, incoming.select("file_id"), ["file_id"], "semi")
    )
    joined = incoming.join(
        current.withColumnRenamed("latest", "old"), REVISIONS.keys, "left"
    )
    is_first = isnull("old")
    updates = materialize(
        joined.filter(is_first | (col("latest.stamp") > col("old.stamp")))
    )
    if updates.isEmpty():
        return False

    first_revisions = updates.filter(is_first)
    initial = _read_initial_counts(
        spark, store, list(map(str, _collect_buckets(first_revisions)))
    )
    initial = join_lookup(
        initial, first_revisions.select("file_id"), ["file_id"], "semi"
    )
    deltas = [
        initial.select("word", (-col("cnt")).alias("cnt")),
        _tokenize_with_sign(updates, "old.text", -1),
        _tokenize_with_sign(updates, "latest.text", 1),
    ]
    commit_table_updates(
        store, [(TOTALS, reduce(DataFrame.unionByName, deltas)), (REVISIONS, updates)]
    )
    return True


def read_current_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the current counts that is unaffected by later updates."""
    store = Store(spark, path)
    if not TOTALS.levels(store):
        raise FileNotFoundError(f"no counts are stored at {path} yet")
    return TOTALS.read(store)


def _bucket(store: Store) -> Column:
    n_buckets = store.read("layout").first()[0]
    return pmod(F.hash(col("file_id").cast("bigint")), n_buckets)


def _collect_buckets(files: DataFrame) -> list[int]:
    return [bucket for (bucket,) in files.select("bucket").distinct().collect()]


def _read_initial_counts(
    spark: SparkSession, store: Store, table_names: list[str]
) -> DataFrame:
    """Read initial counts from the named tables, skipping missing and non-bucket tables."""
    buckets = sorted(filter(str.isdigit, set(table_names) & set(store.tables)))
    return (
        store.read(*buckets) if buckets else empty_table(spark, _INITIAL_COUNTS_SCHEMA)
    )


def _tokenize_with_sign(df: DataFrame, text_column: str, sign: int) -> DataFrame:
    return tokenize(df.select(col(text_column).alias("text"), lit(sign).alias("cnt")))
