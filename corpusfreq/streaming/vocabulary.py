"""Streaming views of the normalized vocabulary: top words per folder and newly seen words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from corpusfreq.functions.numbers import ceil_div
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.catalog import with_folder
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.dictionary import stop_words
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import ranking, top_per_group
from corpusfreq.operators.tokens import tokenize
from corpusfreq.scratch import materialize
from corpusfreq.sources.running_table import IncrementalTable, commit_table_updates
from corpusfreq.sources.store import Change, Store
from corpusfreq.streaming.feed import Feed

FOLDER_COUNTS = IncrementalTable(["folder", "word"], {"cnt": F.sum})
WORD_REGISTRY = IncrementalTable(["word"], {"first": F.min, "last_written_at": F.max})


def start_top_words(
    spark: SparkSession,
    feed: Feed,
    files: DataFrame,
    dictionary: DataFrame,
    k: int = 20,
) -> StreamingQuery:
    """After each batch, publish the ``k`` most frequent words per folder, excluding stop words.

    The catalog is filtered to the batch's file IDs before it is joined to the batch.
    """

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        batch_file_ids = materialize(batch.select("file_id").distinct())
        catalog = materialize(
            join_lookup(
                files.select("file_id", "folder"), batch_file_ids, ["file_id"], "semi"
            )
        )
        counts = count_text(
            with_folder(batch, catalog), Tokenizer.NORMALIZED, ["folder"]
        )
        candidates = increments = materialize(
            counts.join(stop_words(dictionary), "word", "anti")
        )
        if store.tables:
            candidates = _get_top_k_candidates(increments, store, k)
        top_words = top_per_group(candidates, ranking(), ["folder"], k)
        output_tables = {"lists": top_words.select("folder", "word", "cnt", "rnk")}
        commit_table_updates(
            store, [(FOLDER_COUNTS, increments)], change, output_tables
        )

    return feed.start(
        feed.read_table(spark, "corpus_lines").select("file_id", "text"), process_batch
    )


def _get_top_k_candidates(increments: DataFrame, store: Store, k: int) -> DataFrame:
    """Return totals for the words that could be in the new top ``k``, without merging the rest.

    Counts only increase, so a word must reach its folder's current k-th highest count. If its total
    is spread over n levels, at least one level must hold 1/n of that threshold or more.
    """
    partials = FOLDER_COUNTS.unmerged(store).unionByName(increments)
    n_levels = len(FOLDER_COUNTS.levels(store)) + 1
    thresholds = (
        store.read("lists")
        .filter(col("rnk") == k)
        .select("folder", col("cnt").alias("bar"))
    )
    is_candidate = isnull("bar") | (col("cnt") >= ceil_div(col("bar"), n_levels))
    candidate_keys = (
        join_lookup(partials, thresholds, ["folder"], "left")
        .filter(is_candidate)
        .select(*FOLDER_COUNTS.keys)
    )
    return FOLDER_COUNTS.merge(
        join_lookup(
            partials, materialize(candidate_keys.distinct()), FOLDER_COUNTS.keys, "semi"
        )
    )


def read_top_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published top words: ``folder``, ``word``, ``cnt`` and ``rnk``."""
    return Store(spark, path).read("lists")


def start_new_words(spark: SparkSession, feed: Feed) -> StreamingQuery:
    """Maintain a registry of each word's first occurrence and latest event time.

    A late-arriving line with an earlier event time corrects the registry. Each word is also
    appended to the ``new_words`` side output in the batch where it is first seen.
    """
    lines = feed.read_table(spark, "corpus_lines").filter(col("written_at").isNotNull())
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    words = tokenize(lines, Tokenizer.NORMALIZED).withColumn(
        "batch_time", current_timestamp()
    )
    fields = (
        col(name).alias(f"first_{name}")
        for name in ("written_at", "file_id", "line_no")
    )
    word_stats = words.groupBy("word").agg(
        F.min(struct(*fields)).alias("first"),
        F.max("written_at").alias("last_written_at"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        store.set_aside(
            "new_words", batch.filter("is_new").select("word", "first.*"), change
        )
        WORD_REGISTRY.add(batch, store, change)

    return feed.start(word_stats, process_batch, stateful=True)


def read_new_words(spark: SparkSession, path: str) -> DataFrame:
    """Read each word's first occurrence (event time, file and line) and latest event time."""
    return WORD_REGISTRY.read(Store(spark, path)).select(
        "word", "first.*", "last_written_at"
    )
