"""Streaming word counts. Each job has a function that starts it and one that reads its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    current_timestamp,
    explode,
    lit,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from corpusfreq.functions.numbers import WIDE_DECIMAL_TYPE, to_bigint_checked
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.count_files import malformed_lines, parse_pairs
from corpusfreq.operators.tokens import tokenize
from corpusfreq.sources.running_table import IncrementalTable
from corpusfreq.sources.store import Change, Store
from corpusfreq.streaming.feed import Feed

WORD_COUNTS = IncrementalTable(["word"], {"cnt": F.sum})
LINE_COUNTS = IncrementalTable(["word"], {"cnt": F.sum, "n_lines": F.sum})
MERGED_COUNTS = IncrementalTable(["side", "word"], {"cnt": F.sum, "n_pairs": F.sum})


def start_word_count(
    spark: SparkSession, feed: Feed, plain_text: bool = False
) -> StreamingQuery:
    """Count raw tokens in incoming corpus lines, or in text files if ``plain_text`` is set."""
    lines = (
        feed.read_text(spark) if plain_text else feed.read_table(spark, "corpus_lines")
    )

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        WORD_COUNTS.add(tokenize(batch).withColumn("cnt", lit(1)), store, change)

    return feed.start(lines.select("text"), process_batch)


def read_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Read the running ``cnt`` for each ``word``."""
    return WORD_COUNTS.read(Store(spark, path))


def start_count_lines_once(spark: SparkSession, feed: Feed) -> StreamingQuery:
    """Count normalized words, deduplicating lines by ``file_id`` and ``line_no``.

    Duplicates can arrive arbitrarily late, so every line is kept in the state store. They are
    identical rows, so the text is part of the grouping key, which allows partial aggregation
    before the shuffle.
    """
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    lines = feed.read_table(spark, "corpus_lines").withColumn(
        "batch_time", current_timestamp()
    )
    unique_lines = lines.groupBy("file_id", "line_no", "text").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        words = batch.filter("is_new").select(
            Tokenizer.NORMALIZED.tokens("text").alias("words")
        )
        # Emit two arrays per line: all words for cnt (pos 0), distinct words for n_lines (pos 1).
        word_arrays = words.select(posexplode(array("words", array_distinct("words"))))
        increments = word_arrays.select(
            explode("col").alias("word"),
            (1 - col("pos")).alias("cnt"),
            col("pos").alias("n_lines"),
        )
        LINE_COUNTS.add(increments, store, change)

    return feed.start(unique_lines, process_batch, stateful=True)


def read_count_lines_once(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``word`` with its running ``cnt`` and the ``n_lines`` that contain it."""
    return LINE_COUNTS.read(Store(spark, path))


def start_merge_count_files(spark: SparkSession, feed: Feed) -> StreamingQuery:
    """Sum incoming count files per side. Malformed lines go to the ``quarantine`` side output.

    Totals are stored as decimals wider than 64 bits, so large counts cannot fail the stream.
    """

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        store.set_aside("quarantine", malformed_lines(batch), change)
        measures = {"cnt": col("cnt").cast(WIDE_DECIMAL_TYPE), "n_pairs": lit(1)}
        pairs = parse_pairs(batch).withColumns(measures)
        MERGED_COUNTS.add(pairs, store, change)

    return feed.start(feed.read_table(spark, "count_lines"), process_batch)


def read_merge_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the running ``cnt`` and ``n_pairs`` totals for each ``side`` and ``word``."""
    return MERGED_COUNTS.read(Store(spark, path)).withColumn(
        "cnt", to_bigint_checked(col("cnt"))
    )
