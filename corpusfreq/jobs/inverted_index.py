"""Inverted index mapping each normalized word to the files and lines that contain it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, sort_array

from corpusfreq.functions.numbers import floor_div
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.tokens import deduplicate_lines, tokenize
from corpusfreq.sources.tables import write_table

BLOCK_LINES = 1000
NUM_BUCKETS = 32
INDEX_SCHEMA = "word string, file_id bigint, block_no bigint, cnt bigint, line_nos array<bigint>, bucket int"


def build_postings(lines: DataFrame) -> DataFrame:
    """Compute ``cnt`` and ascending ``line_nos`` per word, file and block of 1,000 line numbers.

    Grouping by block bounds the size of each posting list, even for frequent words in long files.
    """
    words = tokenize(deduplicate_lines(lines), Tokenizer.NORMALIZED)
    block_no = floor_div(col("line_no"), BLOCK_LINES).alias("block_no")
    return words.groupBy("word", "file_id", block_no).agg(
        count("*").alias("cnt"), sort_array(collect_set("line_no")).alias("line_nos")
    )


def build_index(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the index at ``path``, partitioned by hash bucket and sorted by word in each."""
    bucketed = build_postings(lines).withColumn("bucket", _bucket(col("word")))
    return write_table(
        bucketed, path, ["bucket"], ["word", "file_id", "block_no"]
    ).drop("bucket")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Return a word's postings, using partition pruning and row group skipping."""
    predicate = (col("bucket") == _bucket(lit(word))) & (col("word") == word)
    return (
        spark.read.schema(INDEX_SCHEMA).parquet(path).filter(predicate).drop("bucket")
    )


def _bucket(word: Column) -> Column:
    return pmod(F.hash(word), NUM_BUCKETS)
