"""Joins, rollups and audits of corpus lines using file metadata from the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from corpusfreq.functions.text import Tokenizer, has_word
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.joins import join_lookup


def with_folder(df: DataFrame, files: DataFrame) -> DataFrame:
    """Replace ``file_id`` with ``folder``, which is null for files missing from the catalog."""
    return join_lookup(df, files.select("file_id", "folder"), ["file_id"], "left").drop(
        "file_id"
    )


def with_known_folder(df: DataFrame, files: DataFrame) -> DataFrame:
    """Like :func:`with_folder`, but drop rows whose folder is unknown."""
    known_folders = files.select("file_id", "folder").filter(col("folder").isNotNull())
    return join_lookup(df, known_folders, ["file_id"]).drop("file_id")


def folder_rollup(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count files, tokens and distinct normalized words by folder and genre, folder, and overall."""
    labels = files.select("file_id", "folder", "genre")
    texts = lines.select("file_id", "text")
    counts = count_text(
        join_lookup(texts, labels, ["file_id"], "left"),
        Tokenizer.NORMALIZED,
        ["folder", "genre"],
    )
    files_with_words = texts.filter(has_word("text")).select("file_id").distinct()
    combined = counts.unionByName(
        files_with_words.join(labels, "file_id", "left"), allowMissingColumns=True
    )
    grain = (
        when(grouping("folder") == 1, "all")
        .when(grouping("genre") == 1, "folder")
        .otherwise("genre")
    )
    totals = combined.rollup("folder", "genre").agg(
        grain.alias("grain"),
        count("file_id").alias("n_files"),
        F.sum("cnt").alias("n_tokens"),
        count_distinct("word").alias("n_words"),
    )
    return totals.select("grain", "folder", "genre", "n_files", "n_tokens", "n_words")


def audit_corpus_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count lines, duplicates, nulls, missing lines and gaps per file in the corpus or catalog.

    Lines are tracked in bitmaps, one per 64 line numbers of a file. The bitmaps merge before the
    shuffle and need no sort, so neither a huge file nor a heavily duplicated line causes skew.
    """
    line_no = col("line_no")
    one = lit(1).cast("bigint")
    block = shiftright(line_no, 6)
    bit_index = line_no.bitwiseAND(63).cast("int")
    # Also emit a block's last line to the next block, for gap detection across the boundary.
    last_block = block + (bit_index == 63).cast("int")
    block_lines = lines.withColumn("block", explode(sequence(block, last_block)))
    is_own_block = col("block") == block

    def build_bitmap(condition: Column) -> Column:
        return bit_or(
            when(condition, call_function("shiftleft", one, bit_index)).otherwise(0)
        )

    bitmaps = block_lines.groupBy("file_id", "block").agg(
        count_if(is_own_block).alias("n_rows"),
        build_bitmap(is_own_block).alias("seen"),
        build_bitmap(is_own_block & col("text").isNull()).alias("null"),
        build_bitmap(is_own_block & (line_no >= 1)).alias("numbered"),
        bool_or(~is_own_block).alias("preceded"),
        F.max(line_no).alias("last_line"),
    )
    # A line ends a gap unless the previous line is present, or it is line 1.
    no_gap_before = shiftleft("numbered", 1).bitwiseOR(
        when(col("block") == 0, 2).otherwise(col("preceded").cast("bigint"))
    )
    gap_ends = col("numbered").bitwiseAND(bitwise_not(no_gap_before))
    n_lines = F.sum(bit_count("seen"))
    last_line = greatest(F.max("last_line"), lit(0))
    file_stats = bitmaps.groupBy("file_id").agg(
        n_lines.alias("n_lines"),
        (F.sum("n_rows") - n_lines).alias("n_repeats"),
        F.sum(bit_count("null")).alias("n_null_lines"),
        (last_line - F.sum(bit_count("numbered"))).alias("n_missing"),
        F.sum(bit_count(gap_ends)).alias("n_gaps"),
    )
    catalog_files = files.select("file_id", lit(True).alias("listed"))
    return catalog_files.join(file_stats, "file_id", "full").fillna(False).fillna(0)
