"""Convert a corpus between text files and a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.operators.joins import join_lookup, find_hot_keys
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import write_table
from corpusfreq.sources.text_files import read_text_lines, write_corpus

HOT_LINE_SAMPLES = 10


def import_lines(
    spark: SparkSession, input_path: str, output_path: str, decompress: bool = False
) -> DataFrame:
    """Overwrite the table at ``output_path`` with numbered lines from a file, directory or glob."""
    validate_no_overlap(spark, output_path, input_path)
    return write_table(read_text_lines(spark, input_path, decompress), output_path)


def export_lines(lines: DataFrame, output_path: str) -> None:
    """Write deduplicated lines as one plain-text corpus, sorted by ``file_id`` and ``line_no``.

    Duplicates are dropped during the sort. Only hot keys, which have enough duplicates to overload
    a task, are deduplicated beforehand.
    """
    keys = ["file_id", "line_no"]
    df = lines.select(*keys, "text")
    hot_keys = find_hot_keys(df, keys, min_sampled=HOT_LINE_SAMPLES).select(*keys)
    if not hot_keys.isEmpty():
        df = join_lookup(df, hot_keys, keys, "anti").union(
            join_lookup(df, hot_keys, keys, "semi").distinct()
        )
    write_corpus(df, output_path, keys, drop_copies=True)
