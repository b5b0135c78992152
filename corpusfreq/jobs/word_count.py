"""Jobs that compute ranked word counts from text files, or per group from a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    lit,
    regexp_replace,
    sha2,
    when,
)

from corpusfreq.errors import SchemaError
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.ordering import rank_counts
from corpusfreq.sources.count_files import write_counts
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import require_columns, write_table
from corpusfreq.sources.text_files import read_lines

RESERVED_COLUMNS = ("word", "cnt", "rnk", "list")


def count_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
    single_file: bool = False,
    decompress: bool = False,
) -> None:
    """Count words in a file, directory or glob and overwrite ``output_path`` with ranked counts.

    Runs as a single Spark plan with two shuffles, both over distinct words only.
    """
    validate_no_overlap(spark, output_path, input_path)
    lines = read_lines(spark, input_path, decompress)
    write_counts(count_text(lines, tokenizer), output_path, single_file)


def count_column(
    df: DataFrame,
    text_column: str,
    group_column: str,
    output_path: str,
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
) -> DataFrame:
    """Write ranked word counts for each value of ``group_column``, one partition per value.

    The group column is kept in the data files; use :func:`read_group` to read one partition.
    ``group_column`` must differ from ``text_column`` and the ``RESERVED_COLUMNS``.
    """
    require_columns(df, f"`{text_column}` string")
    if group_column not in df.columns:
        raise SchemaError(f"column {group_column} is absent")
    if group_column.lower() in (*RESERVED_COLUMNS, text_column.lower()):
        raise SchemaError(f"the group column cannot be named {group_column}")
    validate_no_overlap(df.sparkSession, output_path, df)
    texts = df.select(f"`{group_column}`", f"`{text_column}`").toDF("group", "text")
    ranked = rank_counts(count_text(texts, tokenizer, ["group"]), ["group"])
    output = ranked.withColumn("list", _encode_partition_value(col("group")))
    output = output.withColumnRenamed("group", group_column)
    return write_table(output, output_path, ["list"], ["rnk"]).drop("list")


def read_group(spark: SparkSession, path: str, value: object) -> DataFrame:
    """Read the partition that :func:`count_column` wrote for ``value``, which may be ``None``."""
    partition_value = (
        spark.range(1).select(_encode_partition_value(lit(value))).first()[0]
    )
    return spark.read.parquet(f"{path}/list={partition_value}")


def store_file_counts(lines: DataFrame, output_path: str) -> DataFrame:
    """Write ranked normalized counts per file, so any subset can be aggregated without the text."""
    validate_no_overlap(lines.sparkSession, output_path, lines)
    counts = count_text(lines, Tokenizer.NORMALIZED, ["file_id"])
    return write_table(rank_counts(counts, ["file_id"]), output_path)


def _encode_partition_value(group: Column) -> Column:
    """Keep short, path-safe values as is and encode other non-null values as ``<slug>_<hash>``."""
    value = group.cast("string")
    slug = left(regexp_replace(value, "[^A-Za-z0-9]+", "-"), lit(20))
    hashed_value = concat(slug, lit("_"), sha2(value, 256))
    safe_value = when(value.rlike(r"\A[a-z0-9.-]{1,60}\z"), value)
    return coalesce(safe_value, hashed_value, lit("no_value"))
