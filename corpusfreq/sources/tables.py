"""Read the known Parquet input tables from a data directory and write job output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from corpusfreq.errors import SchemaError
from corpusfreq.sources.storage import Location, validate_no_overlap

SCHEMAS = {
    "corpus_lines": (
        "file_id bigint, line_no bigint, text string, written_at timestamp, received_at timestamp"
    ),
    "corpus_files": "file_id bigint, folder string, file_name string, genre string",
    "file_revisions": (
        "revision_id bigint, file_id bigint, revised_at timestamp, deleted boolean, text string"
    ),
    "raw_files": "file_name string, content binary",
    "documents": "doc_id bigint, text string, lang string",
    "count_lines": "run_id bigint, side string, line_no bigint, text string",
    "shard_counts": "shard_id bigint, word string, cnt bigint, counted_at timestamp",
    "count_buckets": "tally_id bigint, cnt bigint, words array<string>",
    "vocabulary": "word string, is_stop boolean",
    "recipes": "recipe_id bigint, stems array<string>, min_total bigint, line_width int",
    "plan_counts": "plan_id bigint, word string, cnt bigint",
    "token_sequences": "sequence_id bigint, pos bigint, word string",
}

TINY_TABLE_BYTES = 16 << 20
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if its scan would leave most of them idle.

    Parquet splits only at row group boundaries, so a small file would be tokenized by a single
    task. A table with enough row groups is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= cores:
        return df
    is_tiny = (
        sum(Location.of_uri(spark, uri).size() for uri in files) < TINY_TABLE_BYTES
    )
    if is_tiny or df.select(spark_partition_id()).distinct().count() <= cores / 2:
        return df.repartition(cores)
    return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL ``schema``."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL ``schema``, or raise if one is missing or has the wrong type."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(df.dtypes)
    for name, dtype in expected.items():
        if actual.get(name) != dtype:
            raise SchemaError(
                f"column {name} must be {dtype}, but is {actual.get(name, 'absent')}"
            )
    return df.select(*expected)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads it back.

    If ``order`` is given, the rows are range-partitioned and sorted first. The number of tasks
    writing each partition directory then scales with its size, and lookups can use Parquet
    statistics to skip most of the data.
    """
    spark = df.sparkSession
    validate_no_overlap(spark, path, df)
    output_df = df.orderBy(*partition_by, *order) if order else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "STATIC"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def reset_output_dirs(spark: SparkSession, *paths: str) -> None:
    """Overwrite related output directories with empty ones that have no success marker.

    This prevents an interrupted run from leaving a mix of stale and new results.
    """
    for path in paths:
        writer = empty_table(spark, "value string").write.mode("overwrite")
        writer.options(**NO_SUCCESS_MARKER).text(path)
