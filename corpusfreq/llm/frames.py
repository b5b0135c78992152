"""Spark helpers shared by the operators: Arrow UDFs, checkpointing and document keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from corpusfreq.llm.arrays import chunks
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")
BATCH_BYTES = 6 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, where they cannot spill to disk.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def apply_text_udf(
    function: Callable[[pa.Array], Sequence], return_type: str, text: Column | str
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF.

    The function must return one value of DDL type ``return_type`` per text. It receives chunks of
    bounded size, with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(texts[row_slice]), arrow_type)
            for row_slice in chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    apply.__name__ = function.__name__
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(sanitize_text(text))


def map_chunks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Map row chunks, bounded by the byte size of ``column``, to the columns of ``schema``."""
    output_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch[column]):
                yield pa.RecordBatch.from_pydict(
                    function(batch[row_slice]), output_schema
                )

    apply.__name__ = function.__name__
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def sanitize_text(text: Column | str = "text") -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately clean up its upstream shuffle files.

    Otherwise a shuffled copy of the corpus stays on the executors' disks until the next garbage
    collection, adding to the disk usage of later stages.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify documents despite duplicate or null IDs."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def drop_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``DOCUMENT_KEY``, preserving all columns."""
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    excluded_keys = materialize(excluded_docs.select(*DOCUMENT_KEY).distinct())
    return join_lookup(keyed_docs, excluded_keys, DOCUMENT_KEY, "anti").select("row.*")
