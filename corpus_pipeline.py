"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Null and empty texts pass every filter unchanged and are
packed as a single end-of-document token; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.llm.decontamination import drop_contaminated
from corpusfreq.llm.jaccard import drop_near_duplicates
from corpusfreq.llm.packing import pack_documents
from corpusfreq.llm.pii import redact_pii
from corpusfreq.llm.tables import load, read_training_labels
from corpusfreq.llm.toxicity import drop_toxic
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources.storage import Location
from corpusfreq.sources.tables import repartition_small_scan, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet to ``output/<stage>``, by default in a new directory under
    ``spark.checkpoint.dir``. Pass the ``output`` of an interrupted run on the same data to resume
    after its completed stages.
    """
    output = output or new_scratch_path(spark, "pipeline")
    docs = load(spark, sf_dir, "documents")
    is_resuming = True
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        is_resuming = is_resuming and Location(spark, stage_path).is_complete()
        if is_resuming:
            docs = spark.read.parquet(stage_path)
        else:
            docs = write_table(
                stage(spark, repartition_small_scan(docs), sf_dir), stage_path
            )
    return docs
