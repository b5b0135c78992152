"""Helpers for building and inspecting small DataFrames, and pure-Python reference tokenizers."""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema: str, data: Iterable[tuple]) -> pa.Table:
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in data], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, data))


def make_text_df(spark: SparkSession, *lines: str | None) -> DataFrame:
    return make_df(spark, "text string", [(line,) for line in lines])


def make_counts_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    return make_df(spark, "word string, cnt bigint", counts.items())


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(data: Iterable[tuple]) -> list[tuple]:
    return sorted(data, key=lambda row: [(value is not None, value) for value in row])


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_output_text(output_dir: Path) -> str:
    """Concatenate the non-hidden files in a directory, in name order."""
    files = sorted(path for path in output_dir.iterdir() if path.name[0] not in "._")
    return b"".join(path.read_bytes() for path in files).decode()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plans of queries run in the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    before, plans = iter_executions(), []
    baseline_id = before.next().executionId() if before.hasNext() else -1
    yield plans
    after = iter_executions()
    while after.hasNext() and (execution := after.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())


@contextmanager
def stage_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numCompletedTasks for stage in stages if stage]


def count_column_shuffles(column: str, plans: list[str]) -> int:
    """Count the exchanges that shuffled ``column`` in plans from :func:`executed_plans`."""
    total = 0
    for plan in plans:
        executed_ids = re.findall(
            r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
        )
        matching_ids = re.findall(rf"\((\d+)\) Exchange\nInput .*\b{column}#", plan)
        total += len(set(executed_ids) & set(matching_ids))
    return total


def is_checkpointed(column: str, plans: list[str]) -> bool:
    """Return whether any plan from :func:`executed_plans` read ``column`` from a checkpoint."""
    return any(
        re.search(rf"Scan ExistingRDD.*\nOutput .*\b{column}#", plan) for plan in plans
    )


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(**offset)


def raw_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def tokenize_on_spaces(text: str | None) -> list[str]:
    return re.findall(r"[^ \n\r]+", text or "")


def words(text: str | None) -> list[str]:
    def is_letter_or_digit(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "Nd"))

    stripped = (
        "".join(filter(is_letter_or_digit, token)) for token in raw_tokens(text)
    )
    return [token.lower() for token in stripped if token]


def decode_lines(content: bytes) -> list[str]:
    lines = re.split(
        r"\r\n|\r|\n", content.decode("utf-8", "replace").removeprefix(BOM)
    )
    return lines if lines[-1] else lines[:-1]


def count_corpus_words(
    data_dir: str, tokenize: Callable[[str | None], list[str]]
) -> Counter:
    return Counter(
        word
        for row in read_records(data_dir, "corpus_lines")
        for word in tokenize(row["text"])
    )


def rank_counts(counts: Mapping[str, int]) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))


def format_ranked_counts(counts: Mapping[str, int]) -> str:
    return "".join(f"{word}\t{cnt}\n" for word, cnt in rank_counts(counts))
