"""Write large numbers of small text files to a file system mounted on every executor.

Without native libraries, Hadoop spawns a ``chmod`` process for each file and directory on such a
mount, then moves them all into place from a single process at job commit. To avoid this overhead,
each task writes its files directly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, make_valid_utf8

# Hive-style ``key=value`` partition directory naming, as expected by Spark's readers.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_partition_folders(
    df: DataFrame, partition_cols: Sequence[str], root: str
) -> None:
    """Write ``value`` as text lines to ``key=value`` partition directories under an empty ``root``.

    Each Spark partition must be sorted by ``partition_cols``. Files are written atomically and
    named by Spark partition ID, so task retries are idempotent.
    """

    def escape(name: str) -> str:
        return PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for file_index, (values, group) in enumerate(
            groupby(rows, lambda row: row[:-1])
        ):
            segments = (
                f"{escape(key)}={escape(value or HIVE_DEFAULT_PARTITION)}"
                for key, value in zip(partition_cols, values)
            )
            partition_dir = os.path.join(root, *segments)
            file_name = f"part-{task_context.partitionId():05d}-{file_index}.txt"
            temp_path = f"{partition_dir}/.{file_name}.{task_context.taskAttemptId()}"
            os.makedirs(partition_dir, exist_ok=True)
            with open(temp_path, "wb") as file:
                file.writelines(row[-1] for row in group)
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        yield from ()

    key_cols = (
        make_valid_utf8(col(key).cast("string")).alias(key) for key in partition_cols
    )
    line_bytes = concat_ws("", "value", lit("\n")).cast("binary").alias("value")
    df.select(*key_cols, line_bytes).mapInArrow(
        write_partition, "nothing int"
    ).collect()
