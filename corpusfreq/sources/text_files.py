"""Read and write plain UTF-8 text files line by line.

A path is a file, a directory (read recursively), or a glob. LF, CR and CRLF each end a line, one
byte order mark (BOM) at the start of a file is dropped, and invalid UTF-8 bytes become U+FFFD.
Names that start with ``_`` or ``.`` are skipped. Files such as ``*.gz`` are decompressed only if
``decompress`` is set. Large files are split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    least,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from corpusfreq.operators.joins import join_runs
from corpusfreq.operators.ordering import Order, row_index_in_partition, with_position
from corpusfreq.scratch import materialize
from corpusfreq.session import changed_settings, shuffle_partitions
from corpusfreq.sources.file_scans import (
    NO_LOCAL_CHECKSUM_FILES,
    scan_files,
    scan_visible,
)
from corpusfreq.sources.mounted_folders import write_partition_folders
from corpusfreq.sources.storage import Location, validate_no_overlap
from corpusfreq.sources.tables import NO_SUCCESS_MARKER, empty_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
GLOB_CHARACTERS = frozenset("*?[{")
SINGLE_FILE_NAME = "result.txt"

# Spark pads part numbers to five digits, so file names would sort out of order above this limit.
MAX_PARTS = 100_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_POSITIONED_LINES_SCHEMA = "file_path string, _start bigint, _row bigint, text string"


def line_text() -> Column:
    """Return the ``value`` column of a text scan as ``text``, with invalid UTF-8 replaced."""
    return make_valid_utf8("value").alias("text")


def read_lines(spark: SparkSession, path: str, decompress: bool = False) -> DataFrame:
    """Read one row of ``text`` per line, in no particular order, which suffices for counting."""
    return scan_files(spark, "text", path, [line_text()], decompress).select("text")


def read_text_lines(
    spark: SparkSession, path: str, decompress: bool = False
) -> DataFrame:
    """Read each line as ``file_name``, ``line_no`` (1-based within the file) and ``text``.

    ``file_name`` is the path relative to the input directory, or to a glob's literal prefix.
    """
    return _read_numbered_lines(spark, path, ["file_path"], decompress)


def read_in_name_order(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``text``, numbering lines from 1 across all files in name order."""
    return _read_numbered_lines(spark, path, [], decompress=False).drop("file_name")


def read_grouped_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read the integer partition ``key`` and ``text`` from :func:`write_grouped_lines` output."""
    # Spark would launch one listing task per directory, which costs far more than the listing.
    with changed_settings(
        spark, {_LISTING_PARALLELISM_SETTING: 4 * spark.sparkContext.defaultParallelism}
    ):
        lines = scan_visible(spark.read.format("text"), path)
    partition_value = regexp_extract("file_path", rf"/{key}=(-?\d+)/[^/]+$", 1)
    return lines.select(partition_value.cast("bigint").alias(key), line_text())


def write_lines(
    df: DataFrame, text: Column, order: Order, path: str, drop_copies: bool = False
) -> None:
    """Overwrite ``path`` with part files that, read in name order, hold ``text`` in ``order``.

    The rows are shuffled once. ``drop_copies`` deduplicates them without an additional shuffle.
    """
    spark = df.sparkSession
    validate_no_overlap(spark, path, df)
    n_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    limit = (
        [MAX_PARTS]
        if max(int(n_initial or 0), shuffle_partitions(spark)) > MAX_PARTS
        else []
    )
    partitioned = df.repartitionByRange(*limit, *order)
    ordered = (
        partitioned.distinct() if drop_copies else partitioned
    ).sortWithinPartitions(*order)
    _text_writer(
        ordered.select(_preserve_leading_bom(text, row_index_in_partition() == 0))
    ).text(path)


def write_single_file(df: DataFrame, text: Column, order: Order, path: str) -> None:
    """Like :func:`write_lines`, but write a single ``result.txt``, then the success marker.

    The rows are sorted in parallel. On file systems that support concatenation, such as HDFS, they
    are also written in parallel. Otherwise one task streams the sorted partitions into the file.
    """
    spark = df.sparkSession
    output_dir = Location(df.sparkSession, path)
    validate_no_overlap(spark, path, df)
    lines = with_position(df, order, name="_line_no")
    line_no = col("_line_no")
    value = _preserve_leading_bom(text, line_no == 1)
    if not output_dir.can_join_files():
        order_error = raise_error("the sorted slices were read out of order")
        value = when(line_no == row_index_in_partition() + 1, value).otherwise(
            order_error
        )
        lines = lines.coalesce(1)
    _text_writer(lines.select(value)).options(**NO_SUCCESS_MARKER).text(path)
    (output_dir / SINGLE_FILE_NAME).assemble(output_dir.parts())
    output_dir.mark_complete()


def write_grouped_lines(
    df: DataFrame, text: Column, by: Sequence[str], line_no: Column, path: str
) -> None:
    """Overwrite ``path`` with one ``key=value`` directory per group, each like :func:`write_lines`.

    ``line_no`` is the 1-based line number within the group. The success marker is written last.
    """
    spark = df.sparkSession
    validate_no_overlap(spark, path, df)
    lines = df.select(*by, line_no.alias("_place"), text.alias("_text"))
    # Writing many directories is slow even with few rows, so use many tasks and prevent coalescing.
    n_tasks = min(
        max(shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism),
        MAX_PARTS,
    )
    ordered = lines.repartitionByRange(n_tasks, *by, "_place").sortWithinPartitions(
        *by, "_place"
    )
    is_first_line = (row_index_in_partition() == 0) | (col("_place") == 1)
    output_df = ordered.select(*by, _preserve_leading_bom(col("_text"), is_first_line))
    output_dir = Location(spark, path)
    if output_dir.mounted_path is None:
        _text_writer(output_df).partitionBy(*by).text(path)
        return
    _text_writer(output_df.limit(0)).options(**NO_SUCCESS_MARKER).partitionBy(*by).text(
        path
    )
    write_partition_folders(output_df, by, output_dir.mounted_path)
    output_dir.mark_complete()


def write_corpus(
    lines: DataFrame, path: str, order: Order = ("line_no",), drop_copies: bool = False
) -> None:
    """Write one line per row of ``text``. Nulls become empty lines, and CR and LF become spaces."""
    text = regexp_replace(coalesce("text", lit("")), r"[\r\n]", " ")
    write_lines(lines, text, order, path, drop_copies)


def _read_numbered_lines(
    spark: SparkSession, path: str, restart_by: Sequence[str], decompress: bool
) -> DataFrame:
    """Read lines and number them within each split, offset by the line count of earlier splits.

    A first pass computes the offsets, so only one row per split is materialized and the text is
    never sorted.
    """
    split_keys = ["file_path", "_start"]
    columns = [col("_metadata.file_block_start"), row_index_in_partition(), line_text()]
    scan = scan_files(
        _create_fixed_split_session(spark), "text", path, columns, decompress
    )
    # The union adds no rows; it rebinds the scan to the caller's session.
    lines = empty_table(spark, _POSITIONED_LINES_SCHEMA).limit(0).union(scan)
    row_ranges = lines.groupBy(*split_keys).agg(
        F.min("_row").alias("_first"), F.max("_row").alias("_last")
    )
    n_lines = col("_last") - col("_first") + 1
    last_line_no = F.sum(n_lines).over(
        Window.partitionBy(*restart_by).orderBy(*split_keys)
    )
    split_offsets = row_ranges.withColumns(
        {
            "_shift": last_line_no - col("_last"),
            "file_name": _relative_file_path(Location(spark, path)),
        }
    )
    return join_runs(lines, materialize(split_offsets), split_keys).select(
        "file_name", (col("_row") + col("_shift")).alias("line_no"), "text"
    )


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session whose scans use the same file splits for every action.

    Otherwise the splits depend on the settings and the number of cores when the action runs.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for key, value in spark.conf.getAll.items():
        # Keys outside the "spark." namespace are file system settings.
        if key.startswith("spark.sql.files.") or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def _relative_file_path(source: Location) -> Column:
    """Return the decoded ``file_path`` URI relative to the literal prefix of ``source``.

    The result always includes at least the last path segment.
    """
    segments = split("file_path", "/")
    prefix = list(takewhile(GLOB_CHARACTERS.isdisjoint, str(source).split("/")))
    start = least(lit(len(prefix) + 1), array_size(segments))
    encoded = array_join(F.slice(segments, start, array_size(segments)), "/")
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _preserve_leading_bom(text: Column, is_first_line: Column) -> Column:
    """Prepend an extra BOM if a file's first line starts with U+FEFF, since readers strip one."""
    needs_extra_bom = is_first_line & text.startswith(BYTE_ORDER_MARK)
    prefix = when(needs_extra_bom, BYTE_ORDER_MARK).otherwise("")
    return concat(prefix, text).alias("value")


def _text_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a full overwrite with one file per task, overriding session defaults."""
    writer = df.write.mode("overwrite").options(**NO_LOCAL_CHECKSUM_FILES)
    return writer.options(partitionOverwriteMode="STATIC", maxRecordsPerFile=0)
