"""Recursive file scans that bypass Spark's special handling of file and directory names.

By default, partition discovery ignores files next to a ``key=value`` subdirectory, files ending in
``._COPYING_`` are skipped, and files ending in ``.gz`` are decompressed. These scans instead read
every file under the path, unless its name or a parent directory's starts with ``_`` or ``.``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from corpusfreq.sources.storage import Location

log = logging.getLogger(__name__)

# Hadoop's local file system pairs each file with a hidden .crc checksum file. This doubles the
# cost of small files and fails for file names that contain a colon.
NO_LOCAL_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# File extensions that Spark treats specially, written to be valid as both globs and regexes.
COMPRESSED_EXTENSIONS = (
    "gz bz2 deflate lz4 snappy zst [gG][zZ][iI][pP] [zZ][sS][tT][dD]".split()
)
IN_PROGRESS_SUFFIX = "_COPYING_"


def scan_visible(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Recursively scan non-hidden files without partition discovery, adding ``file_path``.

    Supports both batch and streaming readers.
    """
    df = reader.options(recursiveFileLookup=True, **NO_LOCAL_CHECKSUM_FILES).load(path)
    # Spark filters out most hidden files itself, but not names like _a=b.
    visible_df = df.filter(~col("_metadata.file_name").rlike(r"\A[_.]"))
    return visible_df.withColumn("file_path", col("_metadata.file_path"))


def scan_files(
    spark: SparkSession,
    file_format: str,
    path: str,
    columns: Sequence[Column],
    decompress: bool = False,
) -> DataFrame:
    """Read all non-hidden files as ``file_format`` and return ``file_path`` and ``columns``.

    Files that Spark would misread because of their extension are read through ViewFS mounts with
    extensionless names.
    """
    extensions = [IN_PROGRESS_SUFFIX, *([] if decompress else COMPRESSED_EXTENSIONS)]
    has_special_extension = col("_metadata.file_name").rlike(
        rf"\.({'|'.join(extensions)})\z"
    )
    df = scan_visible(spark.read.format(file_format), path).filter(
        ~has_special_extension
    )
    df = df.select("file_path", *columns)
    files_to_mount = Location(spark, path).find_files(f"*.{{{','.join(extensions)}}}")
    if not files_to_mount:
        return df
    log.warning(
        "reading %d files such as %s as they are, despite their names",
        len(files_to_mount),
        files_to_mount[0],
    )
    mount_options = {
        f"fs.viewfs.mounttable.plain.link./{n}": file.uri
        for n, file in enumerate(files_to_mount)
    }
    reader = (
        spark.read.format(file_format)
        .options(**mount_options)
        .option("fs.viewfs.impl.disable.cache", True)
    )
    mounted_df = scan_visible(
        reader, [f"viewfs://plain/{n}" for n in range(len(files_to_mount))]
    )
    original_path = lit([file.uri for file in files_to_mount])[
        col("_metadata.file_name").cast("int")
    ]
    return df.union(mounted_df.select(original_path, *columns))
