"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.errors import OutputHoldsInputError

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        hadoop_path = self._hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        return self._path.toUri().toString()

    @property
    def mounted_path(self) -> str | None:
        """The OS path if this location is on a local or mounted disk, otherwise ``None``."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory contains the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        self._fs.create((self / SUCCESS_MARKER)._path, True).close()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[Location]:
        """List the entries in this directory that match ``pattern``, sorted by name."""
        matches = self._fs.listStatus(self._path, self._hadoop.fs.GlobFilter(pattern))
        return [
            self / name
            for name in sorted(match.getPath().getName() for match in matches)
        ]

    def parts(self) -> list[Location]:
        """List the Spark part files in this directory, sorted by partition ID."""
        return sorted(
            self.glob("part-*"), key=lambda part: int(part.name.split("-")[1])
        )

    def find_files(self, pattern: str) -> list[Location]:
        """Recursively find non-hidden files that match ``pattern`` under this path or glob.

        Names are filtered in the JVM. Only directories with subdirectories have all their visible
        entries traversed in Python.
        """
        fs = self._fs
        glob_filter = self._hadoop.fs.GlobFilter
        visible_filter = glob_filter("[!_.]*")
        pattern_filter = glob_filter(f"[!_.]{pattern}")
        pending = list(fs.globStatus(self._path) or [])
        matches = []
        while pending:
            status = pending.pop()
            path = status.getPath()
            if status.isDirectory():
                has_subdirs = fs.getContentSummary(path).getDirectoryCount() > 1
                pending += fs.listStatus(
                    path, visible_filter if has_subdirs else pattern_filter
                )
            elif pattern_filter.accept(path):
                matches.append(path.toString())
        return [Location(self._spark, path) for path in sorted(matches)]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing to a temporary file and renaming it."""
        temp_path = self._hadoop.fs.Path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def can_join_files(self) -> bool:
        """Return whether the file system supports block-level concatenation, as HDFS does."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def assemble(self, parts: list[Location]) -> None:
        """Create this file by concatenating the caller's newly written ``parts``, then delete them.

        No data is copied, so multiple non-empty parts require :meth:`can_join_files`.
        """
        non_empty_paths = [part._path for part in parts if part.size() > 0]
        if len(non_empty_paths) != 1:
            self._fs.create(self._path, False).close()
        elif not self._fs.rename(non_empty_paths[0], self._path):
            raise OSError(f"cannot rename a part to {self}")
        if len(non_empty_paths) > 1:
            sources = self._spark.sparkContext._gateway.new_array(
                self._hadoop.fs.Path, len(non_empty_paths)
            )
            sources[:] = non_empty_paths
            self._fs.concat(self._path, sources)
        for part in parts:
            part.discard()

    def discard(self) -> None:
        """Delete this path recursively. Use only for data created by the current job."""
        self._fs.delete(self._path, True)


def validate_no_overlap(
    spark: SparkSession, output: str, *inputs: DataFrame | str
) -> None:
    """Raise if overwriting ``output`` would delete an input path or a DataFrame's source file."""
    output_fs, output_path = _resolve(Location(spark, output).uri)
    for source in inputs:
        is_dataframe = isinstance(source, DataFrame)
        uris = source.inputFiles() if is_dataframe else [Location(spark, source).uri]
        for uri in uris:
            input_fs, input_path = _resolve(uri)
            if input_fs == output_fs and input_path.is_relative_to(output_path):
                raise OutputHoldsInputError(
                    f"the output path {output} holds the input {input_path}"
                )


def _resolve(uri: str) -> tuple[tuple[str, str], PurePosixPath]:
    parts = urlsplit(uri)
    path = unquote(parts.path)
    if parts.scheme == "file":
        path = os.path.realpath(path)
    return (parts.scheme, parts.netloc), PurePosixPath(path)
