"""Versioned Parquet tables with atomic, exactly-once updates.

Plain Parquet has no transactions, so data files are immutable. Each update is written to new
directories and committed by publishing a small versioned manifest that references them. The
manifest also records the applied changes so that replays can be detected. A failure at any point
leaves the previous version readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from corpusfreq.sources.storage import Location
from corpusfreq.sources.tables import write_table


class Change(NamedTuple):
    """Idempotency key for an update: a load name, or a stream name and batch ID."""

    source: str
    number: int = 0


class Store:
    """A snapshot of the named tables under a path, opened at the latest version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self.version = self._newest_version()
        self._state = {"tables": {}, "applied": {}}
        if self.version:
            self._state = json.loads(self._manifest(self.version).read_text())

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    @property
    def sources(self) -> set[str]:
        """The names of the loads and streams that have committed to this store."""
        return set(self._state["applied"])

    def has_applied(self, change: Change) -> bool:
        return self._state["applied"].get(change.source, -1) >= change.number

    def read(self, *names: str) -> DataFrame:
        """Read the union of the named tables (all by default). They must share a schema."""
        if not self.tables:
            raise FileNotFoundError(f"nothing is stored at {self._root} yet")
        entries = [self._state["tables"][name] for name in names or self.tables]
        reader = self._spark.read.schema(StructType.fromJson(entries[0]["schema"]))
        return reader.parquet(*(f"{self._root}/{entry['folder']}" for entry in entries))

    def size_of(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return (self._root / self._state["tables"][name]["folder"]).size()

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        change: Change | None = None,
        drop: Iterable[str] = (),
    ) -> None:
        """Atomically add or replace ``tables``, remove those in ``drop`` and record ``change``."""
        entries = {}
        for name, df in tables.items():
            folder = self._new_folder()
            df.write.parquet(f"{self._root}/{folder}")
            entries[name] = {"folder": folder, "schema": df.schema.jsonValue()}
        self._publish(entries, change, drop)

    def commit_split(
        self, df: DataFrame, partition_col: str, sort_col: str, change: Change
    ) -> None:
        """Like :meth:`commit`, with one table per value of a date or integer ``partition_col``."""
        folder = self._new_folder()
        keyed_df = df.withColumn("part", col(partition_col))
        write_table(keyed_df, f"{self._root}/{folder}", ["part"], [sort_col])
        names = (
            part.name.removeprefix("part=")
            for part in (self._root / folder).glob("part=*")
        )
        schema = df.schema.jsonValue()
        entries = {
            name: {"folder": f"{folder}/part={name}", "schema": schema}
            for name in names
        }
        self._publish(entries, change, ())

    def set_aside(self, name: str, df: DataFrame, change: Change) -> None:
        """Append ``df`` to a side output, idempotently per change. Call this before committing.

        A side output is a plain Parquet directory with one subdirectory per change.
        """
        source_id = uuid.uuid5(uuid.NAMESPACE_OID, change.source).hex
        folder = self._root / name / f"{source_id}-{change.number:010d}"
        if not folder.is_complete():
            df.write.mode("overwrite").parquet(str(folder))

    def read_aside(self, name: str) -> DataFrame:
        """Read all rows of a side output."""
        return self._spark.read.parquet(
            str(self._root / name), recursiveFileLookup=True
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories left by older versions and aborted updates.

        Deletion is left to the owner's retention job, as readers may still use an older version.
        """
        referenced = {
            entry["folder"].split("/")[1] for entry in self._state["tables"].values()
        }
        folders = (self._root / "data").glob("*") if self.version else []
        # Skip directories for the next version, which may belong to an in-progress update.
        candidates = [
            folder
            for folder in folders
            if int(folder.name.split("-")[0]) <= self.version
        ]
        return [str(folder) for folder in candidates if folder.name not in referenced]

    def _publish(
        self, entries: dict, change: Change | None, drop: Iterable[str]
    ) -> None:
        dropped = set(drop)
        retained = {
            name: entry
            for name, entry in self._state["tables"].items()
            if name not in dropped
        }
        newly_applied = {change.source: change.number} if change else {}
        state = {
            "tables": retained | entries,
            "applied": self._state["applied"] | newly_applied,
        }
        self._manifest(self.version + 1).publish_text(json.dumps(state))
        self._state, self.version = state, self.version + 1

    def _new_folder(self) -> str:
        return f"data/{self.version + 1:010d}-{uuid.uuid4().hex}"

    def _manifest(self, version: int) -> Location:
        return self._root / f"versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are contiguous, so an exponential search avoids listing the full history.
        """
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._manifest(n).exists()
        )
