"""Stream files from a watched directory into a store, applying each micro-batch exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from corpusfreq.sources.file_scans import scan_visible
from corpusfreq.sources.storage import Location
from corpusfreq.sources.store import Change, Store
from corpusfreq.sources.tables import SCHEMAS
from corpusfreq.sources.text_files import line_text

# State grows with the vocabulary or line count, so keep it in RocksDB rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
UNBOUNDED_DURATION = "36500d"

Update = Callable[[DataFrame, Store, Change], None]


@dataclass(frozen=True)
class Feed:
    """Input, output, checkpoint and trigger settings for a streaming job.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes the available files and
    then stops. In either mode, restarting with the same paths resumes from the checkpoint. For a
    stateful job, ``state_partitions`` is fixed on the first run and defaults to the session's
    shuffle partition count.
    """

    watched_folder: str
    output_path: str
    progress_path: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream incoming Parquet files with the declared schema of the table ``name``."""
        return self._reader(spark).schema(SCHEMAS[name]).parquet(self.watched_folder)

    def read_text(self, spark: SparkSession) -> DataFrame:
        """Stream incoming text files as one row of ``text`` per line.

        Files such as ``*.gz`` are decompressed. ``*._COPYING_`` files are ignored until renamed.
        """
        reader = self._reader(spark).format("text")
        return scan_visible(reader, self.watched_folder).select(line_text())

    def start(
        self, stream: DataFrame, process_batch: Update, stateful: bool = False
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` for each batch not yet committed to the store.

        Spark replays an interrupted batch on restart. ``process_batch`` must commit its change
        last, so that a replay of an already committed batch can be detected and skipped.
        """

        def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            store = Store(spark, self.output_path)
            change = Change(self._stream_id(spark), batch_id)
            has_gap = batch_id > 0 and not store.has_applied(
                Change(change.source, batch_id - 1)
            )
            if has_gap or store.sources - {change.source}:
                raise ValueError(
                    f"{self.output_path} was not written with {self.progress_path}"
                )
            with _materialize_batch(batch) if stateful else nullcontext():
                if not store.has_applied(change):
                    process_batch(batch, store, change)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(apply_batch_once)
            .trigger(**trigger)
        )
        settings = self._state_settings(stream.sparkSession) if stateful else {}
        with _temporary_settings(stream.sparkSession, settings):
            return writer.option("checkpointLocation", self.progress_path).start()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark silently skips a file that is a week older than the newest one.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=UNBOUNDED_DURATION
        )

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _stream_id(self, spark: SparkSession) -> str:
        """Return the query ID that Spark assigned when it created the checkpoint."""
        return json.loads(
            (Location(spark, self.progress_path) / "metadata").read_text()
        )["id"]


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[None]:
    """Fully evaluate and cache a batch, so the state store advances even on a skipped replay."""
    try:
        batch.persist().write.format("noop").mode("append").save()
        yield
    finally:
        batch.unpersist()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Override settings while a streaming query clones the session, then restore them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
