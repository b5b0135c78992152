"""Two-stage normalized word count that can resume after stage one without rereading the input."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from corpusfreq.functions.count_lines import format_count_line
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.counting import count_text
from corpusfreq.sources.count_files import read_counts, write_counts
from corpusfreq.sources.file_scans import scan_files
from corpusfreq.sources.storage import Location, validate_no_overlap
from corpusfreq.sources.text_files import read_lines, write_lines


class StagedCount:
    """A word count run that can be resumed across restarts until its output is written.

    Intermediate counts are saved in a hidden staging directory next to the output, where a later
    process can find them. The directory name is derived from the output path and the input files'
    names, sizes and modification times, so stale counts are not reused if the input changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        decompress: bool = False,
    ) -> None:
        self._spark = spark
        self._output_path = output_path
        self._lines = read_lines(spark, input_path, decompress)
        validate_no_overlap(spark, output_path, input_path, self._lines)
        output = Location(spark, output_path)
        run_key = json.dumps(
            [str(output), decompress, _fingerprint_listing(spark, input_path)]
        )
        run_id = uuid.uuid5(uuid.NAMESPACE_URL, run_key).hex
        self._own_folder = output / f"../.staged-count-{run_id}"
        self.saved_counts = self._own_folder / "counts"

    def run(self) -> None:
        """Run both stages, skipping the first if it has already completed."""
        self.save_counts()
        self.rank_saved_counts()

    def save_counts(self) -> bool:
        """Stage one: save the counts sorted by word. Return False if they were already saved."""
        if self.saved_counts.is_complete():
            return False
        counts = count_text(self._lines, Tokenizer.NORMALIZED)
        write_lines(counts, format_count_line(), ["word"], str(self.saved_counts))
        self.saved_counts.mark_complete()
        return True

    def rank_saved_counts(self) -> None:
        """Stage two: validate and rank the saved counts, then delete the staging directory."""
        if not self.saved_counts.is_complete():
            raise RuntimeError("the counts have not been saved yet")
        write_counts(
            read_counts(self._spark, str(self.saved_counts)), self._output_path
        )
        self._own_folder.discard()


def _fingerprint_listing(spark: SparkSession, path: str) -> list[int | None]:
    """Return the file count and a metadata hash. Content is not selected, so no file is opened."""
    files = scan_files(
        spark, "binaryFile", path, [col("length"), col("modificationTime")]
    )
    digest = bit_xor(xxhash64(*files.columns))
    return list(files.agg(count("*"), digest).first())
