"""Test streaming jobs with three single-file micro-batches, failing before and after a commit."""

import os
import re
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from corpusfreq.sources.running_table import IncrementalTable
from corpusfreq.sources.store import Change, Store
from corpusfreq.sources.tables import SCHEMAS
from corpusfreq.streaming import counts, vocabulary, windows
from corpusfreq.streaming.feed import STATE_DEFAULTS, Feed
from tests.helpers import (
    arrow_table,
    at,
    make_counts_df,
    executed_plans,
    make_df,
    raw_tokens,
    rows,
)
from tests.made_up_tables import INT64_MAX

DUPLICATE_EVENT = (1, 2, "the Cat the", at(hours=7), at(hours=8))
NULL_TIMESTAMP_EVENT = (2, 1, "dog", None, at())
VERY_LATE_EVENT = (1, 1, "cat, bird", at(hours=5, minutes=59), at(days=6))
BATCHES = [
    [DUPLICATE_EVENT, DUPLICATE_EVENT],
    [NULL_TIMESTAMP_EVENT, VERY_LATE_EVENT],
    [
        DUPLICATE_EVENT,
        (3, 1, "dog dog", at(hours=7), at(hours=6)),
        (3, 2, None, at(hours=12), at()),
    ],
]


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "in").mkdir()
    paths = (str(tmp_path / name) for name in ("in", "out", "progress"))
    return Feed(*paths, files_per_batch=1, state_partitions=2)


def run_with_restarts(
    spark, feed, start_query, batches=BATCHES, table_name="corpus_lines"
):
    """Fail the second batch before its commit, fail its replay after the commit, then resume."""
    for batch_id, batch in enumerate(batches):
        path = f"{feed.watched_folder}/{batch_id}.parquet"
        pq.write_table(arrow_table(SCHEMAS[table_name], batch), path)
        os.utime(path, (batch_id + 1, batch_id + 1))
    original_commit = Store.commit
    for fail_after_commit in (False, True):

        def fail_second_batch(
            store, tables, change, drop=(), fail_after_commit=fail_after_commit
        ):
            if change.number == 0 or fail_after_commit:
                original_commit(store, tables, change, drop)
            if change.number == 1:
                raise InterruptedError

        with patch.object(Store, "commit", fail_second_batch):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query(spark, feed).awaitTermination()
        assert Store(spark, feed.output_path).version == 1 + fail_after_commit
    start_query(spark, feed).awaitTermination()
    store = Store(spark, feed.output_path)
    assert store.version == len(batches)
    return store


def test_word_count(spark, feed):
    run_with_restarts(spark, feed, counts.start_word_count)
    expected = Counter(
        token for batch in BATCHES for row in batch for token in raw_tokens(row[2])
    )
    assert dict(rows(counts.read_word_count(spark, feed.output_path))) == expected


def test_duplicate_lines_are_counted_once(spark, feed):
    run_with_restarts(spark, feed, counts.start_count_lines_once)
    actual = rows(counts.read_count_lines_once(spark, feed.output_path))
    assert actual == [("bird", 1, 1), ("cat", 2, 2), ("dog", 3, 2), ("the", 2, 1)]


def test_deduplication_uses_state_store(spark, feed):
    store = run_with_restarts(spark, feed, counts.start_count_lines_once)
    assert len(list(Path(feed.progress_path).glob("state/0/*/3.changelog"))) == 2
    assert store.tables == counts.LINE_COUNTS.levels(store)


def test_deduplicates_at_bitmap_boundaries_without_python_udfs(spark, feed):
    line_nos = [[0, 63, -1, 2**62], [64, 63, -64, -65], [0, 1, -1, 127, -65, 2**62]]
    batches = [
        [(1, line_no, "word", None, at()) for line_no in batch] for batch in line_nos
    ]
    with executed_plans(spark) as plans:
        run_with_restarts(spark, feed, counts.start_count_lines_once, batches)
    assert rows(counts.read_count_lines_once(spark, feed.output_path)) == [
        ("word", 9, 9)
    ]
    assert not re.search("Python|Arrow|Pandas", " ".join(plans))


def test_merge_count_files_quarantines_malformed_lines(spark, feed):
    batches = [
        [(1, "baseline", 1, f"a {INT64_MAX} b 0")],
        [(1, "baseline", 2, f"a {INT64_MAX}"), (1, "baseline", 3, "b 1 c")],
        [(2, "baseline", 1, f"a -{INT64_MAX}"), (2, "candidate", 1, "a -1")],
    ]
    store = run_with_restarts(
        spark, feed, counts.start_merge_count_files, batches, "count_lines"
    )
    assert rows(counts.read_merge_count_files(spark, feed.output_path)) == [
        ("baseline", "a", INT64_MAX, 3),
        ("baseline", "b", 0, 1),
        ("candidate", "a", -1, 1),
    ]
    assert rows(store.read_aside("quarantine")) == [
        (*batches[1][1], "count is missing")
    ]


def test_late_lines_update_window_counts(spark, feed):
    store = run_with_restarts(spark, feed, windows.start_window_counts)
    actual = rows(
        windows.read_window_counts(spark, feed.output_path).where("word = 'cat'")
    )
    assert actual == [
        (at(hours=-6), "cat", 1),
        (at(), "cat", 4),
        (at(hours=6), "cat", 3),
    ]
    assert rows(store.read_aside("quarantine")) == [NULL_TIMESTAMP_EVENT]


def test_late_lines_are_routed_to_side_output(spark, feed):
    store = run_with_restarts(spark, feed, windows.start_late_lines)
    assert rows(windows.read_late_lines(spark, feed.output_path)) == [
        (at(hours=5), 0, 0, 1, 2),
        (at(hours=7), 4, 11, 0, 0),
        (at(hours=12), 1, 0, 0, 0),
    ]
    assert rows(store.read_aside("late")) == [VERY_LATE_EVENT]
    assert rows(store.read_aside("quarantine")) == [NULL_TIMESTAMP_EVENT]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_word_can_enter_top_k_in_later_batch(spark, feed, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    start_query = partial(
        vocabulary.start_top_words,
        files=make_df(spark, "file_id bigint, folder string", [(1, "depot")]),
        dictionary=make_df(
            spark, "word string, is_stop boolean", [("the", True), ("slow", None)]
        ),
        k=1,
    )
    texts = [
        [(1, "the the the fast fast slow"), (9, "stray")],
        [(1, "slow")],
        [(1, "the slow")],
    ]
    batches = [
        [(file_id, 1, text, None, at()) for file_id, text in batch] for batch in texts
    ]
    run_with_restarts(spark, feed, start_query, batches)
    actual = rows(vocabulary.read_top_words(spark, feed.output_path))
    assert actual == [(None, "stray", 1, 1), ("depot", "slow", 3, 1)]


def test_new_words_are_emitted_once_and_updated_by_late_data(spark, feed):
    store = run_with_restarts(spark, feed, vocabulary.start_new_words)
    earliest_ts = VERY_LATE_EVENT[3]
    assert rows(vocabulary.read_new_words(spark, feed.output_path)) == [
        ("bird", earliest_ts, 1, 1, earliest_ts),
        ("cat", earliest_ts, 1, 1, at(hours=7)),
        ("dog", at(hours=7), 3, 1, at(hours=7)),
        ("the", at(hours=7), 1, 2, at(hours=7)),
    ]
    emitted_words = [word for word, *_ in rows(store.read_aside("new_words"))]
    assert emitted_words == ["bird", "cat", "dog", "the"]
    assert len(list(Path(feed.progress_path).glob("state/0/*/3.changelog"))) == 2
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reads_all_files_when_subdirectory_looks_like_partition(spark, feed):
    Path(feed.watched_folder, "year=2024").mkdir()
    Path(feed.watched_folder, "year=2024", "b.txt").write_text("sub")
    Path(feed.watched_folder, "a.txt").write_text("top top")
    counts.start_word_count(
        spark, replace(feed, files_per_batch=9), True
    ).awaitTermination()
    assert rows(counts.read_word_count(spark, feed.output_path)) == [
        ("sub", 1),
        ("top", 2),
    ]


def test_live_stream_ingests_text_files_of_any_age(spark, feed, tmp_path):
    live_job = replace(feed, interval="100 milliseconds")
    query = counts.start_word_count(spark, live_job, plain_text=True)
    try:
        for file_no, mtime in [(1, at()), (2, at(days=-400))]:
            (tmp_path / "draft").write_text("a\r\nb a")
            os.utime(tmp_path / "draft", (mtime.timestamp(), mtime.timestamp()))
            (tmp_path / "draft").rename(Path(feed.watched_folder, f"{file_no}.txt"))
            query.processAllAvailable()
            actual = rows(counts.read_word_count(spark, feed.output_path))
            assert actual == [("a", 2 * file_no), ("b", file_no)]
    finally:
        query.stop()


@pytest.mark.parametrize("lost", ["progress_path", "output_path"])
def test_rejects_mismatched_checkpoint_and_output(spark, feed, tmp_path, lost):
    Path(feed.watched_folder, "first.txt").write_text("a")
    counts.start_word_count(spark, feed, plain_text=True).awaitTermination()
    Path(feed.watched_folder, "second.txt").write_text("b")
    mismatched_job = replace(feed, **{lost: str(tmp_path / "other")})
    with pytest.raises(StreamingQueryException, match="was not written with"):
        counts.start_word_count(
            spark, mismatched_job, plain_text=True
        ).awaitTermination()


def test_incremental_table_compacts_levels(spark, tmp_path):
    table = IncrementalTable(["word"], {"cnt": F.sum})
    store = Store(spark, str(tmp_path))
    for batch_id in range(6):
        batch_df = make_counts_df(spark, {"always": 1, f"w{batch_id}": 1})
        table.add(batch_df, store, Change("feed", batch_id))
        assert len(store.tables) <= 2
    assert rows(table.read(store)) == [("always", 6), *((f"w{n}", 1) for n in range(6))]
