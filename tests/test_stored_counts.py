import re
from datetime import date
from itertools import permutations
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from corpusfreq.errors import SchemaError
from corpusfreq.jobs import daily_counts, inverted_index, recount, upsert
from corpusfreq.sources.storage import Location
from corpusfreq.sources.store import Change, Store
from corpusfreq.sources.tables import SCHEMAS, load_table
from tests.helpers import at, executed_plans, make_df, get_executed_plan, rows


def fail_before_commit():
    """Return a patch that makes an update fail after writing its data but before committing."""
    return patch.object(Location, "publish_text", side_effect=InterruptedError)


def test_store_reopens_at_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).read()
    for version in range(5):
        store = Store(spark, str(tmp_path))
        assert store.version == version
        store.commit(
            {"only": make_df(spark, "n int", [(version,)])}, Change("feed", version)
        )
    store = Store(spark, str(tmp_path))
    assert rows(store.read()) == [(4,)]
    assert [store.has_applied(Change("feed", n)) for n in (3, 4, 5)] == [
        True,
        True,
        False,
    ]
    assert len(store.unused_folders()) == 4


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({"only": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({"only": spark.range(2)})
    assert rows(Store(spark, str(tmp_path)).read()) == [(0,)]


def test_upsert_is_idempotent_across_replays_and_failures(spark, tmp_path):
    path = str(tmp_path)
    schema = SCHEMAS["shard_counts"]
    null_word_row = (1, None, 1, at())
    null_count_row = (2, "b", None, at())
    first_df = make_df(
        spark, schema, [(1, "a", 2, at(days=2)), (1, "a", 2, at(days=2)), null_word_row]
    )
    second_df = make_df(
        spark, schema, [(2, "a", -4, at(days=1)), (2, "", 5, at()), null_count_row]
    )
    assert upsert.upsert_load(first_df, "first", path)
    with fail_before_commit(), pytest.raises(InterruptedError):
        upsert.upsert_load(second_df, "second/try", path)
    assert rows(upsert.read_totals(spark, path)) == [("a", 4, at(days=2), at(days=2))]

    assert not upsert.upsert_load(first_df, "first", path)
    assert upsert.upsert_load(second_df, "second/try", path)
    totals = rows(upsert.read_totals(spark, path))
    assert totals == [("", 5, at(), at()), ("a", 0, at(days=1), at(days=2))]
    assert rows(Store(spark, path).read_aside("quarantine")) == [
        null_word_row,
        null_count_row,
    ]


def test_upsert_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = make_df(
        spark, "shard_id bigint, word string, cnt string, counted_at timestamp", []
    )
    with pytest.raises(SchemaError, match="cnt"):
        upsert.upsert_load(invalid_df, "wrong", str(tmp_path))


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_apply_revisions_handles_out_of_order_batches(spark, tmp_path, order):
    path = str(tmp_path)
    lines_df = make_df(
        spark,
        "file_id bigint, text string",
        [(1, "old kept"), (2, "kept"), (3, "gone")],
    )
    batches = [
        [(1, 1, at(days=1), False, "draft"), (2, 3, at(days=5), True, "ignored")],
        [
            (3, 1, at(days=2), False, "final final"),
            (4, 3, at(days=4), False, "overtaken"),
        ],
    ]
    revision_dfs = [
        make_df(spark, SCHEMAS["file_revisions"], batches[index]) for index in order
    ]
    recount.store_initial_counts(lines_df, path)
    with fail_before_commit(), pytest.raises(InterruptedError):
        recount.apply_revisions(revision_dfs[0], path)
    assert rows(recount.read_current_counts(spark, path)) == [
        ("gone", 1),
        ("kept", 2),
        ("old", 1),
    ]

    assert all(recount.apply_revisions(batch_df, path) for batch_df in revision_dfs)
    recount.store_initial_counts(lines_df, path)
    assert not any(recount.apply_revisions(batch_df, path) for batch_df in revision_dfs)
    assert rows(recount.read_current_counts(spark, path)) == [("final", 2), ("kept", 1)]


def test_single_file_revision_reads_one_bucket_and_appends_deltas(spark, tmp_path):
    path = str(tmp_path)
    lines_df = make_df(
        spark, "file_id bigint, text string", [(n, f"all own{n}") for n in range(500)]
    )
    recount.store_initial_counts(lines_df, path, n_buckets=10)
    original_files = set(recount.read_current_counts(spark, path).inputFiles())
    revision_df = make_df(
        spark, SCHEMAS["file_revisions"], [(1, 7, at(), False, "all new")]
    )
    with executed_plans(spark) as plans:
        recount.apply_revisions(revision_df, path)
    assert len(set(re.findall(r"/part=\d+", " ".join(plans)))) == 1
    updated_df = recount.read_current_counts(spark, path)
    assert original_files < set(updated_df.inputFiles()) and updated_df.count() == 501
    assert rows(spark.read.parquet(*set(updated_df.inputFiles()) - original_files)) == [
        ("new", 1),
        ("own7", -1),
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    path = str(tmp_path)
    schema = SCHEMAS["shard_counts"]
    upsert.upsert_load(
        make_df(spark, schema, [(0, f"w{n}", n, at()) for n in range(20_000)]),
        "big",
        path,
    )
    original_files = set(upsert.read_totals(spark, path).inputFiles())
    for batch_no in range(3):
        upsert.upsert_load(
            make_df(spark, schema, [(1, "w5", 1, at())]), f"small {batch_no}", path
        )
    totals_df = upsert.read_totals(spark, path)
    assert original_files < set(totals_df.inputFiles())
    assert rows(totals_df.filter("word = 'w5'")) == [("w5", 8, at(), at())]


def test_backfill_is_idempotent_and_only_updates_days_with_late_data(spark, tmp_path):
    path = str(tmp_path)
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    data = [
        (1, 1, "a", at(hours=1), at(hours=23)),
        (1, 2, "A b", at(hours=23), at(hours=24)),
        (1, 3, "c", at(hours=24), at(hours=23)),
        (1, 4, "undated", None, at()),
    ]
    lines_df = make_df(spark, SCHEMAS["corpus_lines"], data)
    daily_counts.store_on_time_lines(lines_df, path)
    second_day_files = daily_counts.read_daily_counts(
        spark, path, second_day
    ).inputFiles()
    with fail_before_commit(), pytest.raises(InterruptedError):
        daily_counts.backfill_late_lines(lines_df, path)
    assert daily_counts.backfill_late_lines(lines_df, path)
    assert not daily_counts.backfill_late_lines(lines_df, path)

    backfilled_df = daily_counts.read_daily_counts(spark, path, first_day)
    assert rows(backfilled_df) == [(first_day, "a", 2, 1), (first_day, "b", 1, 1)]
    assert (
        daily_counts.read_daily_counts(spark, path, second_day).inputFiles()
        == second_day_files
    )
    assert rows(Store(spark, path).read_aside("quarantine")) == data[3:]


def test_index_lookup_uses_partition_pruning(spark, odd_dir, tmp_path):
    index_df = inverted_index.build_index(
        load_table(spark, odd_dir, "corpus_lines"), str(tmp_path)
    )
    result_df = inverted_index.look_up(spark, str(tmp_path), "cat")
    assert rows(result_df) == rows(index_df.filter("word = 'cat'")) != []
    assert "PartitionFilters: [isnotnull(bucket" in get_executed_plan(result_df)
    assert "EqualTo(word,cat)" in get_executed_plan(result_df)
    for file in tmp_path.glob("bucket=*/*.parquet"):
        stored_words = pq.read_table(file)["word"].to_pylist()
        assert stored_words == sorted(stored_words)
