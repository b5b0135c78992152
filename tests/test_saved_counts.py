import pytest

from corpusfreq import count_text, merge_counts
from corpusfreq.errors import MalformedCountsError
from corpusfreq.jobs import saved_counts
from corpusfreq.sources.tables import SCHEMAS, load_table
from tests.helpers import make_df, rows, read_output_text
from tests.made_up_tables import INT64_MAX

SHARDS_SCHEMA = "shard_id bigint, word string, cnt bigint"


def count_lines(spark, files):
    data = [
        (*file_key, line_no, text)
        for file_key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, SCHEMAS["count_lines"], data)


def test_quarantines_malformed_lines_with_reason(spark, tmp_path):
    lines_df = count_lines(
        spark, {(1, "baseline"): ["a 1 b", "c 2", "d x", f"e {INT64_MAX + 1}"]}
    )
    with pytest.raises(MalformedCountsError):
        saved_counts.load_count_files(lines_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    result = saved_counts.load_count_files(lines_df, str(tmp_path))
    assert rows(result.pairs) == [(1, "baseline", 2, 1, "c", 2)]
    assert rows(result.quarantine.select("line_no", "reason")) == [
        (1, "count is missing"),
        (3, "count is not an integer"),
        (4, "count exceeds 64 bits"),
    ]


def test_sorts_valid_files_and_reports_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "sound").write_text("b 1 a 1\nz -2\na 1\nc +10\n")
    (input_dir / "unsound").write_text("a 1\nb\nc x\n")
    result = saved_counts.sort_count_files(
        spark, str(input_dir), str(output_dir), plain_text=True
    )
    assert [path.name for path in (output_dir / "sorted").glob("file_name=*")] == [
        "file_name=sound"
    ]
    assert (
        read_output_text(output_dir / "sorted" / "file_name=sound")
        == "c\t10\na\t1\na\t1\nb\t1\nz\t-2\n"
    )
    assert rows(result.failed_files) == [("unsound", 2, "b", "count is missing")]


def test_verification_passes_only_without_differences_or_malformed_lines(
    spark, tmp_path
):
    files = {
        (1, "baseline"): ["a 2"],
        (1, "candidate"): ["a 1", "a 1"],
        (2, "baseline"): ["a 0 b 1"],
        (2, "candidate"): ["b 2 c 0"],
        (3, "candidate"): ["oops"],
    }
    result = saved_counts.verify_count_files(count_lines(spark, files), str(tmp_path))
    assert rows(result.differences) == [
        (2, "a", 0, None, "missing"),
        (2, "b", 1, 2, "different"),
        (2, "c", None, 0, "extra"),
    ]
    assert rows(result.quarantine) == [(3, "candidate", 1, "oops", "count is missing")]
    assert rows(result.runs) == [(1, 0, 0, True), (2, 3, 0, False), (3, 0, 1, False)]


def test_merged_partial_counts_match_full_counts(spark, odd_dir):
    lines_df = load_table(spark, odd_dir, "corpus_lines")
    partial_counts = [count_text(lines_df.filter(f"file_id {op} 2")) for op in "<=>"]
    assert rows(merge_counts(*partial_counts)) == rows(count_text(lines_df))


def test_merge_reports_ignored_rows_and_avoids_intermediate_overflow(spark, tmp_path):
    first_df = make_df(
        spark, SHARDS_SCHEMA, [(1, "a", INT64_MAX), (1, "a", INT64_MAX), (1, None, 1)]
    )
    second_df = make_df(
        spark, SHARDS_SCHEMA, [(2, "a", -INT64_MAX), (2, "", 0), (2, "b", None)]
    )
    result = saved_counts.merge_shards([first_df, second_df], str(tmp_path))
    assert rows(result.counts) == [("", 0, 1, 2), ("a", INT64_MAX, 2, 1)]
    assert result.ignored_rows == 2


@pytest.mark.parametrize("ansi", [True, False])
def test_merge_fails_when_total_overflows(spark, tmp_path, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    (tmp_path / "earlier").write_text("kept")
    shards_df = make_df(spark, SHARDS_SCHEMA, [(1, "a", INT64_MAX), (2, "a", 1)])
    with pytest.raises(Exception, match="exceeds 64 bits"):
        saved_counts.merge_shards([shards_df], str(tmp_path))
    assert read_output_text(tmp_path) == "kept"
