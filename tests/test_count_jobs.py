import gzip
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from corpusfreq import Tokenizer, count_files
from corpusfreq.errors import MalformedCountsError, OutputHoldsInputError, SchemaError
from corpusfreq.jobs.staged_count import StagedCount
from corpusfreq.jobs.text_tables import import_lines
from corpusfreq.jobs.word_count import count_column, read_group
from tests.helpers import make_df, rows, read_output_text


@pytest.fixture
def source(tmp_path):
    input_dir = tmp_path / "my data" / "in"
    input_dir.mkdir(parents=True)
    (input_dir / "a.txt").write_text("The cat\tthe dog\n")
    (input_dir / "b.txt").write_text("the, --- dog")
    return input_dir


@pytest.fixture
def output(tmp_path):
    """Create an output directory containing a stale result from a previous run."""
    output_dir = tmp_path / "my data" / "in-counted"
    output_dir.mkdir(parents=True)
    (output_dir / "earlier.txt").write_text("stale\t1\n")
    return output_dir


def get_saved_counts_dir(job):
    return Path(str(job.saved_counts).removeprefix("file:"))


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        (Tokenizer.WHITESPACE, "dog\t2\n---\t1\nThe\t1\ncat\t1\nthe\t1\nthe,\t1\n"),
        (Tokenizer.SPACE, "dog\t2\n---\t1\nThe\t1\ncat\tthe\t1\nthe,\t1\n"),
        (Tokenizer.NORMALIZED, "the\t3\ndog\t2\ncat\t1\n"),
    ],
)
def test_count_overwrites_existing_output(spark, source, output, tokenizer, expected):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")}
    count_files(spark, str(source), str(output), tokenizer)
    assert read_output_text(output) == expected
    leaked_paths = {
        *checkpoint_dir.glob("*"),
        *checkpoint_dir.glob("*/*"),
    } - paths_before
    assert not leaked_paths


def test_empty_input_directory_writes_one_empty_file(spark, tmp_path, output):
    (tmp_path / "nothing").mkdir()
    count_files(spark, str(tmp_path / "nothing"), str(output), single_file=True)
    assert [path.read_text() for path in output.glob("[!._]*")] == [""]


@pytest.mark.parametrize(
    ("input_path", "output_path"),
    [
        ("in", "in"),
        ("in", "in/../in/"),
        ("in", "."),
        ("i*/*.txt", "in"),
        ("in", "in/a.txt"),
        ("link", "in"),
    ],
)
def test_rejects_output_path_containing_input(spark, source, input_path, output_path):
    (source.parent / "link").symlink_to(source)
    with pytest.raises(OutputHoldsInputError):
        count_files(
            spark,
            f"{source.parent}/{input_path}",
            f"file:{source.parent}/{output_path}",
        )
    assert len(list(source.iterdir())) == 2


def test_missing_input_fails_and_preserves_output(spark, tmp_path, output):
    with pytest.raises(AnalysisException):
        count_files(spark, str(tmp_path / "absent"), str(output))
    assert read_output_text(output) == "stale\t1\n"


def test_restart_reuses_then_removes_saved_counts(spark, source, output):
    first_job = StagedCount(spark, str(source), str(output))
    assert first_job.save_counts()
    assert (
        read_output_text(get_saved_counts_dir(first_job)) == "cat\t1\ndog\t2\nthe\t3\n"
    )
    restarted_job = StagedCount(spark, str(source), str(output))
    assert not restarted_job.save_counts()
    restarted_job.run()
    assert read_output_text(output) == "the\t3\ndog\t2\ncat\t1\n"
    assert not get_saved_counts_dir(first_job).exists()


def test_incomplete_stage_is_rerun(spark, source, output):
    job = StagedCount(spark, str(source), str(output))
    get_saved_counts_dir(job).mkdir(parents=True)
    (get_saved_counts_dir(job) / "part-0").write_text("half\t")
    with pytest.raises(RuntimeError):
        job.rank_saved_counts()
    job.run()
    assert read_output_text(output) == "the\t3\ndog\t2\ncat\t1\n"


def test_saved_counts_are_not_reused_after_input_changes(spark, source, output):
    StagedCount(spark, str(source), str(output)).save_counts()
    (source / "b.txt").write_text("")
    StagedCount(spark, str(source), str(output)).run()
    assert read_output_text(output) == "the\t2\ncat\t1\ndog\t1\n"


def test_malformed_saved_line_fails_ranking_stage(spark, source, output):
    job = StagedCount(spark, str(source), str(output))
    job.save_counts()
    # Simulate a corrupted part file.
    (get_saved_counts_dir(job) / "part-damaged").write_text("cat\tmany\n")
    with pytest.raises(MalformedCountsError):
        job.run()
    assert read_output_text(output) == "stale\t1\n"


def test_each_group_is_written_to_its_own_partition(spark, output, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df = make_df(spark, "body string, lang string", [("b a b", "en"), ("un", "fr")])
    count_column(df, "body", "lang", str(output))
    assert sorted(path.name for path in output.glob("[!._]*")) == ["list=en", "list=fr"]
    english_df = spark.read.parquet(str(output / "list=en"))
    assert rows(english_df) == [("en", "a", 1, 2), ("en", "b", 2, 1)]


@pytest.mark.parametrize(
    ("text_column", "group_column"),
    [
        ("absent", "n"),
        ("n", "n"),
        *(("body", name) for name in "absent body list Word cnt".split()),
    ],
)
def test_invalid_column_fails_before_writing(spark, output, text_column, group_column):
    df = make_df(
        spark, "body string, n int, list int, Word int, cnt int", [("a", 1, 1, 1, 1)]
    )
    with pytest.raises(SchemaError):
        count_column(df, text_column, group_column, str(output))
    assert read_output_text(output) == "stale\t1\n"


def test_group_partition_directories_do_not_collide(spark, output):
    groups = [
        None,
        "",
        "en",
        "EN",
        "7",
        "007",
        "a/b",
        "no_value",
        "x" * 300 + "1",
        "x" * 300 + "2",
    ]
    df = make_df(
        spark, "word string, _row string", [(f"w{n}", g) for n, g in enumerate(groups)]
    )
    assert count_column(df, "word", "_row", str(output)).count() == len(groups)
    assert len({path.name.lower() for path in output.glob("list=*")}) == len(groups)
    for n, group in enumerate(groups):
        assert rows(read_group(spark, str(output), group)) == [(group, f"w{n}", 1, 1)]


def test_only_dot_or_underscore_prefixed_paths_are_hidden(spark, tmp_path, output):
    visible = [
        "a.txt",
        "b._COPYING_",
        "b.gz",
        "sub/c 1:2.GZIP",
        "year=2024/b.txt",
        "year=2024/d.bz2",
    ]
    input_dir = tmp_path / "raw files"
    for index, name in enumerate(
        [*visible, "_e.gz", ".f._COPYING_", "_old/g.txt", "_old/h.gz"]
    ):
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text(f"w{index}\nall")
    expected = "all\t6\n" + "".join(f"w{index}\t1\n" for index in range(6))
    count_files(spark, str(input_dir), str(output))
    assert read_output_text(output) == expected
    lines = rows(import_lines(spark, str(input_dir), str(tmp_path / "table")))
    assert lines[::2] == [(name, 1, f"w{index}") for index, name in enumerate(visible)]
    assert lines[1::2] == [(name, 2, "all") for name in visible]

    StagedCount(spark, str(input_dir), str(output)).save_counts()
    (input_dir / "b._COPYING_").write_text("w1 all x")
    StagedCount(spark, str(input_dir), str(output)).run()
    assert read_output_text(output) == f"{expected}x\t1\n"


def test_files_are_decompressed_when_enabled(spark, tmp_path, output):
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"one two two"))
    count_files(spark, str(tmp_path / "packed.gz"), str(output), decompress=True)
    assert read_output_text(output) == "two\t2\none\t1\n"


def test_saved_counts_persist_across_processes_without_checkpoint_dir(
    spark, source, output
):
    script = (
        "import sys; from corpusfreq import get_session;"
        "from corpusfreq.jobs.staged_count import StagedCount;"
        "assert StagedCount(get_session('local[1]'), *sys.argv[1:]).save_counts()"
    )
    command = [sys.executable, "-c", script, source, output]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert not StagedCount(spark, str(source), str(output)).save_counts()
