import pytest

from corpusfreq.cli import get_available_queries, main
from tests.helpers import rows, read_output_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command):
        return main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    return run_command


def test_generate_count_and_compare(run, tmp_path):
    assert run("generate @made --stems ab c --min-total 300 --line-width 9") == 0
    assert run("count @made/corpus @found --tokenizer space --single-file") == 0
    assert (tmp_path / "found" / "result.txt").read_text() == read_output_text(
        tmp_path / "made" / "answer"
    )
    assert run("count-staged @made/corpus @found") == 0
    assert run("compare @made/answer @found") == 0
    (tmp_path / "other").write_text("stray\t1\n")
    assert run("compare @made/answer @other") == 1


def test_failures_print_error_and_return_nonzero_exit_code(run, tmp_path, capsys):
    assert run("count @absent @out") == 1
    (tmp_path / "in").write_text("no count here")
    assert run("count @in @in") == 1
    assert "holds the input" in capsys.readouterr().err
    assert run("sort-counts @in @out") == 1


def test_commands_on_text(run, spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("b a\nb\n")
    assert run("import-lines @in @lines") == 0
    assert run("count-table @lines text file_name @lists") == 0
    stored_df = spark.read.parquet(str(tmp_path / "lists" / "list=a.txt"))
    assert rows(stored_df) == [("a.txt", "a", 1, 2), ("a.txt", "b", 2, 1)]
    assert run("watch top-words @in @store @progress") == 1
    assert (
        run("watch text-count @in @store @progress")
        == run("dump text-count @store @live")
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "live"))) == [("a", 1), ("b", 2)]


def test_commands_on_tables(run, spark, odd_dir, tmp_path, capsys):
    shards_path = f"{odd_dir}/shard_counts.parquet"
    assert run(f"export-lines {odd_dir}/corpus_lines.parquet @text") == 0
    assert run(f"merge @merged {shards_path} {shards_path}") == 0
    assert (
        run(f"upsert {shards_path} monday @store")
        == run(f"upsert {shards_path} monday @store")
        == 0
    )
    assert capsys.readouterr().out.splitlines()[-2:] == ["applied", "already applied"]
    assert run(f"query corpus_totals {odd_dir} @totals") == 0
    expected_df = get_available_queries()["corpus_totals"](spark, odd_dir)
    assert rows(spark.read.parquet(str(tmp_path / "totals"))) == rows(expected_df)


def test_commands_that_persist_state(run, odd_dir, capsys):
    lines_path = f"{odd_dir}/corpus_lines.parquet"
    assert run(f"recount {lines_path} {odd_dir}/file_revisions.parquet @counts") == 0
    assert run(f"load-days {lines_path} all @days") == run("dump load-days @days") == 0
    assert "late_cnt" in capsys.readouterr().out
    assert run(f"index {lines_path} @index") == run("look-up @index shares") == 0
    assert "|shares|7|0|1|[1]|" in capsys.readouterr().out.replace(" ", "")
