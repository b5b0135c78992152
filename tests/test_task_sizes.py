"""Test that task count scales with text size, regardless of the shuffle partition setting."""

import pytest

from corpusfreq import session
from corpusfreq.models.genres import classify_files
from corpusfreq.operators.phrases import ngram_counts
from corpusfreq.operators.profiles import file_statistics
from tests.helpers import make_df, rows, stage_tasks

N_TASKS = 20


@pytest.fixture
def lines(spark, configure, monkeypatch):
    """Return four files of 250 lines each, with enough text for ``N_TASKS`` tasks."""
    data = [(n % 4, n, f"a{n % 2} b{n % 2} w{n:03d}") for n in range(1000)]
    monkeypatch.setattr(
        session, "TASK_TEXT_BYTES", sum(len(text) for *_, text in data) // N_TASKS
    )
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return make_df(spark, "file_id bigint, line_no bigint, text string", data)


def test_ngram_counts_scales_tasks_with_text_size(spark, lines):
    with stage_tasks(spark) as task_counts:
        actual = rows(ngram_counts(lines))
    assert actual == [(2, "a0 b0", 500, 1), (2, "a1 b1", 500, 2)]
    assert max(task_counts) >= N_TASKS


def test_file_statistics_scales_tasks_with_text_size(spark, lines):
    with stage_tasks(spark) as task_counts:
        actual = rows(file_statistics(lines))
    assert actual == [(n, 250, 0, 2500, 2500, 750, 252, 250, 3, 4) for n in range(4)]
    assert max(task_counts) >= N_TASKS


def test_classify_files_scales_tasks_with_text_size(spark, lines, tmp_path):
    files_df = make_df(spark, "file_id bigint, genre string", enumerate("xyxy"))
    with stage_tasks(spark) as task_counts:
        actual = rows(classify_files(lines, files_df, str(tmp_path)).files)
    assert actual == [(n, genre, genre) for n, genre in enumerate("xyxy")]
    assert max(task_counts) >= N_TASKS
