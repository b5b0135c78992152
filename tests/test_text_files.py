import random

import pytest
from pyspark.sql.functions import col, lit, when

from corpusfreq import (
    read_counts,
    read_lines,
    read_ranking,
    read_text_lines,
    write_counts,
)
from corpusfreq.errors import MalformedCountsError, OutputHoldsInputError
from corpusfreq.jobs.text_tables import export_lines, import_lines
from corpusfreq.sources import text_files
from corpusfreq.sources.storage import Location
from tests.helpers import (
    BOM,
    make_counts_df,
    decode_lines,
    executed_plans,
    make_df,
    is_checkpointed,
    rank_counts,
    format_ranked_counts,
    rows,
    count_column_shuffles,
    stage_tasks,
    read_output_text,
)
from tests.made_up_tables import MALFORMED_TEXTS, RAW_FILES


def numbered_lines(files):
    visible_files = [(name, content) for name, content in files if name[0] not in "._"]
    return sorted(
        (name, line_no, text)
        for name, content in visible_files
        for line_no, text in enumerate(decode_lines(content), 1)
    )


@pytest.fixture
def raw_folder(tmp_path):
    folder = tmp_path / "raw files"
    folder.mkdir()
    for name, content in RAW_FILES:
        (folder / name).write_bytes(content)
    return folder


def test_import_lines_matches_source_files(spark, raw_folder, tmp_path):
    imported_df = import_lines(spark, str(raw_folder), str(tmp_path / "table"))
    assert rows(imported_df) == numbered_lines(RAW_FILES)


def test_reads_single_file_or_glob(spark, raw_folder):
    lines = rows(read_text_lines(spark, str(raw_folder / "mixed.txt")))
    assert [text for _, _, text in lines] == ["a", "b", "c", "", "d"]
    assert rows(read_lines(spark, str(raw_folder / "copy*"))) == [("a b\ta",)] * 2


def test_reads_file_with_colon_in_name(spark, tmp_path):
    (tmp_path / "log 10:30").write_text("line")
    assert rows(read_text_lines(spark, str(tmp_path))) == [("log 10:30", 1, "line")]


def test_glob_distinguishes_files_with_same_name(spark, tmp_path):
    for run in ("one", "two"):
        (tmp_path / run).mkdir()
        (tmp_path / run / "part").write_text(run)
    actual = rows(read_text_lines(spark, f"file://{tmp_path}/*/part"))
    assert actual == [("one/part", 1, "one"), ("two/part", 1, "two")]


def test_lines_are_numbered_across_input_splits(
    spark, tmp_path, configure, as_if_large
):
    # Synthetic random bytes, mostly invalid UTF-8.
    rng = random.Random(5)
    alphabet = (
        b"ab \r\n\r\n\xef\xbb\xbf\xc3\xa9\xe2\x82\xed\xa0\xf0\x9f\xf4\x90\x80\xc0\xff"
    )
    files = [
        (f"{size} bytes", bytes(rng.choices(alphabet, k=size)))
        for size in (9000, 40, 700)
    ]
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    configure("spark.sql.files.maxPartitionBytes", 512)
    configure("spark.sql.files.openCostInBytes", 1)
    assert rows(read_text_lines(spark, str(tmp_path))) == numbered_lines(files)


@pytest.mark.parametrize("single_file", [False, True])
def test_counts_are_written_unquoted_in_rank_order(
    spark, tmp_path, as_if_large, single_file
):
    counts = {f"w{n}": n % 5 for n in range(300)} | {
        '"hi"': 2,
        "a\tb": 2**40,
        "\t": 1,
        "\\": 1,
    }
    write_counts(make_counts_df(spark, counts), str(tmp_path), single_file)
    assert read_output_text(tmp_path) == format_ranked_counts(counts)
    assert (len(list(tmp_path.glob("[!._]*"))) == 1) == single_file
    assert (tmp_path / "_SUCCESS").exists()
    ranking_df = read_ranking(spark, str(tmp_path)).select("rnk", "word", "cnt")
    assert rows(ranking_df) == [
        (rnk, *pair) for rnk, pair in enumerate(rank_counts(counts), 1)
    ]


def test_part_files_are_concatenated_natively_when_supported(
    spark, tmp_path, as_if_large
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    counts = {f"w{n}": n for n in range(100)}
    try:
        write_counts(make_counts_df(spark, counts), str(tmp_path), single_file=True)
    finally:
        hadoop_conf.unset("fs.file.impl")
        hadoop_conf.unset("fs.file.impl.disable.cache")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_SUCCESS",
        "result.txt",
    ]
    assert read_output_text(tmp_path) == format_ranked_counts(counts)


def test_round_trip_preserves_leading_bom(spark, tmp_path, as_if_large):
    data = [(n % 3, n // 3 + 1, f"{BOM}{n}") for n in range(60)]
    df = make_df(spark, "part bigint, line_no bigint, text string", data)
    corpus_path = str(tmp_path / "whole")
    grouped_path = str(tmp_path / "parts")
    text_files.write_corpus(df, corpus_path, ["line_no", "part"])
    actual = rows(text_files.read_in_name_order(spark, corpus_path))
    assert [text for _, text in actual] == [text for _, _, text in data]
    text_files.write_grouped_lines(
        df, col("text"), ["part"], col("line_no"), grouped_path
    )
    assert rows(text_files.read_grouped_lines(spark, grouped_path, "part")) == rows(
        df.drop("line_no")
    )


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_each_group_is_written_in_order(spark, tmp_path, key_type):
    data = [
        (group, n + 1) for group, size in enumerate([2000, 3, 40]) for n in range(size)
    ]
    df = make_df(spark, "g int, place int", random.Random(1).sample(data, len(data)))
    df = df.withColumn("g", col("g").cast(key_type))
    sort_col = col("place")
    text_files.write_grouped_lines(
        df, sort_col.cast("string"), ["g"], sort_col, str(tmp_path)
    )
    for group in range(3):
        assert read_output_text(tmp_path / f"g={group}") == "".join(
            f"{p}\n" for g, p in data if g == group
        )


def test_direct_write_to_mounted_disk_matches_hadoop_output(
    spark, tmp_path, monkeypatch
):
    partition_values = [None, "..", "a b", "a/b=c%", "\t\"#'*?\\{}[]^\x7f"]
    texts = [f"{BOM}é", None, "x\t1"]
    data = [
        (-1, value, *line) for value in partition_values for line in enumerate(texts, 1)
    ]
    df = make_df(spark, "run bigint, side string, place bigint, text string", data)

    def write_and_read(root):
        (root / "run=7").mkdir(parents=True)
        partition_cols = ["run", "side"]
        text_files.write_grouped_lines(
            df, col("text"), partition_cols, col("place"), str(root)
        )
        assert sorted(path.name for path in root.glob("[!.]*")) == [
            "_SUCCESS",
            "run=-1",
        ]
        return {folder.name: read_output_text(folder) for folder in root.glob("*/*")}

    with executed_plans(spark) as plans:
        direct_output = write_and_read(tmp_path / "by tasks%20")
    assert not any(
        "InsertIntoHadoopFs" in plan and "Exchange" in plan for plan in plans
    )
    assert list(direct_output.values()) == [f"{BOM}{BOM}é\n\nx\t1\n"] * len(
        partition_values
    )
    monkeypatch.setattr(Location, "mounted_path", None)
    assert direct_output == write_and_read(tmp_path / "by hadoop")


def test_reading_many_groups_uses_bounded_task_count(spark, tmp_path):
    groups_df = spark.range(300)
    text_files.write_grouped_lines(groups_df, lit("a"), ["id"], lit(1), str(tmp_path))
    with stage_tasks(spark) as task_counts:
        actual = rows(text_files.read_grouped_lines(spark, str(tmp_path), "id"))
    assert actual == [(n, "a") for n in range(300)]
    assert max(task_counts) <= 4 * spark.sparkContext.defaultParallelism


def test_export_writes_one_line_per_distinct_row(spark, tmp_path):
    data = [(2, 1, ' "x" '), (1, 9, "a\r\nb"), (1, 3, None), (1, 9, "a\r\nb")]
    table_path = str(tmp_path / "table")
    make_df(spark, "file_id bigint, line_no bigint, text string", data).write.parquet(
        table_path
    )
    export_lines(spark.read.parquet(table_path), str(tmp_path / "text"))
    assert read_output_text(tmp_path / "text") == '\na  b\n "x" \n'
    with pytest.raises(OutputHoldsInputError):
        export_lines(spark.read.parquet(table_path), str(tmp_path))


def test_read_counts_returns_one_row_per_pair(spark, tmp_path):
    (tmp_path / "counts").write_text("a\t3 b 2\n\na +3 a -3 a 007\n")
    pairs = rows(read_counts(spark, str(tmp_path)))
    assert pairs == [("a", -3), ("a", 3), ("a", 3), ("a", 7), ("b", 2)]


@pytest.mark.parametrize("line", MALFORMED_TEXTS)
def test_malformed_line_raises_in_strict_mode_and_is_skipped_otherwise(
    spark, tmp_path, line
):
    (tmp_path / "counts").write_text(f"good 1\n{line}\n", encoding="utf-8")
    with pytest.raises(MalformedCountsError):
        read_counts(spark, str(tmp_path))
    assert rows(read_counts(spark, str(tmp_path), strict=False)) == [("good", 1)]


@pytest.mark.parametrize("partitions", [1, 8])
def test_single_file_output_has_extra_bom_only_at_start(
    spark, tmp_path, as_if_large, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    counts = {f"{BOM}{n}": n % 3 + 1 for n in range(400)}
    write_counts(make_counts_df(spark, counts), str(tmp_path), single_file=True)
    assert read_output_text(tmp_path) == BOM + format_ranked_counts(counts)
    assert dict(rows(read_ranking(spark, str(tmp_path)).drop("rnk"))) == counts


def test_part_count_is_capped_to_preserve_name_order(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(text_files, "MAX_PARTS", 3)
    counts = {f"w{n}": n for n in range(100)}
    write_counts(make_counts_df(spark, counts), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 3 and read_output_text(
        tmp_path
    ) == format_ranked_counts(counts)


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, configure):
    (tmp_path / "file").write_text("".join(f"{n}\n" for n in range(1, 2000)))
    configure("spark.sql.files.maxPartitionBytes", 700)
    df = read_text_lines(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 300)
    assert df.sparkSession is spark
    assert rows(df) == [("file", n, str(n)) for n in range(1, 2000)]


def test_lines_are_shuffled_once_on_export_and_never_on_import(spark, tmp_path):
    data = [(1, n // 2, "a line") for n in range(200)]
    df = make_df(spark, "file_id bigint, line_no bigint, text string", data)
    with executed_plans(spark) as plans:
        export_lines(df, str(tmp_path / "text"))
        assert (
            len(rows(text_files.read_in_name_order(spark, str(tmp_path / "text"))))
            == 100
        )
        import_lines(spark, str(tmp_path / "text"), str(tmp_path / "table"))
    assert count_column_shuffles("text", plans) == 1
    assert not is_checkpointed("text", plans)


def test_heavily_duplicated_line_is_exported_once(spark, tmp_path):
    line_no = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("line_no")
    df = spark.range(30_000).select(
        lit(1).alias("file_id"), line_no, line_no.cast("string").alias("text")
    )
    export_lines(df, str(tmp_path))
    assert read_output_text(tmp_path).split() == [
        "0",
        *(str(n) for n in range(30_000) if n % 3),
    ]
