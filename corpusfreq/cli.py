"""Count words in large text corpora, and store, validate and analyse the counts."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from importlib import import_module
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from corpusfreq.functions.text import Tokenizer
from corpusfreq.jobs import (
    daily_counts,
    generation,
    inverted_index,
    recount,
    saved_counts,
    text_tables,
    upsert,
    word_count,
)
from corpusfreq.jobs.staged_count import StagedCount
from corpusfreq.operators import synthesis
from corpusfreq.operators.count_files import compare_counts
from corpusfreq.session import get_session
from corpusfreq.sources.count_files import read_counts
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import SCHEMAS, table_path, write_table
from corpusfreq.streaming import counts, vocabulary, windows
from corpusfreq.streaming.feed import Feed

QUERY_MODULES = (
    "tokens frequencies saved_counts generation upkeep profiles vocabulary keywords phrases "
    "estimates models"
).split()

STREAMS = {
    "text-count": (
        partial(counts.start_word_count, plain_text=True),
        counts.read_word_count,
    ),
    "word-count": (counts.start_word_count, counts.read_word_count),
    "lines-once": (counts.start_count_lines_once, counts.read_count_lines_once),
    "merge-counts": (counts.start_merge_count_files, counts.read_merge_count_files),
    "windows": (windows.start_window_counts, windows.read_window_counts),
    "late-lines": (windows.start_late_lines, windows.read_late_lines),
    "top-words": (vocabulary.start_top_words, vocabulary.read_top_words),
    "new-words": (vocabulary.start_new_words, vocabulary.read_new_words),
}
STORE_READERS = {
    "upsert": upsert.read_totals,
    "recount": recount.read_current_counts,
    "load-days": daily_counts.read_daily_counts,
    **{name: read for name, (_, read) in STREAMS.items()},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only on success."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("corpusfreq").setLevel(logging.INFO)
    spark = get_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        return args.run(spark, args) or 0
    except (AnalysisException, ValueError) as error:
        print(f"corpusfreq: {error}", file=sys.stderr)
        return 1


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return get_public_functions(
        *(import_module(f"corpusfreq.plans.{name}") for name in QUERY_MODULES)
    )


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name. Imports are excluded."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write the ranked frequency list."""
    tokenizer = Tokenizer(args.tokenizer)
    word_count.count_files(
        spark, args.input, args.output, tokenizer, args.single_file, args.decompress
    )


def _count_staged(spark: SparkSession, args: Namespace) -> None:
    """Count normalized words in two stages; rerun to resume after an interruption."""
    StagedCount(spark, args.input, args.output, args.decompress).run()


def _count_table(spark: SparkSession, args: Namespace) -> None:
    """Count words in a Parquet table's text column and write a ranked list per group."""
    df = spark.read.parquet(args.table)
    tokenizer = Tokenizer(args.tokenizer)
    word_count.count_column(
        df, args.text_column, args.group_column, args.output, tokenizer
    )


def _import_lines(spark: SparkSession, args: Namespace) -> None:
    """Load text files into a table of numbered lines."""
    text_tables.import_lines(spark, args.input, args.output, args.decompress)


def _export_lines(spark: SparkSession, args: Namespace) -> None:
    """Write a table of lines as plain text in reading order."""
    text_tables.export_lines(spark.read.parquet(args.table), args.output)


def _sort_counts(spark: SparkSession, args: Namespace) -> int:
    """Rewrite saved frequency files in ranked order; fails if any of them is malformed."""
    result = saved_counts.sort_count_files(
        spark, args.input, args.output, not args.from_table
    )
    return _show_findings(result.failed_files)


def _compare(spark: SparkSession, args: Namespace) -> int:
    """Compare two frequency lists; fails if they differ."""
    count_dfs = (read_counts(spark, path) for path in (args.baseline, args.candidate))
    return _show_findings(compare_counts(*count_dfs))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Sum Parquet tables of shard counts into one ranked table."""
    result = saved_counts.merge_shards(
        list(map(spark.read.parquet, args.tables)), args.output
    )
    print(f"ignored {result.ignored_rows} rows without a word or a count")


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a load of shard counts into a stored table, unless it was already applied."""
    _print_load_status(
        upsert.upsert_load(spark.read.parquet(args.load), args.load_id, args.store)
    )


def _recount(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of file revisions to the stored word counts for a table of lines."""
    recount.store_initial_counts(spark.read.parquet(args.lines), args.store)
    _print_load_status(
        recount.apply_revisions(spark.read.parquet(args.revisions), args.store)
    )


def _load_days(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of on-time or late-arriving lines into the stored daily counts."""
    lines = spark.read.parquet(args.lines)
    _print_load_status(daily_counts.merge_lines(lines, args.store, args.load_id))


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build an inverted index from a table of lines."""
    inverted_index.build_index(spark.read.parquet(args.lines), args.index)


def _look_up(spark: SparkSession, args: Namespace) -> None:
    """Look up a normalized word in an index; show its first postings or write all of them."""
    _write_or_show(inverted_index.look_up(spark, args.index, args.word), args.output)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a random test corpus and its expected word counts."""
    settings = (args.stems, args.seed, args.min_total, args.line_width)
    generation.generate_corpus(spark, args.output, *settings)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files into a stored result: text for text-count, otherwise Parquet."""
    start_stream, _ = STREAMS[args.job]
    lookup_paths = [args.catalog, args.dictionary] if args.job == "top-words" else []
    if not all(lookup_paths):
        raise ValueError("top-words needs --catalog and --dictionary")
    job = Feed(
        args.folder, args.store, args.progress, args.files_per_batch, args.interval
    )
    start_stream(spark, job, *map(spark.read.parquet, lookup_paths)).awaitTermination()


def _dump(spark: SparkSession, args: Namespace) -> None:
    """Read a job's result table from a store; show its first rows or write all of them."""
    if args.output:
        validate_no_overlap(spark, args.output, args.store)
    _write_or_show(STORE_READERS[args.job](spark, args.store), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables; show its first rows or write all of them."""
    if args.output:
        validate_no_overlap(
            spark, args.output, *(table_path(args.data_dir, name) for name in SCHEMAS)
        )
    _write_or_show(
        get_available_queries()[args.name](spark, args.data_dir), args.output
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        write_table(result, output)
    else:
        result.show()


def _print_load_status(applied: bool) -> None:
    print("applied" if applied else "already applied")


def _show_findings(findings: DataFrame) -> int:
    if findings.isEmpty():
        return 0
    findings.show()
    return 1


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="corpusfreq", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        command: str, run: Callable, *positionals: str, **choice_args: Mapping
    ) -> ArgumentParser:
        sub = subparsers.add_parser(command, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for name, choices in choice_args.items():
            sub.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        for positional in positionals:
            sub.add_argument(positional)
        return sub

    tokenizer_opts = {
        "choices": [mode.value for mode in Tokenizer],
        "default": "whitespace",
    }
    decompress_opts = {"action": "store_true", "help": "unpack files such as *.gz"}
    sub = add_command("count", _count, "input", "output")
    sub.add_argument("--decompress", **decompress_opts)
    sub.add_argument("--tokenizer", **tokenizer_opts)
    sub.add_argument("--single-file", action="store_true", help="write just result.txt")
    sub = add_command("count-staged", _count_staged, "input", "output")
    sub.add_argument("--decompress", **decompress_opts)
    sub = add_command(
        "count-table", _count_table, "table", "text_column", "group_column", "output"
    )
    sub.add_argument("--tokenizer", **tokenizer_opts)
    sub = add_command("import-lines", _import_lines, "input", "output")
    sub.add_argument("--decompress", **decompress_opts)
    add_command("export-lines", _export_lines, "table", "output")
    sub = add_command("sort-counts", _sort_counts, "input", "output")
    sub.add_argument(
        "--from-table", action="store_true", help="the input is a table of lines"
    )
    add_command("compare", _compare, "baseline", "candidate")
    add_command("merge", _merge, "output").add_argument("tables", nargs="+")
    add_command("upsert", _upsert, "load", "load_id", "store")
    add_command("recount", _recount, "lines", "revisions", "store")
    add_command("load-days", _load_days, "lines", "load_id", "store")
    add_command("index", _index, "lines", "index")
    add_command("look-up", _look_up, "index", "word").add_argument("output", nargs="?")
    sub = add_command("generate", _generate, "output")
    sub.add_argument("--stems", nargs="+", default=synthesis.STANDARD_STEMS)
    sub.add_argument("--seed", type=int, default=synthesis.SEED)
    sub.add_argument("--min-total", type=int, default=synthesis.MIN_TOTAL)
    sub.add_argument("--line-width", type=int, default=synthesis.LINE_WIDTH)
    sub = add_command("watch", _watch, "folder", "store", "progress", job=STREAMS)
    sub.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when up to date"
    )
    sub.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    sub.add_argument("--catalog", help="table of file_id and folder, for top-words")
    sub.add_argument("--dictionary", help="table of word and is_stop, for top-words")
    add_command("dump", _dump, "store", job=STORE_READERS).add_argument(
        "output", nargs="?"
    )
    add_command("query", _query, "data_dir", name=get_available_queries()).add_argument(
        "output", nargs="?"
    )
    return parser
