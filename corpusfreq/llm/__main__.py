"""Run a training-data query on a folder of tables; show its first rows or store all of them."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from corpusfreq.cli import get_public_functions
from corpusfreq.llm import queries
from corpusfreq.llm.tables import SCHEMAS
from corpusfreq.session import get_session
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import table_path, write_table


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_public_functions(queries)
    parser = ArgumentParser(prog="python -m corpusfreq.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help=", ".join(queries_by_name)
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    args = parser.parse_args(argv)

    spark = get_session(args.master)
    if args.output:
        validate_no_overlap(
            spark, args.output, *(table_path(args.data_dir, name) for name in SCHEMAS)
        )
        write_table(queries_by_name[args.name](spark, args.data_dir), args.output)
    else:
        queries_by_name[args.name](spark, args.data_dir).show()


if __name__ == "__main__":
    main()
