"""Command-line interface for the corpus operators: ``python -m mastline.llm QUERY DATA_DIR [--out FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from mastline.llm import queries
from mastline.runtime import build_session, run_folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="mastline.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.ALL_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--out",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session()
    with run_folder(spark):
        result_df = args.query(spark, args.data_dir)
        if args.out:
            result_df.write.parquet(args.out, mode="errorifexists")
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
