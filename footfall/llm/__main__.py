"""Run a named corpus query: ``python -m footfall.llm <query> <data_dir> [<output>]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, then write the result to Parquet or show a preview."""
    parser = argparse.ArgumentParser(
        prog="python -m footfall.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument(
            "output",
            nargs="?",
            help="new Parquet folder; without it, a preview is shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.builder.appName("footfall").getOrCreate(), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
