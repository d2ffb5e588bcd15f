"""Command-line interface: run one corpus query on a data directory and write its result."""

import argparse
from collections.abc import Sequence

from nightledger.llm.queries import QUERIES
from nightledger.session import get_session
from nightledger.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write the result to a Parquet table named after it, and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="nightledger.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder holding the <table>.parquet files"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](get_session(args.master), args.data)
    write_table(result_df, args.output, args.name).show()


if __name__ == "__main__":
    main()
