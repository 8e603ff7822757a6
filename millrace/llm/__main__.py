"""Apply one corpus operator to a directory of tables and write its report as Parquet."""

from __future__ import annotations

import argparse
import inspect

from millrace.llm import queries
from millrace.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per report in ``queries``."""
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name.replace("_", "-"), help=inspect.getdoc(query)
            )
            command.add_argument("data_dir", help="the folder of stored Parquet tables")
            command.add_argument("target", help="the new Parquet folder to write to")
            command.set_defaults(query=query)
    return parser


def main() -> None:
    """Run the CLI in a dedicated Spark session."""
    args = build_parser().parse_args()
    with build_session(f"millrace {args.query.__name__}") as spark:
        args.query(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
