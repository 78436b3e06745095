"""Run a corpus job over a folder of Parquet tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser

from cellfolio.llm import queries
from cellfolio.session import build_session


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job in :mod:`cellfolio.llm.queries`."""
    parser = ArgumentParser(prog="cellfolio.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            subparser.add_argument(
                "--tables", required=True, help="the folder of Parquet tables"
            )
            subparser.add_argument(
                "--save", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(job=job)
    return parser


def main() -> None:
    """Run the job given on the command line in its own Spark session."""
    args = build_parser().parse_args()
    with build_session(f"cellfolio {args.job.__name__}") as spark:
        args.job(spark, args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
