"""Command-line interface for corpus jobs: ``python -m tillworks.llm JOB SOURCE OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillworks.llm.queries import JOBS
from tillworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "tillworks.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("source", help="a folder of Parquet tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"tillworks {args.job.__name__}")
    args.job(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
