"""CLI for the corpus jobs: ``python -m cohortlens.llm JOB --data TABLES --save NEW``."""

import argparse
from collections.abc import Sequence

from cohortlens.llm.queries import JOBS
from cohortlens.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cohortlens.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
