"""Command-line entry point for running a corpus query or pipeline from a shell or scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def run_command(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv` (or the only job) on a corpus folder and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Run a job on a corpus folder and store its result as Parquet."
    )
    parser.set_defaults(name=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("name", choices=jobs)
    parser.add_argument(
        "--corpus",
        required=True,
        metavar="FOLDER",
        help="one Parquet file or folder per table",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name it"
    )
    args = parser.parse_args(argv)
    jobs[args.name](build_session(args.master), args.corpus).write.parquet(args.output)
