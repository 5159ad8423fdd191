"""Run a corpus job on a directory of Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chatyard.llm.jobs import JOBS
from chatyard.plans.parameters import parse_parameters
from chatyard.session import local_session
from chatyard.staging import temporary_results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write or show its result."""
    parser = ArgumentParser(prog="python -m chatyard.llm", description=__doc__)
    parser.add_argument("name", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of the tables")
    parser.add_argument(
        "parameters", nargs="*", metavar="key=value", help="to replace a default"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; default: show its top"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args(argv)

    spark = (
        local_session(options.local)
        if options.local
        else SparkSession.builder.getOrCreate()
    )
    job = JOBS[options.name]
    with temporary_results():
        result = job(
            spark, options.data_dir, **parse_parameters(job, options.parameters)
        )
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
