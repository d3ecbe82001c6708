"""Command-line interface: ``python -m tallyhouse JOB DATA_DIR [options]``. Job parameters become options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.reshape import create_literal_df
from tallyhouse.plans import maintenance
from tallyhouse.plans.catalog import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.lake import Lake


def compact(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Merge the batches of a table in an output folder into well-sized files."""
    return create_literal_df(
        spark,
        ["table_name", "batches"],
        [(table, len(Lake.at(spark, data_dir).compact(table)))],
    )


COMMANDS = {**JOBS, **maintenance.COMMANDS, "compact": compact}


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS, program: str = "tallyhouse"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="folder of input tables, delivered files or a loaded warehouse",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows of the result to print",
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(option, type=parameter.annotation, required=True)
            elif isinstance(default, bool):
                subparser.add_argument(
                    option, action=argparse.BooleanOptionalAction, default=default
                )
            else:
                subparser.add_argument(
                    option,
                    type=str if default is None else type(default),
                    default=default,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = "tallyhouse",
) -> int:
    """Run one of ``jobs`` and return the exit code: 1 if it stopped on purpose."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"{program} {job_name}")
    try:
        result = jobs[job_name](spark, **options)
    except TallyhouseError as error:
        print(f"{job_name} failed: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.show(num_rows, truncate=False)
    return 0
