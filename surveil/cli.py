"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from surveil.catalog import JOBS, JOBS_BY_CATEGORY, get_job_description
from surveil.session import get_session
from surveil.sources.extracts import MissingColumnsError
from surveil.sources.store import Store


def list_jobs(_: argparse.Namespace) -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:<34}{get_job_description(job)}")


def run_job(arguments: argparse.Namespace) -> None:
    spark = get_session(arguments.master)
    job = JOBS[arguments.job]
    options = {
        "output_dir": arguments.output,
        "run_time": arguments.run_time or datetime.now(UTC),
    }
    options |= {"current_week": arguments.week} if arguments.week else {}
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, arguments.input, **job_kwargs)
    if "output_dir" not in job_kwargs or arguments.save_result:
        store = Store(spark, arguments.output)
        write = store.write_csv if arguments.save_result == "csv" else store.write
        result_df = write(f"results/{arguments.job}", result_df)
    result_df.show(arguments.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="surveil",
        description="Public-health ingestion and incidence jobs on Spark.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="show every job and its purpose").set_defaults(
        command=list_jobs
    )

    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.set_defaults(command=run_job)
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'surveil list'"
    )
    run_cmd.add_argument("--input", required=True, help="folder of the input tables")
    run_cmd.add_argument(
        "--output", required=True, help="folder for the job's tables and the audit log"
    )
    run_cmd.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="names the run; repeat it to resume",
    )
    run_cmd.add_argument(
        "--week",
        type=date.fromisoformat,
        help="a day of the week that a nowcast takes as now",
    )
    run_cmd.add_argument(
        "--save-result",
        choices=["parquet", "csv"],
        help="write the result to results/<job> as well",
    )
    run_cmd.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("surveil").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, MissingColumnsError) as error:
        parser.exit(1, f"surveil: {error}\n")
