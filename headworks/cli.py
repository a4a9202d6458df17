"""Command-line interface for listing and running jobs, and locating current and superseded outputs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from headworks.jobs import JOBS, JOBS_BY_AREA
from headworks.learning.boosting import LEARNERS, LINEAR
from headworks.learning.estimators import LAST_TRAINING_YEAR
from headworks.session import build_session, releasing_scratch
from headworks.sources.raw import RawTables
from headworks.sources.schemas import SCHEMAS
from headworks.sources.store import OVERWRITTEN_KINDS, Store


def summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def run_job(
    spark: SparkSession, name: str, input_dir: str, output_dir: str, **options: object
) -> DataFrame:
    """Run a job by name, passing only the ``options`` that its signature accepts.

    If the job has no ``output_dir`` parameter, its result is written to a table named after the job.
    """
    job = JOBS[name]
    parameters = inspect.signature(job).parameters
    kwargs = {
        key: value
        for key, value in {"output_dir": output_dir, **options}.items()
        if key in parameters
    }
    result = job(spark, input_dir, **kwargs)
    return (
        result
        if "output_dir" in kwargs
        else Store(spark, output_dir).write_table(name, result)
    )


def _list(_: argparse.Namespace) -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:<33}{summary(job)}")


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session()
    raw = RawTables(spark, arguments.input)
    raw.require(*(name for name in SCHEMAS if raw.location(name).exists()))
    options = {
        "last_training_year": arguments.train_until,
        "learner": arguments.learner,
        "prepared_dir": arguments.prepared,
    }
    for name in arguments.jobs:
        with releasing_scratch():
            result = run_job(spark, name, arguments.input, arguments.output, **options)
            if arguments.show:
                result.show(arguments.show, truncate=False)


def _locate(arguments: argparse.Namespace) -> None:
    revision = (
        Store(build_session(), arguments.output)
        .revisions(arguments.kind, arguments.name)
        .current()
    )
    if revision is None:
        raise SystemExit(f"{arguments.output} has no {arguments.kind}/{arguments.name}")
    print(revision.path)


def _superseded(arguments: argparse.Namespace) -> None:
    for folder in Store(build_session(), arguments.output).superseded():
        print(folder.path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="headworks", description="Spark jobs for urban water utilities."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe every job").set_defaults(command=_list)

    run = commands.add_parser("run", help="run jobs, one after the other")
    run.add_argument("jobs", nargs="+", choices=JOBS, metavar="job")
    run.add_argument(
        "--input",
        required=True,
        help="folder of the raw tables, or of the prepared ones",
    )
    run.add_argument("--output", required=True, help="folder for the results")
    run.add_argument(
        "--prepared",
        help="folder in which models_run keeps the prepared tables (default: the output)",
    )
    run.add_argument(
        "--learner",
        choices=LEARNERS,
        default=LINEAR,
        help="for the demand, water-use and drought models",
    )
    run.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of each result",
    )
    run.add_argument(
        "--train-until",
        type=int,
        default=LAST_TRAINING_YEAR,
        metavar="YEAR",
        help="forecasts learn from the years up to this one and are tested on the next (default: %(default)s)",
    )
    run.set_defaults(command=_run)

    locate = commands.add_parser(
        "locate", help="print the folder that holds an output's current revision"
    )
    locate.add_argument("kind", choices=OVERWRITTEN_KINDS)
    locate.add_argument("name")
    locate.add_argument("--output", required=True, help="folder of the results")
    locate.set_defaults(command=_locate)

    superseded = commands.add_parser(
        "superseded", help="print the folders that newer revisions have replaced"
    )
    superseded.add_argument("--output", required=True, help="folder of the results")
    superseded.set_defaults(command=_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headworks").setLevel(logging.INFO)
    arguments.command(arguments)
