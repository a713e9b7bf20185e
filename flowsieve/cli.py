"""Command-line interface for running a job on text files or a plan on a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from flowsieve.errors import OutputConflictError, UntrainableDataError
from flowsieve.functions.sampling import DEFAULT_SEED, REPEAT_SEEDS, validate_seed
from flowsieve.jobs.regression_job import (
    run_multi_seed_regression_job,
    run_inferred_width_job,
    run_regression_job,
)
from flowsieve.jobs.tree_job import run_multi_seed_tree_job, run_tree_job
from flowsieve.plans import (
    evaluation,
    intake,
    preparation,
    regression,
    selection,
    streams,
    trees,
)
from flowsieve.session import build_session
from flowsieve.workspace import temporary_tables

_SINGLE_RUN_JOBS = {
    "tree": run_tree_job,
    "regression": run_regression_job,
    "regression-any-width": run_inferred_width_job,
}
_MULTI_SEED_JOBS = {
    "tree-runs": run_multi_seed_tree_job,
    "regression-runs": run_multi_seed_regression_job,
}
_PLAN_MODULES = (intake, preparation, selection, trees, regression, evaluation, streams)
_PLAN_OPTIONS = ("output", "seed")
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and inspect.getmodule(plan) is module
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input or output, exit with a message instead of a stack trace."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    try:
        args.run(args)
    except (UntrainableDataError, OutputConflictError) as error:
        raise SystemExit(f"flowsieve: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERRORS:
            raise
        raise SystemExit(f"flowsieve: {error}") from error


def _run_job(args: argparse.Namespace) -> None:
    spark = build_session(f"flowsieve {args.command}")
    args.job(spark, args.input, args.output, args.seed).show(truncate=80, vertical=True)


def _run_plan(args: argparse.Namespace) -> None:
    plan = discover_plans()[args.name]
    options = {
        name: vars(args)[name] for name in _PLAN_OPTIONS if vars(args)[name] is not None
    }
    if unsupported := options.keys() - inspect.signature(plan).parameters:
        raise SystemExit(f"flowsieve: {args.name} takes no --{min(unsupported)}")
    spark = build_session(f"flowsieve {args.name}")
    with temporary_tables(spark):
        result = plan(spark, args.tables, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(50, truncate=40)


def _list_plans(_args: argparse.Namespace) -> None:
    for name, plan in discover_plans().items():
        print(f"{name:32}{_get_docstring_summary(plan)}")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_seed(text: str) -> int:
    try:
        return validate_seed(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in (_SINGLE_RUN_JOBS | _MULTI_SEED_JOBS).items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "input", help="a file, folder or pattern of headerless CSV files"
        )
        job_parser.add_argument("output", help="the folder to write to")
        if name in _SINGLE_RUN_JOBS:
            job_parser.add_argument(
                "seed", type=_parse_seed, nargs="?", default=DEFAULT_SEED
            )
        else:
            job_parser.add_argument(
                "seed", type=_parse_seed, nargs="*", default=REPEAT_SEEDS
            )
        job_parser.set_defaults(run=_run_job, job=job)

    plan_parser = subparsers.add_parser(
        "plan", help="Run a plan on a folder of Parquet tables."
    )
    plan_parser.add_argument("name", choices=discover_plans(), metavar="name")
    plan_parser.add_argument("tables", help="the folder that holds the tables")
    plan_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet table"
    )
    plan_parser.add_argument(
        "--output", metavar="FOLDER", help="for the plan's own files and checkpoint"
    )
    plan_parser.add_argument(
        "--seed", type=_parse_seed, help="for a plan that splits the records"
    )
    plan_parser.set_defaults(run=_run_plan)

    subparsers.add_parser("plans", help="List the plans.").set_defaults(run=_list_plans)
    return parser
