"""Command-line interface for running jobs. Each job's parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame

from haysift.cluster import CHECKPOINT_SETTING
from haysift.errors import DataError
from haysift.plans import (
    datasets,
    exploration,
    ingestion,
    models,
    preparation,
    score_log,
    similarity,
    studies,
    tuning,
)
from haysift.session import build_session
from haysift.streaming import jobs as streams

_JOB_MODULES = (
    datasets,
    ingestion,
    exploration,
    preparation,
    similarity,
    models,
    tuning,
    studies,
    score_log,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="haysift", description="Find rare events in very large tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Require an explicit output directory so later runs can resume or load a saved model.
            is_required = (
                parameter.default is inspect.Parameter.empty
                or parameter.name == "output_dir"
            )
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_get_arg_converter(parameter.annotation),
                required=is_required,
                default=None if is_required else parameter.default,
                help=(
                    None
                    if is_required or parameter.default is None
                    else "default: %(default)s"
                ),
            )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        subparser.add_argument(
            "--checkpoint-dir",
            help=f"sets {CHECKPOINT_SETTING}, a folder that all executors share",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command line and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("result")
    checkpoint_dir = options.pop("checkpoint_dir")
    spark = build_session(
        settings={CHECKPOINT_SETTING: checkpoint_dir} if checkpoint_dir else None
    )
    try:
        result_df = job(spark, **options)
    except DataError as error:
        raise SystemExit(f"haysift: {error}") from error
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(50, truncate=40)


def _get_arg_converter(annotation: Any) -> Callable[[str], Any]:
    arg_types = set(get_args(annotation) or [annotation]) - {type(None)}
    if arg_types == {int, float}:
        return lambda text: int(text) if text.isdigit() else float(text)
    return arg_types.pop()
