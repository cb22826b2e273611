"""Command-line interface: ``python -m emberfit JOB DATA_DIR [--setting VALUE ...]``.

Each job is a subcommand. Its optional parameters become flags, except keyword-only ones, which take code.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from emberfit.plans import (
    checkpoints,
    classifier_scoring,
    classifier_training,
    examples,
    images,
    line_scoring,
    line_training,
    parameters,
    runs,
)
from emberfit.sources.tables import write_table
from emberfit.streaming import feeds, progress, scans
from emberfit.streaming.runner import StreamOptions

_JOB_MODULES = (
    examples,
    line_training,
    line_scoring,
    checkpoints,
    images,
    classifier_training,
    classifier_scoring,
    parameters,
    runs,
    feeds,
    scans,
    progress,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, param in inspect.signature(function).parameters.items():
        if param.annotation is StreamOptions:
            _add_arguments(parser, StreamOptions)
        elif param.default is not param.empty and param.kind is not param.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=next(iter(typing.get_args(param.annotation)), param.annotation),
                nargs="+" if typing.get_origin(param.annotation) is tuple else None,
                default=param.default,
                help=None if param.default is None else "default: %(default)s",
            )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberfit", description="Train and score models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet table instead of showing it",
        )
        subparser.add_argument(
            "--spark-ui",
            action="store_true",
            help="serve Spark's web page while the job runs",
        )
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job from ``modules``. On failure, the process exits with a traceback and non-zero status."""
    job_kwargs = vars(_build_parser(modules).parse_args(argv))
    job, result_path, spark_ui = (
        job_kwargs.pop(name) for name in ("job", "result", "spark_ui")
    )
    if "options" in inspect.signature(job).parameters:
        options = {
            field.name: job_kwargs.pop(field.name)
            for field in dataclasses.fields(StreamOptions)
        }
        job_kwargs["options"] = StreamOptions(**options)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("emberfit").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"emberfit {job.__name__}")
        .config("spark.ui.enabled", spark_ui)
        .getOrCreate()
    )
    result = job(spark, **job_kwargs)
    if result_path:
        write_table(result, result_path)
    else:
        result.show()
