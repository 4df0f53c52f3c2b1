"""Command-line interface that exposes each job and standard query as a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import NoneType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace import plans, streaming
from millrace.session import build_session


def discover_jobs() -> Iterator[Callable]:
    """Yield the jobs defined in ``plans`` and ``streaming``.

    A job is a public function that takes a SparkSession and returns a DataFrame, a StreamingQuery or None.
    """
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(job)
                    and job.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    hints = inspect.get_annotations(job)
                    if hints.get("spark") is SparkSession and hints["return"] in (
                        DataFrame,
                        StreamingQuery,
                        None,
                    ):
                        yield job


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Spark jobs for paper-mill sensor data."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in discover_jobs():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
        if inspect.get_annotations(job)["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="write the returned rows as Parquet to this new folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                help="otherwise print this many (default: 20)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then wait for its streaming query to terminate, or write or show its DataFrame."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output", None)
    show_rows = args.pop("show", 0)
    master = args.pop("master")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    result = job(
        SparkSession.getActiveSession()
        or build_session(f"millrace {job.__name__}", master),
        **args,
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    elif show_rows:
        result.show(show_rows, truncate=False)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive the ``add_argument`` keyword arguments from a parameter's annotation and default."""
    accepted_types = (parameter.annotation, *get_args(parameter.annotation))
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if bool in accepted_types:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if get_origin(parameter.annotation) is Literal:
        return {**kwargs, "choices": get_args(parameter.annotation)}
    if Sequence[str] in accepted_types:
        return {**kwargs, "nargs": "+"}
    if Mapping[str, str] in accepted_types:
        return {**kwargs, "type": json.loads, "metavar": "JSON"}

    def value(text: str) -> Any:
        if text == "none" and NoneType in accepted_types:
            return None
        if int in accepted_types and (str not in accepted_types or text.isdecimal()):
            return int(text)
        return float(text) if float in accepted_types else text

    return {**kwargs, "type": value}
