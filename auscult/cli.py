"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auscult.catalog import jobs
from auscult.errors import AuscultError, InvalidInputError
from auscult.session import build_session
from auscult.sources.storage import exists


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("auscult").setLevel(
        logging.WARNING if options["quiet"] else logging.INFO
    )
    job = jobs()[options["job"]]
    try:
        spark = build_session(options["master"])
        if options["result"] and exists(spark, options["result"]):
            raise InvalidInputError(f"{options['result']} already exists")
        _handle_result(job(spark, **_build_kwargs(job, options)), options["result"])
    except AuscultError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="auscult", description="Cardiovascular risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, else local[*]",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the whole result; by default its top is shown",
        )
        subparser.add_argument(
            "--quiet", action="store_true", help="log warnings and errors only"
        )
    return parser


def _get_parameters(
    target: Callable, defaults: object = None
) -> list[inspect.Parameter]:
    """Return the parameters of a job or settings class, excluding ``spark``.

    If ``defaults`` is a dataclass instance, its field values override the parameter defaults.
    """
    parameters = [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]
    if dataclasses.is_dataclass(defaults):
        return [
            parameter.replace(default=getattr(defaults, parameter.name))
            for parameter in parameters
        ]
    return parameters


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: object = None
) -> None:
    for parameter in _get_parameters(target, defaults):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation, parameter.default)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                _to_option_flag(parameter),
                required=True,
                **_get_argparse_kwargs(parameter.annotation),
            )
        else:
            kwargs = _get_argparse_kwargs(parameter.annotation)
            parser.add_argument(
                _to_option_flag(parameter),
                default=parameter.default,
                help="default: %(default)s",
                **kwargs,
            )


def _to_option_flag(parameter: inspect.Parameter) -> str:
    return "--" + parameter.name.replace("_", "-")


def _get_argparse_kwargs(annotation: type) -> dict:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is Mapping:
        return {"type": json.loads}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*"}
    return {"type": (typing.get_args(annotation) or [annotation])[0]}


def _build_kwargs(target: Callable, options: Mapping) -> dict:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else options[parameter.name]
        )
        for parameter in _get_parameters(target)
    }


def _handle_result(result: DataFrame | StreamingQuery | dict, path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2, ensure_ascii=False))
    elif path:
        result.write.parquet(path, mode="errorifexists")
    else:
        result.show(truncate=40)
