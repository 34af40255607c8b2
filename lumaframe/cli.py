"""Command-line interface: ``python -m lumaframe JOB [inputs] [--output FOLDER] [options]``."""

import argparse
import ast
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lumaframe.location import Location
from lumaframe.plans import (
    evaluation,
    features,
    ingest,
    models,
    monitoring,
    preprocessing,
    splits,
    streams,
    tensors,
    training,
    transforms,
    visual_words,
)
from lumaframe.runtime import start_session
from lumaframe.sources.inputs import Inputs
from lumaframe.sources.tables import overwrite_table
from lumaframe.training import recipes

_MODULES = [ingest, preprocessing, transforms, splits, features, visual_words]
_MODULES += [models, training, evaluation, monitoring, tensors, streams]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
RECIPES = {
    name: item
    for name, item in vars(recipes).items()
    if isinstance(item, recipes.Recipe)
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its inputs and parameters as options."""
    parser = argparse.ArgumentParser(prog="lumaframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        input_group = subparser.add_argument_group("inputs", inspect.getdoc(Inputs))
        for field in dataclasses.fields(Inputs):
            input_group.add_argument(
                _to_flag(field.name), nargs="+" if field.default == () else None
            )
        subparser.add_argument(
            "--output", help="folder for the job's outputs, or else its result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    parameters = inspect.signature(job).parameters
    input_names = {field.name for field in dataclasses.fields(Inputs)} & options.keys()
    inputs = Inputs(**{name: options.pop(name) for name in input_names})
    result_folder = None if "output" in parameters else options.pop("output", None)
    if "recipe" in parameters:
        recipe = RECIPES.get(options.get("recipe"), parameters["recipe"].default)
        options["recipe"] = recipe.adjusted(**dict(options.pop("set", [])))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lumaframe").setLevel(logging.INFO)
    spark = start_session(job.__name__)
    result_df = job(spark, inputs, **options)
    if result_folder:
        result_df = overwrite_table(
            result_df, Location.resolve(spark, result_folder), "result"
        )
    result_df.show(truncate=40)


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "recipe":
        parser.add_argument(
            "--recipe", choices=RECIPES, metavar="NAME", help=", ".join(RECIPES)
        )
        parser.add_argument(
            "--set",
            nargs="+",
            type=_setting,
            metavar="FIELD=VALUE",
            help="changes to the recipe",
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            _to_flag(parameter.name), action=argparse.BooleanOptionalAction
        )
    elif parameter.name != "output":
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        parser.add_argument(
            _to_flag(parameter.name),
            type=arg_type,
            help=f"default: {parameter.default}",
        )


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
