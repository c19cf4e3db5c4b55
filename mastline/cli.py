"""Command-line interface with one subcommand per plan. A plan's keyword-only parameters become its options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from mastline.functions.clock import parse_input_time
from mastline.functions.windows import Period
from mastline.runtime import build_session, run_folder
from mastline.sources.tables import CATALOG_PREFIX

PLAN_MODULES = """
    activity quality tasks history complaints lifecycle hygiene network subscribers streams learning""".split()
UNITS = {"m": "minutes", "h": "hours", "d": "days"}


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    modules = [
        importlib.import_module(f"mastline.plans.{name}") for name in PLAN_MODULES
    ]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    plan = discover_plans()[options.pop("plan")]
    output_dir = options.pop("out")
    # Tables in a named database need a metastore to persist after the application exits.
    uses_catalog = options.get("database") or options.get("data_dir", "").startswith(
        CATALOG_PREFIX
    )
    spark = build_session(
        settings={"spark.sql.catalogImplementation": "hive"} if uses_catalog else None
    )
    with run_folder(spark):
        result = plan(spark, **options)
        if output_dir:
            result.write.parquet(output_dir, mode="errorifexists")
        else:
            result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mastline", description="Mobile-network analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in discover_plans().items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__.splitlines()[0], description=plan.__doc__
        )
        type_hints = get_type_hints(plan)
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.name == "data_dir":
                subparser.add_argument("data_dir", help="folder of the input tables")
            elif parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, **_argument_options(parameter, type_hints[parameter.name])
                )
        subparser.add_argument(
            "--out",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )
    return parser


def moment(text: str) -> datetime:
    """Parse a timestamp in ISO 8601 or day-first format."""
    return datetime.fromisoformat(text) if "-" in text else parse_input_time(text)


def length(text: str) -> timedelta:
    """Parse a duration such as ``90m``, ``3h`` or ``7d``."""
    if not (match := re.fullmatch(r"(\d+)([mhd])", text)):
        raise ValueError(text)
    return timedelta(**{UNITS[match[2]]: int(match[1])})


def period(text: str) -> Period:
    """Parse a time range in ``start/end`` format."""
    start, end = map(moment, text.split("/"))
    return start, end


def _argument_options(parameter: inspect.Parameter, arg_type: type) -> dict:
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is list:
        options["nargs"], arg_type = "+", get_args(arg_type)[0]
    return {
        **options,
        "type": {datetime: moment, timedelta: length, Period: period}.get(
            arg_type, arg_type
        ),
    }
