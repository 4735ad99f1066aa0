"""Command-line interface: ``wardflow JOB SOURCE [options]``. Options are derived from each job function's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from wardflow.plans import (
    audits,
    history,
    loading,
    reports,
    requests,
    sites,
    staffing,
    streams,
    upkeep,
)
from wardflow.session import build_session
from wardflow.sources.files import TABLE_FORMATS, write_table

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    requests,
    staffing,
    upkeep,
    loading,
    sites,
    audits,
    history,
    streams,
)


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Argparse settings by type annotation. Parameters of other types, such as a policy, can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str | None": {"type": str},
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "timedelta": {"type": _minutes, "metavar": "MINUTES"},
    "timedelta | None": {"type": _minutes, "metavar": "MINUTES"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, str] | None": {"type": _json_file, "metavar": "JSON_FILE"},
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardflow", description="Hospital operations on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            help="a folder of tables, an earlier job's output, or OUTPUT/site=NAME",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                flag = f"--{parameter.name.replace('_', '-')}"
                argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **argparse_kwargs,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows here instead of showing a few",
        )
        subparser.add_argument("--save-as", default="parquet", choices=TABLE_FORMATS)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_dir = options.pop("save")
    file_format = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_dir:
        write_table(result, output_dir, file_format)
    else:
        result.show(truncate=60)
