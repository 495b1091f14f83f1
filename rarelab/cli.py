"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from rarelab import plans, streaming
from rarelab.runtime import build_session
from rarelab.sources.database import Database, extract_table
from rarelab.sources.folders import require_absent, write_table

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name: the public functions it defines that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def find_jobs() -> dict[str, Job]:
    """Return ``extract_table`` and all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {extract_table.__name__: extract_table}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    prog: str = "rarelab",
    description: str = "Rare-event classification on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text generated from job signatures and docstrings."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        docstring = inspect.getdoc(job).replace("``", "")
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_option(subparser, parameter)
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--save", metavar="FOLDER", help="write the returned table there as Parquet"
        )
        result_group.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    if parameter.name == "database":
        group = subparser.add_argument_group("database")
        group.add_argument("--url", required=required, help="JDBC URL")
        group.add_argument(
            "--driver", help="JDBC driver class, if the URL does not imply it"
        )
        group.add_argument(
            "--credentials", metavar="FILE", help='JSON file with "user" and "password"'
        )
    elif parameter.name == "rename":
        subparser.add_argument(
            flag,
            type=json.loads,
            metavar="JSON",
            help='such as {"HOLDER": "holder_name"}',
        )
    elif annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        is_list = get_origin(annotation) is Sequence
        element_type = next(iter(get_args(annotation)), annotation)
        subparser.add_argument(
            flag,
            type=element_type if element_type in (int, float) else str,
            nargs="*" if is_list else None,
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def _load_database_config(
    url: str | None, driver: str | None, credentials_path: str | None
) -> Database | None:
    """Build the JDBC config. Credentials are read from a file because CLI arguments are visible to all local users."""
    if url is None:
        return None
    credentials = (
        json.loads(Path(credentials_path).read_text(encoding="utf-8"))
        if credentials_path
        else {}
    )
    return Database(url, credentials.get("user"), credentials.get("password"), driver)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job, optionally save its result, and print the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    n_rows = options.pop("show")
    if "url" in options:
        options["database"] = _load_database_config(
            options.pop("url"), options.pop("driver"), options.pop("credentials")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rarelab").setLevel(logging.INFO)
    spark = build_session(f"rarelab {job.__name__}")
    if output_path:
        require_absent(spark, output_path)
    result_df = job(spark, **options)
    (write_table(result_df, output_path) if output_path else result_df).show(
        n_rows, truncate=60
    )
