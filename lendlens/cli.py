"""Command-line interface: ``python -m lendlens JOB --data-dir DIR [--output-dir DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from lendlens import plans, streaming
from lendlens.learning.candidates import FULL_SEARCH, QUICK_SEARCH
from lendlens.session import build_session
from lendlens.sources.versions import VersionedTable

# A job's first parameter is the session, and its second is one of these input paths.
_INPUT_PATH_PARAMS = ("data_dir", "csv_path", "service_dir")

_OPTIONS = {
    "data_dir": {"help": "folder that holds the input tables"},
    "csv_path": {"help": "CSV file, or folder of CSV files with the same header"},
    "output_dir": {"help": "folder for tables, reports and models"},
    "service_dir": {
        "help": "output folder of a training job; also holds the monitoring state"
    },
    "model_name": {"help": "the candidate model to use"},
    "tokenizer_dir": {"help": "folder of tokenizer files; by default TOKENIZER_DIR"},
    "monitored": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "columns to watch for drift",
    },
    "sample_rows": {
        "type": int,
        "help": "train on a random sample of at most this many loans",
    },
}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``modules`` by name. Scans ``plans`` and ``streaming`` by default."""
    modules = modules or [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, _is_job)
        if func.__module__ == module.__name__
    }


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        "lendlens", description="Run a job and show its result."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="also store the whole result in this folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(*modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(*modules).parse_args(argv))
    job, master, n_rows, save_dir = (
        args.pop(key) for key in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lendlens").setLevel(logging.INFO)
    spark = build_session(master)
    result_df = job(spark, **args)
    if save_dir:
        result_df = VersionedTable(spark, save_dir).publish(result_df)
    result_df.show(n_rows, truncate=40)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    leading_params = list(inspect.signature(member).parameters)[:2]
    return leading_params in [
        ["spark", path_param] for path_param in _INPUT_PATH_PARAMS
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "candidates":
        subparser.add_argument(
            "--full-search",
            dest="candidates",
            action="store_const",
            const=FULL_SEARCH,
            default=QUICK_SEARCH,
            help=f"try {len(FULL_SEARCH)} larger models instead of {len(QUICK_SEARCH)} small ones",
        )
    elif parameter.name in _OPTIONS:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **_OPTIONS[parameter.name],
        )
