"""Command-line entry point for all jobs: ``python -m returnlens JOB INPUT_DIR [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame

from returnlens import plans, streaming
from returnlens.models.search import FULL_GRIDS, QUICK_GRIDS
from returnlens.operators.valuation import Assumptions
from returnlens.session import build_session

Job = Callable[..., DataFrame]

_GRIDS = {"quick": QUICK_GRIDS, "full": FULL_GRIDS}

# Job parameters that can be set from the command line. Each job exposes only those in its signature.
_OPTIONS = {
    "output_dir": {
        "help": "where the job writes its files (default: a new folder under spark.checkpoint.dir)"
    },
    "model_dir": {"help": "a saved model to use (default: train one first)"},
    "grids": {
        "choices": _GRIDS,
        "help": "how many model settings to try (default: full)",
    },
    "max_fit_rows": {
        "type": int,
        "help": "the size of the sample that tree models learn from, if there are more rows",
    },
    "settings_dir": {
        "help": "a folder with feature_ranges and category_targets (default: the standard ones)"
    },
    "year": {"type": int, "help": "the year to test predictions on"},
    "seed": {"type": int, "help": "the seed of all random choices"},
}

# Jobs that accept valuation assumptions expose one option per Assumptions field.
_ASSUMPTIONS = {
    field.name: {"type": float, "help": f"default: {field.default}"}
    for field in fields(Assumptions)
}


def find_jobs() -> dict[str, Job]:
    """Discover public functions in the job packages that take a SparkSession and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                hints = func.__annotations__
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and "spark" in hints
                    and hints["return"] is DataFrame
                ):
                    jobs[name] = func
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="returnlens", description="Return-risk and customer-value jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="the folder with the job's input")
        subparser.add_argument(
            "--result-dir",
            help="a new folder in which to store the returned table as Parquet",
        )
        parameters = inspect.signature(job).parameters
        job_options = {
            option: spec for option, spec in _OPTIONS.items() if option in parameters
        }
        for option, spec in (
            job_options | (_ASSUMPTIONS if "assumptions" in parameters else {})
        ).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", default=argparse.SUPPRESS, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("input_dir")
    result_dir = options.pop("result_dir")
    if "grids" in options:
        options["grids"] = _GRIDS[options["grids"]]
    if overrides := {
        name: options.pop(name) for name in _ASSUMPTIONS if name in options
    }:
        options["assumptions"] = Assumptions(**overrides)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("returnlens").setLevel(logging.INFO)
    result_df = job(build_session(f"returnlens {job.__name__}"), input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = result_df.sparkSession.read.parquet(result_dir)
    result_df.show(truncate=100)
