"""Command-line interface: ``python -m binledger <job> <source> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from binledger.catalog import all_jobs
from binledger.streaming.runner import CATCH_UP, Pace

# Maps a job parameter's type annotation to its argparse settings.
_OPTIONS = {
    "AsOf": {"type": date.fromisoformat},
    "date": {"type": date.fromisoformat},
    "date | None": {"type": date.fromisoformat},
    "Collection[date]": {"type": date.fromisoformat, "nargs": "+"},
    "tuple[int, int]": {"type": int, "nargs": 2},
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "Fraction": {"type": Fraction},
    "str": {},
    "str | None": {},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a Spark session configured by ``spark-submit``."""
    options = vars(_build_parser().parse_args(argv))
    job, result_dir, num_rows = (
        options.pop(name) for name in ("job", "result_dir", "rows")
    )
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("binledger").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"binledger {job.__name__}").getOrCreate()
    result = job(spark, **options)
    if isinstance(result, DataFrame) and result_dir:
        result.write.parquet(result_dir)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="binledger", description="Run a report or a job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "source", help="a folder of <table>.parquet exports, or a store"
    )
    parser.add_argument(
        "--result-dir", help="write the result to this new folder as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation == "Pace":
            parser.add_argument(
                "--files-per-batch", type=int, default=CATCH_UP.files_per_batch
            )
            parser.add_argument(
                "--every", help='keep running, and look for files e.g. "1 minute"'
            )
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=date.today() if parameter.name == "as_of" else parameter.default,
            help=None if required else "default: %(default)s",
            **_OPTIONS[parameter.annotation],
        )
