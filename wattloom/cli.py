"""Command-line interface: `python -m wattloom JOB INPUT_DIR [options]`. Options come from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from wattloom.catalog import Jobs, jobs
from wattloom.models.regressor import FeatureMismatch
from wattloom.session import (
    SIDE_STORE_CONF,
    STRICT_CONF,
    TIME_FORMAT_CONF,
    build_session,
)
from wattloom.sources.inputs import InputError


def _add_job_subparser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    parser.add_argument("input_dir", help="the folder that holds the input tables")
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name in ("time_format", "strict"):
            continue
        hint = hints[parameter.name]
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=next(iter(typing.get_args(hint)), hint),
            nargs="*" if typing.get_origin(hint) is Sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )
    parser.add_argument(
        "--time-format",
        metavar="FORMAT",
        help="of the times, such as dd.MM.yyyy HH:mm, or infer",
    )
    parser.add_argument(
        "--strict",
        action="store_const",
        const="true",
        help="refuse inputs with a bad time or count",
    )
    parser.add_argument(
        "--side-store",
        metavar="PATH",
        help="take the side tables from this published store",
    )
    parser.add_argument(
        "--save-result",
        metavar="PATH",
        help="write the returned table to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print; default: 20",
    )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Household energy analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> int:
    """Run the job named in `argv` and return an exit code. `offered` defaults to all jobs in the catalog."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("save_result")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    read_conf = {
        TIME_FORMAT_CONF: options.pop("time_format"),
        STRICT_CONF: options.pop("strict"),
    }
    read_conf[SIDE_STORE_CONF] = options.pop("side_store")
    spark = build_session(
        f"wattloom {job_name}",
        settings={key: value for key, value in read_conf.items() if value},
    )
    try:
        result_df = offered[job_name](spark, **options)
    except (InputError, FeatureMismatch, FileExistsError, FileNotFoundError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    if show_rows:
        result_df.show(show_rows)
    return 0
