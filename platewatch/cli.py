"""Run a job from the command line: ``python -m platewatch JOB SOURCE [options]``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from platewatch.plans.catalog import jobs
from platewatch.session import build_session
from platewatch.sources.tables import write_full_refresh


def _parse_count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# argparse settings keyed by the job parameter's type annotation. Other types are read as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": _parse_count_or_all, "metavar": "N|all"},
    float: {"type": float},
    datetime.date: {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "*"},
}


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a subcommand per job in ``offered`` (default: all), with an option per parameter."""
    parser = argparse.ArgumentParser(
        prog="platewatch", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="where the job reads from")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--output", metavar="PATH", help="save the result here as Parquet"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    args = vars(build_parser(offered).parse_args(argv))
    job, num_rows, output_path = map(args.pop, ("job", "show", "output"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    spark = build_session(dict(args.pop("conf") or ()))
    result_df = job(spark, **args)
    (write_full_refresh(result_df, output_path) if output_path else result_df).show(
        num_rows, truncate=40
    )
