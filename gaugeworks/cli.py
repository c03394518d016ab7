"""Command-line interface: ``python -m gaugeworks JOB --input SOURCE --output FOLDER [options]``.

Each job in ``gaugeworks.plans`` becomes a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from pathlib import Path
from textwrap import shorten
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.plans import (
    alerts,
    avro_topics,
    customers,
    dashboard,
    feeds,
    lateness,
    loads,
    monitoring,
    payloads,
    posts,
    replication,
    running,
    topics,
    windows,
)
from gaugeworks.session import start_session
from gaugeworks.sources.workspace import Workspace

Job = Callable[..., DataFrame]

_MODULES = (
    feeds,
    windows,
    running,
    alerts,
    lateness,
    dashboard,
    monitoring,
    loads,
    replication,
    topics,
    avro_topics,
    customers,
    payloads,
    posts,
)


def jobs() -> dict[str, Job]:
    """Return the public plan functions callable as ``job(spark, source)``, keyed by name."""

    def is_job(obj: Any) -> bool:
        if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
            return False
        positional_args = inspect.getfullargspec(obj).args
        return positional_args in (["spark", "source"], ["spark", "source", "output"])

    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if is_job(job)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeworks", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_io_arguments(subparser)
        for parameter in _get_job_parameters(job):
            _add_job_argument(subparser, parameter)
        if "pace" in inspect.signature(job).parameters:
            _add_trigger_arguments(subparser)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``output``, save its result under the job name."""
    job = jobs()[args.job]
    parameters = inspect.signature(job).parameters
    table_overrides = (entry.split("=", 1) for entry in args.table)
    source = (
        defaultdict(lambda: args.input, table_overrides) if args.table else args.input
    )
    workspace = Workspace(
        spark, args.output, database=args.database, brokers=args.brokers
    )
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    if "pace" in parameters:
        trigger_interval = args.every_seconds
        live = args.live or trigger_interval is not None
        batch_limits = args.files_per_batch, args.bytes_per_batch
        job_kwargs["pace"] = Pace(
            live, args.disorder_ms, trigger_interval, *batch_limits
        )
    if "output" in parameters:
        return job(spark, source, workspace, **job_kwargs)
    return workspace.save(args.job, job(spark, source, **job_kwargs))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gaugeworks").setLevel(logging.INFO)
    result_df = run(start_session(f"gaugeworks {args.job}"), args)
    if args.show:
        result_df.show(args.show)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.kind is p.KEYWORD_ONLY and p.name != "pace"]


def _add_io_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("input and output")
    group.add_argument(
        "--input", required=True, help="folder, jdbc: URL or kafka://host:port"
    )
    group.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=SOURCE",
        help="take one input table from another source",
    )
    group.add_argument(
        "--output", required=True, help="folder for results and checkpoints"
    )
    group.add_argument(
        "--database", metavar="URL", help="write tables to this JDBC database"
    )
    group.add_argument("--brokers", metavar="HOST:PORT", help="publish topics to Kafka")
    group.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )


def _add_trigger_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("pace")
    group.add_argument(
        "--live", action="store_true", help="more input will follow this run"
    )
    group.add_argument(
        "--every-seconds", type=float, help="keep running, live, at this interval"
    )
    group.add_argument(
        "--files-per-batch", type=int, help="read at most this many files at once"
    )
    group.add_argument("--bytes-per-batch", type=int, help="or about this many bytes")
    group.add_argument(
        "--disorder-ms",
        type=int,
        default=BACKLOG.disorder_ms,
        help="tolerated disorder on live input (default: %(default)s)",
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    converters = {
        "int": (int, "N"),
        "float": (float, "X"),
        "str": (_text, "TEXT|@FILE"),
    }
    convert, metavar = converters.get(
        type_name, (lambda given: json.loads(_text(given)), "JSON|@FILE")
    )
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=convert, metavar=metavar, required=True)
    else:
        default = parameter.default
        help_text = shorten(
            f"default: {default if type_name == 'str' else json.dumps(default)}", 80
        )
        parser.add_argument(
            flag, type=convert, metavar=metavar, default=default, help=help_text
        )


def _text(given: str) -> str:
    return (
        Path(given[1:]).read_text(encoding="utf-8") if given.startswith("@") else given
    )
