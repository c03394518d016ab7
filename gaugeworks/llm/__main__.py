"""Command-line entry point: ``python -m gaugeworks.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from gaugeworks.llm import queries
from gaugeworks.session import start_session

JOBS = (
    queries.document_languages,
    queries.page_texts,
    queries.near_duplicate_classes,
    queries.repeats_removed,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.token_round_trips,
)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="gaugeworks.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    return parser.parse_args(argv)


if __name__ == "__main__":
    arguments = parse()
    spark = start_session(f"gaugeworks {arguments.job.__name__}")
    arguments.job(spark, arguments.input).write.parquet(arguments.output)
