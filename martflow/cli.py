"""Command-line interface, intended to be run by a scheduler or through spark-submit.

`martflow JOB CONFIG...` keeps the configured tables up to date, and `martflow query NAME DATA_DIR` runs a
report, audit or model on a data directory.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from martflow.config import ConfigError, load_config
from martflow.layers.bronze import run_bronze
from martflow.layers.compaction import compact_layers
from martflow.layers.erasure import erase_inactive
from martflow.layers.gold import drop_marts, run_gold
from martflow.layers.refresh import (
    ingest_and_validate,
    reattach_tables,
    refresh_pipeline,
)
from martflow.layers.release import release_quarantine
from martflow.layers.retraction import retract_resent
from martflow.layers.silver import rebuild_silver, run_silver
from martflow.layers.star import load_star
from martflow.queries.catalogue import all_queries
from martflow.session import build_session
from martflow.sources.storage import scratch_scope

JOBS = {
    "bronze": run_bronze,
    "silver": run_silver,
    "gold": run_gold,
    "daily": ingest_and_validate,
    "refresh": refresh_pipeline,
    "rebuild-silver": rebuild_silver,
    "star": load_star,
    "compact": compact_layers,
    "retract-resent": retract_resent,
    "release": release_quarantine,
    "erase-inactive": erase_inactive,
    "drop-marts": drop_marts,
}


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.strip().splitlines()[0]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got '{text}'")
    return name, value


def _run_job(options: argparse.Namespace) -> None:
    config = load_config(*options.config, **dict(options.set))
    if options.only:
        config = config.only(*options.only)
    spark = build_session(dict(options.conf))
    reattach_tables(spark, config)
    job_args = [options.cutoff] if "cutoff" in options else []
    JOBS[options.command](spark, config, *job_args)


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session(dict(options.conf))
    with scratch_scope(spark):
        result_df = all_queries()[options.name](spark, options.data_dir)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:34}{_docstring_summary(query)}")


def _parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    parser = argparse.ArgumentParser(prog="martflow")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_func in JOBS.items():
        job = subparsers.add_parser(
            name, parents=[spark_parser], help=_docstring_summary(job_func)
        )
        job.add_argument(
            "config",
            nargs="+",
            help="YAML configuration; later files override earlier ones",
        )
        job.add_argument(
            "--set", help="a variable of the configuration", **key_value_kwargs
        )
        job.add_argument(
            "--only",
            nargs="+",
            metavar="ENTITY",
            help="limit bronze and silver to these",
        )
        job.set_defaults(run=_run_job)
        if job_func is erase_inactive:
            job.add_argument(
                "--cutoff",
                required=True,
                type=date.fromisoformat,
                help="the first day that is retained",
            )

    query = subparsers.add_parser(
        "query", parents=[spark_parser], help="Run one query over a data folder."
    )
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="as listed by 'martflow queries'",
    )
    query.add_argument("data_dir", help="the folder with the raw tables")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    query.set_defaults(run=_run_query)
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message if the configuration is missing or invalid."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martflow").setLevel(logging.INFO)
    try:
        options.run(options)
    except ConfigError as error:
        parser.error(str(error))
