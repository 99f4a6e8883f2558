"""Test helpers for building small inputs and collecting results."""

from __future__ import annotations

import csv
import io
import itertools
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from martflow.queries.archive import create_summary_df
from martflow.sources.storage import unique_name
from martflow.sources.tables import VERSION_SEPARATOR


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the given DDL `schema`. Dates and timestamps may be ISO strings."""
    return create_summary_df(spark, list(rows), schema)


def create_df_from_csv(spark: SparkSession, csv_text: str) -> DataFrame:
    """Create a DataFrame of string columns from CSV text with a header. Empty fields become null."""
    columns, *records = csv.reader(io.StringIO(csv_text.strip("\n")))
    schema = ", ".join(f"{name} string" for name in columns)
    return create_df(
        spark, schema, (tuple(value or None for value in record) for record in records)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted by all columns, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted rows."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_csv_lines(df: DataFrame) -> list[str]:
    """Collect rows as CSV lines, preserving row order and formatting floats to two decimal places."""

    def format_value(value: object) -> str:
        return (
            ""
            if value is None
            else f"{value:.2f}" if isinstance(value, float) else str(value)
        )

    return [",".join(map(format_value, row)) for row in df.collect()]


def land(landing_dir: str | Path, content: str, modified: float | None = None) -> None:
    """Write a new file to a landing directory, optionally backdating its modification time."""
    path = Path(landing_dir) / f"{unique_name()}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    if modified is not None:
        os.utime(path, (modified, modified))


def list_table_names(spark: SparkSession, namespace: str) -> set[str]:
    """Return the table names in a namespace, with version suffixes removed."""
    return {
        row.tableName.partition(VERSION_SEPARATOR)[0]
        for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()
    }


def list_files(directory: str | Path, pattern: str = "*.parquet") -> set[Path]:
    """Recursively list matching files on disk, including those that no table references."""
    return {path for path in Path(directory).rglob(pattern) if path.is_file()}


def get_checkpoint_source_paths(checkpoint: str) -> set[str]:
    """Return the paths in a file stream's source log, all of which the driver has listed and holds in memory."""
    log_files = list_files(f"{checkpoint.removeprefix('file://')}/sources", "[0-9]*")
    return {
        json.loads(line)["path"]
        for log_file in log_files
        for line in log_file.read_text().splitlines()[1:]
    }


@contextmanager
def stage_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage planned inside the block."""
    sc, task_counts = spark.sparkContext, []
    scheduler = sc._jsc.sc().dagScheduler()
    tracker = sc.statusTracker()
    first_job_id = scheduler.numTotalJobs()
    yield task_counts
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, scheduler.numTotalJobs())
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute `df` and return the name and metrics of each node in its final physical plan, in pre-order."""
    df.collect()
    plan_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            stack.append(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
            continue
        metrics, children = node.metrics().toSeq(), node.children()
        metric_pairs = (metrics.apply(index) for index in range(metrics.size()))
        plan_metrics.append(
            (node.nodeName(), {pair._1(): pair._2().value() for pair in metric_pairs})
        )
        stack.extend(
            children.apply(index) for index in reversed(range(children.size()))
        )
    return plan_metrics


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle."""
    return [
        metrics["shuffleRecordsWritten"]
        for name, metrics in collect_plan_metrics(df)
        if name == "Exchange"
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def interrupted_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise from invocation number `call` onward, and expect the block to fail with that error."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= call:
            raise SimulatedCrash("made-up interruption")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="made-up interruption"
    ):
        yield
