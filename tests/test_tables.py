"""Tests for table overwrites, upserts and the shared scratch directory."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date, raise_error

from martflow.sources import storage
from martflow.sources.merge import merge_into, store_batch, read_stored_rows
from martflow.sources.publishing import overwrite_table
from tests.helpers import create_df, collect_sorted_rows


def test_overwrite_creates_namespace_and_replaces_rows_and_schema(spark):
    table = f"fresh_{storage.unique_name()}.mart"
    overwrite_table(create_df(spark, "a int", [(1,)]), table)
    overwrite_table(create_df(spark, "b string, c int", [("x", 2)]), table)
    assert spark.table(table).columns == ["b", "c"] and collect_sorted_rows(
        spark.table(table)
    ) == [("x", 2)]


def test_failed_overwrite_preserves_existing_table(spark, workspace):
    overwrite_table(create_df(spark, "a int", [(1,)]), workspace.table("mart"))
    with pytest.raises(Exception, match="made-up fault"):
        overwrite_table(
            spark.range(1).filter(raise_error("made-up fault").isNull()),
            workspace.table("mart"),
        )
    assert collect_sorted_rows(workspace.read("mart")) == [(1,)]


def test_rewriting_batch_overwrites_only_that_batch(spark, workspace):
    for batch_id, value in [(0, "a"), (1, "b"), (1, "c")]:
        store_batch(
            create_df(spark, "value string", [(value,)]),
            workspace.table("log"),
            batch_id,
        )
    assert collect_sorted_rows(read_stored_rows(spark, workspace.table("log"))) == [
        ("a",),
        ("c",),
    ]


def test_merge_upserts_rows_and_rewrites_only_affected_partitions(spark, workspace):
    partition_dates = iter(["2024-01-01", "2024-02-01", "2024-03-01", None])

    def upsert_and_list_files(*rows: tuple) -> set[str]:
        changes_df = create_df(spark, "key string, value int", rows).withColumn(
            "day", lit(next(partition_dates)).cast("date")
        )
        merge_into(workspace.table("state"), changes_df, ["key"], "day")
        return set(workspace.read("state").inputFiles())

    initial_files = upsert_and_list_files(("a", 1), ("b", 1))
    upsert_and_list_files((None, 1), ("c", 1))
    assert initial_files <= upsert_and_list_files((None, 2), ("d", 2))
    upsert_and_list_files(("a", 3))
    assert collect_sorted_rows(workspace.read("state"), "key", "value") == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 1),
        ("d", 2),
    ]


def test_additive_merge_is_idempotent_per_run(spark, workspace):
    def sum_totals(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum("total").alias("total"), *(F.max(c).alias(c) for c in ("run", "day"))
        )

    for run_id in (1, 1, 2, 2):
        changes_df = create_df(
            spark,
            "key string, total bigint, run int",
            [("a", 10, run_id), (f"new {run_id}", 1, run_id)],
        )
        dated_df = changes_df.withColumn("day", make_date(lit(2024), "run", lit(1)))
        merge_into(
            workspace.table("totals"),
            dated_df,
            ["key"],
            "day",
            sum_totals,
            once_per="run",
        )
    assert collect_sorted_rows(workspace.read("totals"), "key", "total") == [
        ("a", 20),
        ("new 1", 1),
        ("new 2", 1),
    ]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
