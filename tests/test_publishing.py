"""Tests for atomic table overwrites and cleanup of old versions and temporary data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from martflow.operators.ranking import with_ranks
from martflow.session import run_concurrently
from martflow.sources import storage
from martflow.sources.publishing import drop_table, overwrite_table
from martflow.sources.tables import stored_versions
from tests.helpers import list_files, create_df, interrupted_at, collect_sorted_rows


def test_overwrite_is_atomic_for_reader_in_another_session(spark, workspace):
    table = workspace.table("mart")
    reader_session = spark.newSession()
    observed_counts = set()
    overwrite_table(spark.range(100), table)
    with ThreadPoolExecutor(1) as pool:
        for size in (200, 300, 400):
            future = pool.submit(
                overwrite_table, spark.range(size).withColumn(f"c{size}", lit(1)), table
            )
            while not future.done():
                observed_counts.add(reader_session.table(table).count())
            future.result()
    assert observed_counts <= {100, 200, 300, 400} and reader_session.table(
        table
    ).columns == ["id", "c400"]
    assert stored_versions(spark, table) == [3, 4]


@pytest.mark.parametrize("statement", range(3, 9))
def test_overwrite_interrupted_at_any_statement_needs_no_repair(
    spark, workspace, statement
):
    table = workspace.table("mart")
    for size in (1, 2):
        overwrite_table(spark.range(size), table)
    with interrupted_at(SparkSession, "sql", statement):
        overwrite_table(spark.range(3), table)
    assert spark.table(table).count() in (2, 3)
    overwrite_table(spark.range(4), table)
    assert (
        spark.table(table).count() == 4
        and len({path.parent for path in list_files(workspace.folder)}) == 2
    )
    drop_table(spark, table)
    assert not list_files(workspace.folder, "*")


def test_audit_runs_before_publish_and_can_reject_new_data(spark, workspace):
    def audit(staged_df: DataFrame) -> None:
        assert staged_df.count() >= spark.table(table).count(), "the mart has shrunk"

    table = workspace.table("mart")
    spark.range(5).write.saveAsTable(table)
    with pytest.raises(AssertionError, match="has shrunk"):
        overwrite_table(spark.range(2), table, audit)
    assert spark.table(table).count() == 5 and stored_versions(spark, table) == []
    overwrite_table(spark.range(7), table, audit)
    assert spark.table(table).count() == 7


def list_temp_checkpoint_files(spark, workspace) -> set:
    return list_files(spark.conf.get("spark.checkpoint.dir")) - list_files(
        workspace.folder
    )


def test_result_outlives_intermediates_and_is_deleted_on_scope_exit(spark, workspace):
    values_df = create_df(spark, "value double", [(2.0,), (5.0,)])
    initial_files = list_temp_checkpoint_files(spark, workspace)
    with pytest.raises(ZeroDivisionError), storage.scratch_scope(spark):
        ranked_df = storage.materialize_result(
            spark, lambda: with_ranks(values_df, "value", {"rank": []})
        )
        assert len(list_temp_checkpoint_files(spark, workspace) - initial_files) == len(
            ranked_df.inputFiles()
        )
        assert collect_sorted_rows(ranked_df) == [(2.0, 2), (5.0, 1)]
        run_concurrently(
            spark, {"other thread": lambda: storage.materialize(values_df)}
        )
        raise ZeroDivisionError
    assert list_temp_checkpoint_files(spark, workspace) == initial_files


def test_truncated_metadata_falls_back_to_previous_version(spark, tmp_path):
    for text in ("first", "second", "third"):
        storage.write_metadata(spark, str(tmp_path), text)
    assert (
        storage.read_metadata(spark, str(tmp_path)) == "third"
        and len(list_files(tmp_path, "*.json")) == 2
    )
    (tmp_path / "1.json").write_text('[3, "four')
    assert storage.read_metadata(spark, str(tmp_path)) == "third"
