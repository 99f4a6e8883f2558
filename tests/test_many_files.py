"""Ingestion cost scales with input size rather than file or split count. All test data is synthetic."""

from __future__ import annotations

import pytest

from martflow.layers.bronze import file_index_table, run_bronze
from martflow.session import clone_session
from martflow.sources import storage
from martflow.sources.landing import LandingFolder, restore_files
from tests.helpers import list_files, create_df, land, collect_sorted_rows, stage_tasks


def test_small_splits_are_combined_into_fewer_tasks(spark, workspace):
    config = workspace.config().only("products")
    expected = []
    folder = config.bronze["products"].source_path.removeprefix("file://")
    num_files = 10 * max(spark.sparkContext.defaultParallelism, 8)
    for file_id in range(num_files):
        rows = [
            (f"p{file_id}-{row_id}", f"c{row_id}")
            for row_id in range(200 if file_id % 4 else 2)
        ]
        lines = [("product_id", "product_category_name"), *rows]
        land(
            folder,
            "\n"
            + "\n".join(",".join(line[:: 1 if file_id % 2 else -1]) for line in lines),
        )
        expected += rows
    land(folder, " \n" * 1000)
    with stage_tasks(spark) as task_counts:
        run_bronze(
            clone_session(spark, {"spark.sql.files.maxPartitionBytes": "1k"}), config
        )
    assert collect_sorted_rows(
        workspace.read("bronze_products"), "product_id", "product_category_name"
    ) == sorted(expected)
    assert (
        workspace.read(file_index_table("bronze_products"))
        .filter("header IS NULL")
        .count()
        == 1
    )
    assert max(task_counts) < num_files / 2


@pytest.mark.parametrize("in_subfolders", [False, True])
def test_restored_files_match_on_mounted_and_non_mounted_storage(
    spark, tmp_path, monkeypatch, in_subfolders
):
    rows = [
        (1, "2024-01-01", "a\r\né"),
        (1, "2024-01-01", "a\r\né"),
        (-2, "2024-01-02", ""),
        (None, None, None),
    ]
    files_df = create_df(spark, "file_id long, landed_on date, content string", rows)

    def restore_and_read(folder_name: str) -> list[tuple[str, bytes]]:
        folder = tmp_path / folder_name
        restore_files(files_df, str(folder), in_subfolders, in_subfolders)
        output_files = list_files(folder, "part*")
        return sorted(
            (str(path.parent.relative_to(folder)), path.read_bytes())
            for path in output_files
        )

    mounted_output = restore_and_read("on disk")
    assert len(list_files(tmp_path, "*")) == len(rows)
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    assert mounted_output == restore_and_read("in a store")


def test_split_files_are_written_without_sort(spark, workspace):
    config = workspace.config().only("products")
    folder = config.bronze["products"].source_path.removeprefix("file://")
    land(folder, "product_id\np")
    land(folder, "product_id\n" + "p\n" * 1000)
    run_bronze(
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": "1k"}), config
    )
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    recent_executions = (
        executions.apply(executions.size() - offset)
        for offset in range(1, min(executions.size(), 50) + 1)
    )
    plans = (execution.physicalPlanDescription() for execution in recent_executions)
    insert_plan = next(
        plan for plan in plans if "WriteFiles" in plan and "Scan csv" in plan
    )
    assert (
        workspace.read("bronze_products").count() == 1001
        and "Sort (" not in insert_plan
    )


@pytest.mark.parametrize("lookback_days", [None, 3])
def test_listing_many_files_on_mounted_storage_triggers_no_spark_job(
    spark, tmp_path, lookback_days
):
    def count_stages(num_files: int) -> int:
        for _ in range(num_files):
            land(tmp_path / f"landing{num_files}" / "2024-01-01", "a\n1")
        folder = LandingFolder(
            spark,
            f"{tmp_path}/landing{num_files}",
            f"{tmp_path}/checkpoint{num_files}",
            lookback_days,
        )
        with stage_tasks(spark) as task_counts:
            assert folder.infer_schema().headers.files == num_files
        return len(task_counts)

    assert count_stages(40) == count_stages(30)
