"""LoadTable exposes each row exactly once across rewrites and compactions, even when they are interrupted."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from martflow.sources.following import LoadSink, load_incrementally
from martflow.sources.loads import LOAD, LoadTable
from martflow.sources.publishing import drop_table
from martflow.sources.tables import TableConflictError
from tests.helpers import list_files, create_df, interrupted_at, collect_sorted_rows


def create_load_table(workspace, *load_sizes: int) -> LoadTable:
    """Create a table of consecutive IDs with one load per given size, each split across two files."""
    spark, start_id = workspace.spark, 0
    table = LoadTable.create(spark, workspace.table("numbers"), spark.range(0).schema)
    for load_id, size in enumerate(load_sizes, start=1):
        table.append(spark.range(start_id, start_id + size, numPartitions=2), load_id)
        start_id += size
    return table


def ids(workspace, table_name: str = "numbers") -> list[int]:
    """Return the sorted IDs visible to a reader that queries the table by name."""
    return sorted(
        row.id for row in workspace.spark.table(workspace.table(table_name)).collect()
    )


def test_append_is_idempotent_and_supports_schema_evolution(spark, workspace):
    table = create_load_table(workspace, 2, 0)
    table.append(spark.range(9), 2)
    table.append(create_df(spark, "note string, ID long", [("new", 7)]), 3)
    assert collect_sorted_rows(workspace.read("numbers")) == [
        (0, None),
        (1, None),
        (7, "new"),
    ]
    assert collect_sorted_rows(
        LoadTable.open(spark, table.name).rows(after=1), "id", LOAD
    ) == [(7, 3)]
    with pytest.raises(TableConflictError, match="stores note as string"):
        table.append(create_df(spark, "note int", [(1,)]), 4)


def test_delete_rewrites_only_affected_partitions(spark, workspace):
    table = create_load_table(workspace, 4, 4, 1)
    files_before = list_files(workspace.folder)
    table.delete(create_df(spark, "id long", [(5,), (8,), (99,)]))
    assert (
        ids(workspace) == [0, 1, 2, 3, 4, 6, 7]
        and LoadTable.open(spark, table.name).last_load == 3
    )
    assert {
        path.parent.name for path in files_before & list_files(workspace.folder)
    } == {"_part=1-1-0"}


def test_compaction_skips_full_files_and_is_idempotent(spark, workspace):
    table = create_load_table(workspace, 4, 0, 4, 100, 30, 30, 30, 30)
    full_files = {
        path for path in list_files(workspace.folder) if "_part=4-4-0" in str(path)
    }
    table.compact(rows_per_file=50)
    files_after = list_files(workspace.folder)
    assert (
        [part[:2] for part in table.parts] == [(1, 3), (4, 4), (5, 8)]
        and full_files < files_after
        and len(files_after) == 1 + 2 + 3
    )
    LoadTable.open(spark, table.name).compact(rows_per_file=50)
    assert list_files(workspace.folder) == files_after and ids(workspace) == list(
        range(228)
    )


@pytest.mark.parametrize("statement", range(1, 11))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, workspace, statement
):
    table = create_load_table(workspace, 3, 3)
    with interrupted_at(SparkSession, "sql", statement):
        table.compact(rows_per_file=50)
    assert ids(workspace) == list(range(6))
    table = LoadTable.open(spark, table.name)
    assert table.rows().count() == 6
    table.append(spark.range(6, 7), 3)
    table.compact(rows_per_file=50)
    assert ids(workspace) == list(range(7)) and len(list_files(workspace.folder)) == 1


def test_incremental_load_resumes_within_compacted_partition_and_rejects_replaced_source(
    spark, workspace
):
    def copy_new_loads() -> None:
        sink = LoadSink(
            spark,
            workspace.table("copy"),
            workspace.checkpoint("copy"),
            spark.range(0).schema,
        )
        load_incrementally(
            workspace.table("numbers"), sink, lambda df: df, batch_size=1
        )

    table = create_load_table(workspace, 2, 2, 2)
    with interrupted_at(LoadTable, "append", call=2):
        copy_new_loads()
    assert ids(workspace, "copy") == [0, 1]
    table.compact(rows_per_file=50)
    copy_new_loads()
    copy_new_loads()
    assert ids(workspace, "copy") == list(range(6))

    drop_table(spark, table.name)
    create_load_table(workspace, 1)
    with pytest.raises(TableConflictError, match="was replaced"):
        copy_new_loads()
