"""Tests for incremental ingestion from date-partitioned folders with a lookback window. All files are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from martflow.config import BronzeEntity, ConfigError
from martflow.layers import bronze
from martflow.layers.bronze import ingest_evolving
from martflow.sources import csv_files
from martflow.sources.loads import SOURCE_FILE, LoadTable
from martflow.sources.tables import TableConflictError
from tests.helpers import land, collect_sorted_rows


@pytest.fixture
def entity(workspace) -> BronzeEntity:
    source_path = f"{workspace.folder}/2030-01-01/in [x]"
    return BronzeEntity(
        source_path,
        workspace.table("bronze"),
        workspace.checkpoint("bronze"),
        ["a"],
        lookback_days=2,
    )


def read_bronze_values(workspace) -> list[str]:
    return [value for (value,) in collect_sorted_rows(workspace.read("bronze"), "a")]


def ingest_files(
    spark, entity: BronzeEntity, values_by_folder: dict[str, str], **options: int
) -> None:
    for folder, value in values_by_folder.items():
        land(f"{entity.source_path}/{folder}", f"a\n{value}\n")
    ingest_evolving(spark, entity, **options)


def test_ingests_late_files_only_within_lookback_window(spark, workspace, entity):
    ingest_files(spark, entity, {})
    ingest_files(
        spark,
        entity,
        {
            "2024-02-27": "1",
            "2024-02-28": "2",
            "day=2024-03-01": "3",
            "2024-02-30": "no day",
        },
    )
    ingest_files(
        spark,
        entity,
        {
            "2024-02-27": "too late",
            "2024-02-28/hour=7": "4",
            "2024-02-29": "5",
            "2024-09-09": "6",
        },
    )
    ingest_files(spark, replace(entity, lookback_days=900), {"2024-09-07": "7"})
    assert read_bronze_values(workspace) == list("1234567")
    ingested_files = collect_sorted_rows(
        workspace.read("bronze_files"), "run_no", "landed_at"
    )
    expected = [
        "2 02-27",
        "2 02-28",
        "2 03-01",
        "3 02-28",
        "3 02-29",
        "3 09-09",
        "4 09-07",
    ]
    assert [
        f"{run_no} {landed_at:%m-%d}" for run_no, landed_at in ingested_files
    ] == expected


def test_file_index_partition_count_stays_small(spark, workspace, entity, monkeypatch):
    monkeypatch.setattr(bronze, "_INDEX_BATCHES", 3)
    ingest_files(
        spark,
        replace(entity, max_files_per_trigger=1),
        {f"2024-01-0{day}": str(day) for day in range(1, 8)},
    )
    assert len(LoadTable.open(spark, workspace.table("bronze_files")).parts) == 2
    assert workspace.read("bronze_files").count() == 7


@pytest.mark.parametrize("large_bytes", [1 << 20, 4])
def test_file_index_paths_match_source_file_column(
    spark, workspace, entity, monkeypatch, large_bytes
):
    monkeypatch.setattr(csv_files, "_LARGE_FILE_BYTES", large_bytes)
    folder = Path(entity.source_path, "2024-01-01")
    folder.mkdir(parents=True)
    for name, content in {
        "empty.csv": "",
        "head.csv": "a,b\n",
        "50% {é}, [1]*?+#.csv": "b,a\nx,1\n",
    }.items():
        (folder / name).write_text(content)
    for _ in range(2):
        ingest_evolving(spark, entity)
    bronze_df = workspace.read_with_origins("bronze").withColumnRenamed(
        SOURCE_FILE, "file"
    )
    joined_df = workspace.read("bronze_files").join(bronze_df, "file", "left")
    assert collect_sorted_rows(joined_df, "bytes", "header", "a") == [
        (0, None, None),
        (4, "a,b", None),
        (8, "b,a", "1"),
    ]


def test_future_dated_folder_does_not_block_current_date(spark, workspace, entity):
    ingest_files(spark, entity, {"9024-01-01": "1"})
    ingest_files(spark, entity, {str(date.today()): "2"})
    assert read_bronze_values(workspace) == ["1", "2"]


def test_rejects_checkpoint_layout_change_and_negative_lookback(spark, entity):
    ingest_files(spark, entity, {"2024-01-01": "1"})
    with pytest.raises(TableConflictError, match="flat folder"):
        ingest_evolving(spark, replace(entity, lookback_days=None))
    with pytest.raises(ConfigError, match="lookback_days"):
        replace(entity, lookback_days=-1)
