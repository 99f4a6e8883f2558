"""Tests for executor-side listing and reading of files in a flat mounted directory. All files are synthetic."""

from __future__ import annotations

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from martflow.config import BronzeEntity
from martflow.layers.bronze import file_index_table, ingest_evolving
from martflow.sources.loads import SOURCE_FILE, LoadTable
from martflow.sources.mounted import MountedFolder
from martflow.sources.tables import TableConflictError
from tests.helpers import land, collect_sorted_rows, get_checkpoint_source_paths


@pytest.fixture
def entity(workspace, tmp_path) -> BronzeEntity:
    return BronzeEntity(
        str(tmp_path / "in"), workspace.table("bronze"), str(tmp_path / "checkpoint")
    )


def test_stream_checkpoints_one_path_per_batch_and_ingests_oldest_files_first(
    spark, workspace, entity
):
    for i in range(30):
        land(entity.source_path, f"n\n{i}\n", modified=10_000 - i // 4)
    entity = replace(entity, max_files_per_trigger=14)
    ingest_evolving(spark, entity, max_batches=1)
    assert {
        int(n) for (n,) in collect_sorted_rows(workspace.read("bronze"), "n")
    } == set(range(16, 30))
    land(entity.source_path, "n\n30\n", modified=1)
    ingest_evolving(spark, entity)
    assert sorted(
        int(n) for (n,) in collect_sorted_rows(workspace.read("bronze"), "n")
    ) == list(range(31))
    assert len(get_checkpoint_source_paths(entity.checkpoint)) == 4


def test_file_filtering_and_paths_match_native_spark_listing(
    spark, workspace, entity, monkeypatch
):
    hidden_files = [
        ".a.csv",
        "_a.csv",
        "a.csv._COPYING_",
        "_temporary/a.csv",
        ".staging/a.csv",
    ]
    files = {name: b"a\nhidden\n" for name in hidden_files}
    files |= {
        "50% é,+#;'.csv": b"a\n1\n",
        "_day=1/x y/b.csv": b"b,a\nx,2\n",
        "empty.csv": b"",
    }
    files["50% packed.csv.gz"] = gzip.compress(b"a\n3\n")
    for name, content in files.items():
        path = Path(entity.source_path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    def ingest_and_collect(name: str) -> tuple[list[tuple], list[tuple]]:
        table = workspace.table(name)
        ingest_evolving(
            spark,
            replace(entity, target_table=table, checkpoint=workspace.checkpoint(name)),
        )
        return collect_sorted_rows(
            LoadTable.open(spark, table).rows(), "a", SOURCE_FILE
        ), collect_sorted_rows(spark.table(file_index_table(table)))

    mounted_result = ingest_and_collect("by_tasks")
    assert [value for value, _ in mounted_result[0]] == ["1", "2", "3"]
    monkeypatch.setattr(MountedFolder, "find", lambda *_: None)
    assert mounted_result == ingest_and_collect("by_spark")


def test_resumes_from_checkpoint_created_with_native_spark_listing(
    spark, workspace, entity, monkeypatch
):
    land(entity.source_path, "a\n1\n")
    with monkeypatch.context() as patch:
        patch.setattr(MountedFolder, "find", lambda *_: None)
        ingest_evolving(spark, entity)
    land(entity.source_path, "a\n2\n")
    ingest_evolving(spark, entity)
    assert collect_sorted_rows(workspace.read("bronze"), "a") == [("1",), ("2",)]


def test_missing_source_directory_raises(spark, entity):
    Path(entity.source_path).mkdir()
    ingest_evolving(spark, entity)
    with pytest.raises(TableConflictError, match="mounted disk"):
        ingest_evolving(
            spark, replace(entity, source_path=f"{entity.source_path}/absent")
        )
