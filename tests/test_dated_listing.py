"""Batch reads of date-partitioned files reuse the listing from file discovery. All input files are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrameReader
from martflow.sources.landing import LandingFolder
from tests.helpers import land, collect_sorted_rows


def test_batches_avoid_per_file_lookups(spark, tmp_path, monkeypatch):
    original_load = DataFrameReader.load
    loaded_paths = []
    batches = []

    def spy_load(reader, path, **options):
        loaded_paths.extend(path)
        return original_load(reader, path, **options)

    def record_batch(files, schema, batch_id):
        batches.append(
            collect_sorted_rows(files.headers().selectExpr("day(landed_at)", "header"))
        )

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    root = tmp_path / "50% {é}'s"
    folder = LandingFolder(
        spark, str(root), str(tmp_path / "checkpoint"), 3, max_files=4
    )
    for subfolder, header in {"day=2024-01-01": "a", "2024-01-02/late": "b"}.items():
        for _ in range(3):
            land(root / subfolder, header)
    folder.drain(record_batch)
    land(root / "day=2024-01-01", "c")
    land(root / "2024-01-02/later", "d")
    folder.drain(record_batch)
    assert batches == [
        [(1, "a")] * 3 + [(2, "b")],
        [(2, "b")] * 2,
        [(1, "c"), (2, "d")],
    ]
    assert len(loaded_paths) == 4


def test_file_list_is_not_broadcast(spark, tmp_path):
    plans = []
    land(tmp_path / "landing" / "2024-01-01", "a")
    folder = LandingFolder(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", 3)
    folder.drain(
        lambda files, *_: plans.append(
            files.headers()._jdf.queryExecution().executedPlan().toString()
        )
    )
    assert (
        "Scan binaryFile" in plans[0]
        and "Broadcast" not in plans[0]
        and "LocalTableScan" not in plans[0]
    )
