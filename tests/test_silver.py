"""Tests for incremental, checkpointed validation of a bronze table. All data is synthetic."""

from __future__ import annotations

import dataclasses

import pytest

from martflow.config import BronzeEntity, Config, SilverEntity
from martflow.layers.bronze import run_bronze
from martflow.layers.silver import run_silver
from martflow.operators.rules import Rule
from martflow.session import ConcurrentJobsError
from tests.helpers import land, collect_sorted_rows

A_NOT_NULL_RULE = Rule("a", "is_not_null")


@pytest.fixture
def config(workspace) -> Config:
    bronze = BronzeEntity(
        f"{workspace.folder}/in",
        workspace.table("bronze"),
        workspace.checkpoint("bronze"),
    )
    silver = SilverEntity(
        bronze.target_table,
        workspace.table("silver"),
        workspace.checkpoint("silver"),
        {},
        [A_NOT_NULL_RULE],
    )
    return Config({"x": bronze}, {"x": silver})


def test_failed_entity_resumes_after_last_committed_batch_without_blocking_others(
    spark, workspace, config
):
    for content in ("a\n1\n", "a\n2\n"):
        land(config.bronze["x"].source_path, content)
        run_bronze(spark, config)
    valid_entity = dataclasses.replace(config.silver["x"], max_files_per_trigger=1)
    other_entity = dataclasses.replace(
        valid_entity,
        target_table=workspace.table("other"),
        checkpoint=workspace.checkpoint("other"),
    )
    failing_entity = dataclasses.replace(
        valid_entity,
        data_quality_filters=[Rule("a", "if(a = '2', raise_error('made up'), true)")],
    )
    with pytest.raises(ConcurrentJobsError, match="^x failed"):
        run_silver(spark, Config(silver={"x": failing_entity, "other": other_entity}))
    assert (
        collect_sorted_rows(workspace.read("silver"), "a") == [("1",)]
        and workspace.read("other").count() == 2
    )
    run_silver(spark, Config(silver={"x": valid_entity, "other": other_entity}))
    assert (
        collect_sorted_rows(workspace.read("silver"), "a")
        == collect_sorted_rows(workspace.read("other"), "a")
        == [("1",), ("2",)]
    )
