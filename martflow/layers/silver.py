"""Silver layer: append new bronze rows that pass the configured validation rules to one table per entity."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from martflow.config import Config, ConfigError, SilverEntity
from martflow.session import run_concurrently
from martflow.sources.following import (
    LoadSink,
    load_incrementally,
    is_checkpoint_used,
    read_source_rows,
)
from martflow.sources.loads import QUARANTINE_ID, LoadTable
from martflow.sources.publishing import drop_unused_versions
from martflow.sources.tables import TableConflictError

log = logging.getLogger(__name__)

_Job = Callable[[], LoadTable]


def _plan_entity_jobs(
    spark: SparkSession, name: str, entity: SilverEntity, afresh: bool
) -> dict[str, _Job]:
    def get_quarantine_rows(df: DataFrame) -> DataFrame:
        return entity.rejects(df).withColumn(QUARANTINE_ID, expr("uuid()"))

    def load_table(
        table: str, checkpoint: str, transform: Callable, schema: StructType
    ) -> LoadTable:
        sink = LoadSink(spark, table, checkpoint, schema, afresh)
        load_incrementally(
            entity.source_table, sink, transform, entity.max_files_per_trigger
        )
        return sink.table

    bronze = read_source_rows(spark, entity.source_table)
    jobs = {
        name: partial(
            load_table,
            entity.target_table,
            entity.checkpoint,
            entity.validate,
            entity.validate(bronze).schema,
        )
    }
    if entity.quarantine_table:
        sink_args = entity.quarantine_table, f"{entity.checkpoint}/quarantine"
        jobs[f"{name} quarantine"] = partial(
            load_table,
            *sink_args,
            get_quarantine_rows,
            get_quarantine_rows(bronze).schema,
        )
    return jobs


def _plan_jobs(
    spark: SparkSession, config: Config | None, afresh: bool = False
) -> dict[str, _Job]:
    """Plan the jobs for all entities up front, so an invalid rule fails before any table is modified."""
    if not config or not config.silver:
        raise ConfigError(
            "The silver layer needs a configuration with at least one silver entity."
        )
    jobs = {}
    for name, entity in config.silver.items():
        jobs.update(_plan_entity_jobs(spark, name, entity, afresh))
    return jobs


def run_silver(spark: SparkSession, config: Config | None) -> None:
    """Validate and load the bronze rows appended since the last run, for all configured entities concurrently.

    New bronze columns are added to the silver schema. If some entities fail, the others still finish, and a
    single error then lists the failures. The next run resumes each entity from its own checkpoint.
    """
    run_concurrently(spark, _plan_jobs(spark, config))
    log.info("Silver is stored for %s", ", ".join(config.silver))


def rebuild_silver(spark: SparkSession, config: Config | None) -> None:
    """Fully refresh the configured silver tables by revalidating all of bronze, for example after a rule change.

    Every entity needs an unused checkpoint; the old checkpoints are left untouched.
    Later calls to `run_silver` with the same configuration continue from the rebuild. Readers see the old tables
    until all new ones are complete, and keep seeing them if the rebuild fails.
    """
    jobs = _plan_jobs(spark, config, afresh=True)
    used_checkpoints = [
        entity.checkpoint
        for entity in config.silver.values()
        if is_checkpoint_used(spark, entity.checkpoint)
    ]
    if used_checkpoints:
        raise TableConflictError(
            f"A rebuild needs new checkpoints, but these have progress: {', '.join(used_checkpoints)}"
        )
    try:
        rebuilt_tables = run_concurrently(spark, jobs)
    except BaseException:
        for entity in config.silver.values():
            for table in entity.tables:
                drop_unused_versions(spark, table)
        raise
    for table in rebuilt_tables.values():
        table.publish()
    log.info("Silver is rebuilt for %s", ", ".join(config.silver))
