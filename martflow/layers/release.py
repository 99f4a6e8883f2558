"""Reprocess quarantined rows into silver once a repair or rule change makes them valid."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession

from martflow.config import Config, ConfigError, SilverEntity
from martflow.operators.rules import REJECTION_COLUMNS
from martflow.session import run_concurrently
from martflow.sources.following import CheckpointProgress, has_pending_load
from martflow.sources.loads import QUARANTINE_ID, LoadTable
from martflow.sources.storage import materialize, scratch_scope
from martflow.sources.tables import TableConflictError

log = logging.getLogger(__name__)


def _release_quarantined_rows(spark: SparkSession, entity: SilverEntity) -> None:
    silver, quarantine = (LoadTable.open(spark, name) for name in entity.tables)
    if has_pending_load(silver, entity.checkpoint):
        raise TableConflictError(
            f"The last run for {silver.name} did not finish. Run silver before a release."
        )
    progress = CheckpointProgress(spark, entity.checkpoint, "release")

    def finalize_release() -> None:
        released_df = silver.rows(progress["load"] - 1, progress["load"])
        if QUARANTINE_ID in released_df.columns:
            quarantine.delete(released_df.select(QUARANTINE_ID))
        progress.save(load=None)

    if progress.get("load"):
        finalize_release()
    valid_df = materialize(entity.validate(quarantine.rows().drop(*REJECTION_COLUMNS)))
    if not valid_df.isEmpty():
        progress.save(load=silver.last_load + 1)
        silver.append(valid_df, progress["load"])
        finalize_release()
        log.info("Rows of %s are released into %s", quarantine.name, silver.name)


def release_quarantine(spark: SparkSession, config: Config) -> None:
    """Move quarantined rows into silver if they are valid under the configured repairs and rules.

    The rows are appended as one load, without reading bronze, and keep their quarantine ids. Exactly those ids are
    then deleted from quarantine, so a release interrupted between the two steps is completed by the next run, even
    if the configuration has changed.
    """
    jobs = {
        name: partial(_release_quarantined_rows, spark, entity)
        for name, entity in config.silver.items()
        if entity.quarantine_table
    }
    if not jobs:
        raise ConfigError("A release needs a silver entity with a quarantine_table.")
    with scratch_scope(spark):
        run_concurrently(spark, jobs)
