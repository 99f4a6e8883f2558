"""Compaction of the small files that frequent runs create in the bronze and silver layers."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession

from martflow.config import Config
from martflow.session import run_concurrently
from martflow.sources.loads import LoadTable

log = logging.getLogger(__name__)


def compact_layers(
    spark: SparkSession, config: Config, rows_per_file: int = 2_000_000
) -> None:
    """Compact small files in the configured bronze, silver and quarantine tables.

    Rows, ingest timestamps and load ids are preserved, so silver and streaming jobs resume from their checkpoints
    whether or not they have read the compacted rows. Files that are at least half the target size are skipped, as are
    externally managed tables. Do not run this during ingestion.
    """

    def compact_table(table_name: str) -> None:
        if table := LoadTable.find(spark, table_name):
            table.compact(rows_per_file)
        else:
            log.warning(
                "%s is missing or is written by another program, and is not compacted",
                table_name,
            )

    run_concurrently(
        spark, {name: partial(compact_table, name) for name in config.layer_tables}
    )
