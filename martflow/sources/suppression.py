"""Suppression lists, which keep erased data out of a bronze table when the same rows are redelivered.

A list stores only digests of the rows as they were before erasure. Each digest is paired with the name of the redacted
column, or with null if the whole row was deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    collect_set,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from martflow.functions.names import column
from martflow.operators.joins import skew_join
from martflow.sources.landing import INGEST_TIME
from martflow.sources.loads import METADATA_COLUMNS, LoadTable
from martflow.sources.storage import materialize

_DIGEST, _BLANKED = "_digest", "_blanked"


def suppression_table(table: str) -> str:
    """Return the name of a bronze table's suppression list."""
    return f"{table}_suppressed"


def row_digest(df: DataFrame) -> Column:
    """Return a SHA-256 of a row's non-null source columns, sorted by name. It is stable when columns are added."""
    source_columns = sorted(set(df.columns) - {*METADATA_COLUMNS, INGEST_TIME})
    row_json = to_json(
        struct(*map(column, source_columns)),
        {"ignoreNullFields": "true", "timeZone": "UTC"},
    )
    return unhex(sha2(row_json, 256))


def add_to_suppression_list(
    df: DataFrame, table: str, redacted_column: str | None = None
) -> None:
    """Record bronze rows so that redelivered copies are dropped or, if given, have `redacted_column` set to null."""
    spark = df.sparkSession
    entries_df = df.select(
        row_digest(df).alias(_DIGEST),
        lit(redacted_column).cast("string").alias(_BLANKED),
    ).distinct()
    suppression_list = LoadTable.find(spark, suppression_table(table))
    entries_df = materialize(
        entries_df.subtract(suppression_list.rows().select(entries_df.columns))
        if suppression_list
        else entries_df
    )
    if not entries_df.isEmpty():
        suppression_list = suppression_list or LoadTable.create(
            spark, suppression_table(table), entries_df.schema
        )
        suppression_list.append(entries_df, suppression_list.last_load + 1)


def apply_suppression_list(df: DataFrame, table: str) -> DataFrame:
    """Remove previously erased data from incoming bronze rows. Return `df` unchanged if the table has no list."""
    suppression_list = LoadTable.find(df.sparkSession, suppression_table(table))
    if not suppression_list:
        return df
    redacted_columns = [
        row[0]
        for row in suppression_list.rows().select(_BLANKED).distinct().collect()
        if row[0] in df.columns
    ]
    suppressions_df = (
        suppression_list.rows()
        .groupBy(_DIGEST)
        .agg(collect_set(coalesce(_BLANKED, lit(""))).alias(_BLANKED))
    )
    joined_df = skew_join(
        df.withColumn(_DIGEST, row_digest(df)), suppressions_df, _DIGEST, "left"
    )

    def is_retained(name: str) -> Column:
        return ~coalesce(array_contains(_BLANKED, name), lit(False))

    redactions = {
        name: when(is_retained(name), column(name)) for name in redacted_columns
    }
    return joined_df.filter(is_retained("")).select(
        [redactions.get(name, column(name)).alias(name) for name in df.columns]
    )
