"""Idempotent writes to plain Parquet tables: appending numbered batches and upserting by key.

Both overwrite whole partitions, so retrying a failed write produces the same table. The exception is a merge
that crashes while Spark is swapping a partition folder: Parquet has no transaction to cover this, so the table
must be rebuilt. The tables have internal partition columns, which `read_stored_rows` drops.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from martflow.functions.times import month_number
from martflow.operators.joins import null_safe_join
from martflow.sources.buckets import (
    BUCKET,
    BUCKET_ID_LIMIT,
    bucket_for_keys,
    prune_buckets,
    sql_isin,
    require_buckets,
    choose_bucket_count,
)
from martflow.sources.storage import materialize, scratch_scope
from martflow.sources.tables import (
    create_namespace,
    merge_sink_schema,
    namespace_of,
    scan_table,
)

BATCH, MONTH = "_batch", "_month"
_INCOMING, _HOME = "_incoming", "_home"

# Encodes a month and a bucket as a single partition ID.
_PARTITION_ID_EXPR = f"{MONTH} * {BUCKET_ID_LIMIT}L + {BUCKET}"

CombineFn = Callable[[DataFrame, list[str]], DataFrame]


def month_partition(date_col: Column | str) -> Column:
    """Return the `MONTH` partition value for a date or timestamp. Nulls go to a separate partition."""
    return coalesce(
        month_number(col(date_col) if isinstance(date_col, str) else date_col), lit(-1)
    )


def collect_month_partitions(rows: DataFrame) -> list[int]:
    """Collect the rows' distinct `MONTH` values. The result is small, with at most one value per calendar month."""
    return sorted(row[MONTH] for row in rows.select(MONTH).distinct().collect())


def read_stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read a table written by this module, without its partition columns."""
    return scan_table(spark, table).drop(BATCH, MONTH, BUCKET)


def _overwrite_partitions(rows: DataFrame, table: str) -> None:
    spark = rows.sparkSession
    if rebalance_cols := [name for name in (MONTH, BUCKET) if name in rows.columns]:
        # Rebalance so that each task doesn't write a file to every partition. AQE splits the large partitions.
        rows = rows.hint("rebalance", *rebalance_cols)
    if spark.catalog.tableExists(table):
        merge_sink_schema(spark, table, rows.schema)
        empty_target_df = spark.table(table).limit(0)
        empty_target_df.unionByName(rows, allowMissingColumns=True).write.insertInto(
            table, overwrite=True
        )
    else:
        create_namespace(spark, namespace_of(table))
        writer = rows.write.format("parquet").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(
            *(name for name in (MONTH, BATCH, BUCKET) if name in rows.columns)
        ).saveAsTable(table)


def store_batch(
    rows: DataFrame, table: str, batch_id: int, dated_by: Column | str | None = None
) -> None:
    """Append rows under a batch ID. Writing the same ID again overwrites them.

    With `dated_by`, the table is also partitioned by the month of that date, so that readers can prune old months.
    """
    if dated_by is not None:
        rows = rows.withColumn(MONTH, month_partition(dated_by))
    _overwrite_partitions(rows.withColumn(BATCH, lit(batch_id).cast("long")), table)


def _drop_partitions(
    spark: SparkSession, table: str, partition_specs: Sequence[str]
) -> None:
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(f'PARTITION ({spec})' for spec in partition_specs)}"
        )


def store_bucketed_batch(
    rows: DataFrame, table: str, batch_id: int, keys: Sequence[str]
) -> None:
    """Like `store_batch`, but bucket by key to support `prune_buckets`. The bucket count depends on the row count."""
    spark = rows.sparkSession
    with scratch_scope(spark):
        rows = materialize(rows)
        if spark.catalog.tableExists(table):
            require_buckets(spark.table(table), table)
            # A previous attempt may have bucketed the batch differently.
            stale_partitions = spark.sql(
                f"SHOW PARTITIONS {table} PARTITION ({BATCH} = {batch_id})"
            ).collect()
            _drop_partitions(
                spark,
                table,
                [row.partition.replace("/", ", ") for row in stale_partitions],
            )
        store_batch(
            rows.withColumn(
                BUCKET, bucket_for_keys(keys, choose_bucket_count(spark, rows.count()))
            ),
            table,
            batch_id,
        )


def overwrite_months(rows: DataFrame, table: str, months: Sequence[int]) -> None:
    """Overwrite the given `MONTH` partitions with `rows`, dropping those that receive no rows."""
    rows = materialize(rows)
    empty_months = set(months) - set(collect_month_partitions(rows))
    _overwrite_partitions(rows, table)
    _drop_partitions(
        rows.sparkSession, table, [f"{MONTH} = {month}" for month in empty_months]
    )


def _prefer_incoming_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    has_incoming = F.max(_INCOMING).over(Window.partitionBy(*keys))
    return (
        rows.withColumn("_replaced", has_incoming)
        .filter(col(_INCOMING) == col("_replaced"))
        .drop("_replaced")
    )


def merge_into(
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    dated_by: str,
    combine: CombineFn = _prefer_incoming_rows,
    once_per: str | None = None,
) -> None:
    """Upsert `changes` into `table`, using null-safe matching on `keys`.

    `changes` must already be reduced to a bounded number of rows per key. `combine(rows, group)` receives the
    union of existing and incoming rows, and must return at least one row per `group`. By default, incoming rows
    replace existing ones. If `combine` is not idempotent, set `once_per` to a column holding an increasing run
    number, and runs already applied to a key are skipped.

    A key is permanently assigned to the earliest `dated_by` month in the batch that inserted it. If `dated_by`
    is one of the keys, only the affected months are read and rewritten. Otherwise each month is bucketed by key:
    key columns are scanned in the buckets that could contain a changed key, and a bucket is rewritten only if
    it contains or receives one.
    """
    spark = changes.sparkSession
    target_df = scan_table(spark, table) if spark.catalog.tableExists(table) else None
    with scratch_scope(spark):
        if dated_by in keys:
            changes, partition_expr = (
                changes.withColumn(MONTH, month_partition(dated_by)),
                MONTH,
            )
            changes = changes if target_df is None else materialize(changes)
        else:
            if target_df is not None:
                require_buckets(target_df, table)
            changes, partition_expr = (
                _assign_partitions(changes, target_df, keys, dated_by),
                _PARTITION_ID_EXPR,
            )
        if target_df is not None:
            affected_ids = (
                partition_id
                for (partition_id,) in changes.selectExpr(partition_expr)
                .distinct()
                .collect()
            )
            changes = _merge_rows(
                target_df.filter(sql_isin(partition_expr, affected_ids)),
                changes,
                keys,
                combine,
                once_per,
            )
        _overwrite_partitions(changes, table)


def _assign_partitions(
    changes: DataFrame, target_df: DataFrame | None, keys: Sequence[str], dated_by: str
) -> DataFrame:
    """Assign each change to its key's existing month and bucket, or to a bucket with capacity if the key is new.

    Collects at most one row per table partition to the driver.
    """
    spark = changes.sparkSession
    bucket_sizes = defaultdict(dict)
    changes = materialize(
        changes.withColumn(
            MONTH, F.min(month_partition(dated_by)).over(Window.partitionBy(*keys))
        )
    )
    if target_df is None:
        changes = changes.withColumn(BUCKET, lit(None).cast("int"))
    else:
        pruned_df = prune_buckets(target_df, changes, keys)
        key_locations = pruned_df.select(*keys, col(MONTH).alias(_HOME), BUCKET)
        key_locations = null_safe_join(
            key_locations, changes.select(*keys), keys, "left_semi"
        ).distinct()
        changes = null_safe_join(changes, key_locations, keys, "left").withColumn(
            MONTH, coalesce(_HOME, MONTH)
        )
        changes = materialize(changes.drop(_HOME))
    new_row_counts = dict(
        changes.filter(col(BUCKET).isNull()).groupBy(MONTH).count().collect()
    )
    if not new_row_counts:
        return changes
    if target_df is not None:
        for month, bucket, row_count in (
            pruned_df.filter(sql_isin(MONTH, new_row_counts))
            .groupBy(MONTH, BUCKET)
            .count()
            .collect()
        ):
            bucket_sizes[month][bucket] = row_count
    bucket_counts_sql = ", ".join(
        f"{month}, {choose_bucket_count(spark, row_count, bucket_sizes[month])}"
        for month, row_count in new_row_counts.items()
    )
    return changes.withColumn(
        BUCKET,
        coalesce(
            BUCKET, bucket_for_keys(keys, expr(f"map({bucket_counts_sql})[{MONTH}]"))
        ),
    )


def _merge_rows(
    target_df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    combine: CombineFn,
    once_per: str | None,
) -> DataFrame:
    incoming_df = changes.withColumn(_INCOMING, lit(True))
    rows = target_df.withColumn(_INCOMING, lit(False)).unionByName(
        incoming_df, allowMissingColumns=True
    )
    if once_per:
        last_applied_run = F.max(when(~col(_INCOMING), col(once_per))).over(
            Window.partitionBy(*keys)
        )
        is_replay = col(_INCOMING) & coalesce(
            col(once_per) <= last_applied_run, lit(False)
        )
        rows = (
            rows.withColumn("_repeated", is_replay)
            .filter(~col("_repeated"))
            .drop("_repeated")
        )
    return combine(
        rows, [*keys, *(name for name in (MONTH, BUCKET) if name in rows.columns)]
    ).drop(_INCOMING)
