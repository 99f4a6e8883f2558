"""Hash bucket partitioning for looking up a few keys in a large table without a full scan.

A key's bucket ID is `num_buckets + pmod(hash(key), num_buckets)`, where `num_buckets` is a power of two. Each bucket
count defines a level with its own ID range, so multiple levels can coexist in one table. When a level is full, new
keys go to a level with more buckets, and a lookup checks one bucket per level. A table therefore needs no bucket
count up front and is never repartitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from martflow.sources.tables import TableConflictError

BUCKET = "_bucket"
ROWS_SETTING = "spark.martflow.rowsPerBucket"
_DEFAULT_ROWS = 1_000_000

# Buckets at the highest level have no row limit.
_BUCKET_COUNTS = tuple(1 << level for level in range(13))
BUCKET_ID_LIMIT = 2 * _BUCKET_COUNTS[-1]


def bucket_for_keys(keys: Sequence[str], num_buckets: Column | int) -> Column:
    """Return the bucket ID of a row's key for the given bucket count. Null keys are hashed like any other key."""
    return (lit(num_buckets) + pmod(xxhash64(*keys), lit(num_buckets))).cast("int")


def choose_bucket_count(
    spark: SparkSession,
    new_row_count: int,
    bucket_sizes: Mapping[int, int] | None = None,
) -> int:
    """Return the smallest bucket count with capacity for the new rows, falling back to the largest.

    `bucket_sizes` maps existing bucket IDs to their row counts.
    """
    capacity = int(spark.conf.get(ROWS_SETTING, str(_DEFAULT_ROWS)))
    max_sizes = dict.fromkeys(_BUCKET_COUNTS, 0)
    for bucket_id, row_count in (bucket_sizes or {}).items():
        num_buckets = 1 << bucket_id.bit_length() - 1
        max_sizes[num_buckets] = max(max_sizes[num_buckets], row_count)
    return next(
        (
            n
            for n in _BUCKET_COUNTS
            if max_sizes[n] + math.ceil(new_row_count / n) <= capacity
        ),
        _BUCKET_COUNTS[-1],
    )


def sql_isin(expression: str, values: Iterable[int]) -> Column:
    """Build a SQL `IN` predicate. `Column.isin` makes one JVM call per value, and there can be thousands."""
    return expr(f"{expression} IN ({', '.join(map(str, sorted(values))) or 'NULL'})")


def require_buckets(table_df: DataFrame, table: str) -> None:
    """Raise `TableConflictError` if the table has no bucket column, since key lookups would find nothing."""
    if BUCKET not in table_df.columns:
        raise TableConflictError(
            f"{table} is not partitioned by key buckets. Rebuild the table."
        )


def prune_buckets(
    table_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table_df` to buckets that may contain the keys in `lookup_df`. Files in other buckets are not read."""
    max_level_buckets = (
        lookup_df.select(bucket_for_keys(keys, _BUCKET_COUNTS[-1])).distinct().collect()
    )
    return table_df.filter(
        sql_isin(
            BUCKET,
            {
                n + bucket_id % n
                for (bucket_id,) in max_level_buckets
                for n in _BUCKET_COUNTS
            },
        )
    )
