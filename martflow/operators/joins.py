"""Joins on potentially skewed keys, such as the gift-wrap product or the guest-checkout account."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from martflow.session import shuffle_partitions

_ROUTE = "_route"
_SALT = "_salt"


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. A side that was just aggregated on the join key breaks the first condition, and a
    downstream aggregation on the key breaks the second. Adding the key's hash to the join keys restores both.
    Spark can still broadcast a side that is small enough.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys)
    joined = left.withColumn(_ROUTE, key_hash).join(
        right.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how
    )
    return joined.drop(_ROUTE)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match. The output key columns come from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = functools.reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, *keys: str, share: float = 0.01) -> dict[str, list]:
    """Return up to 1 / `share` values per key column that each occur in about `share` of the rows or more.

    Uses a single pass with a small top-k sketch per task, so only the sketches are shuffled.
    """
    k = math.ceil(1 / share)
    sketches = (
        call_function("approx_top_k", col(key), lit(k), lit(10 * k)) for key in keys
    )
    row_count, *top_k_per_key = df.agg(F.count("*"), *sketches).first()
    return {
        key: sorted(
            value
            for value, count in top_k
            if value is not None and count >= share * row_count
        )
        for key, top_k in zip(keys, top_k_per_key)
    }


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    how: str = "inner",
    join: Callable = skew_join,
) -> DataFrame:
    """Perform an inner or left join, salting the `hot` keys of `skewed_df` to spread them across all tasks.

    AQE detects skew by compressed size, so it misses large numbers of identical rows, and it is disabled for
    stateful streams. Hot rows are salted by input partition ID, which is stable across task retries, and the
    matching rows of `lookup_df` are replicated for every salt.

    With no aggregation on the key before or after, a plain `join` can also be split and avoids shuffling a hash.
    """
    if not hot:
        return join(skewed_df, lookup_df, key, how)
    num_salts = shuffle_partitions(skewed_df.sparkSession)
    is_hot = col(key).isin(list(hot))
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined = join(
        skewed_df.withColumn(_SALT, salt),
        lookup_df.withColumn(_SALT, all_salts),
        [key, _SALT],
        how,
    )
    return joined.drop(_SALT)
