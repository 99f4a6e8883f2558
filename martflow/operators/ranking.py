"""Ranks and running totals that avoid sorting an entire group in a single task.

A plain window sends every row of a group to one task, or all rows if it is unpartitioned. These operators
range-partition the rows instead. Each range is numbered by its own window, then offset by the total of the
preceding ranges, which comes from a small summary table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    spark_partition_id,
    struct,
    when,
)

from martflow.session import shuffle_partitions
from martflow.sources.storage import materialize

_GROUP = "_group"
_BAND = "_band"
_SALT = "_salt"
_SLICE = "_slice"
_OFFSET = "_offset"
_MAX_BANDS = 4096
_TIE_SALTS = 64


def _group_key(partition_by: Sequence[str]) -> Column:
    """Combine the partition columns into a single null-safe key."""
    return struct(*partition_by) if partition_by else lit(0)


def _with_quantile_bands(df: DataFrame, value_col: str) -> DataFrame:
    """Bucket rows into ascending quantile bands of roughly equal size, with band -1 for nulls.

    Each quantile boundary gets its own band. Any very frequent value is a boundary, so the rows in its band
    all tie and can be spread across several salts.
    """
    num_bands = min(shuffle_partitions(df.sparkSession), _MAX_BANDS)
    quantiles = df.approxQuantile(
        value_col, [i / num_bands for i in range(num_bands)], 1 / (4 * num_bands)
    )
    edges = {
        edge
        for quantile in quantiles or [0.0]
        for edge in (quantile, math.nextafter(quantile, math.inf))
    }
    splits = sorted({-math.inf, *edges, math.inf})
    single_value_bands = [-1, *(splits.index(quantile) for quantile in set(quantiles))]
    banded = Bucketizer(splits=splits, inputCol=value_col, outputCol=_BAND).transform(
        df
    )
    salt = when(
        col(_BAND).isin(single_value_bands), pmod(F.hash(*df.columns), lit(_TIE_SALTS))
    )
    return banded.withColumn(
        _BAND, coalesce(col(_BAND).cast("int"), lit(-1))
    ).withColumn(_SALT, coalesce(salt, lit(0)))


def with_ranks(
    df: DataFrame, value_col: str, ranks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add integer ranks of the double column `value_col`, in descending order with nulls last.

    `ranks` maps each output column to its partition columns; an empty sequence gives a global rank. Ties share
    a rank and leave a gap, as with SQL's `rank()`.
    """
    group_keys = {
        f"{_GROUP}_{rank_col}": _group_key(partition_by)
        for rank_col, partition_by in ranks.items()
    }
    banded = _with_quantile_bands(materialize(df.withColumns(group_keys)), value_col)
    ranked = banded
    for rank_col, group_col in zip(ranks, group_keys):
        partition_cols = [group_col, _BAND, _SALT]
        higher_bands = (
            Window.partitionBy(group_col)
            .orderBy(desc(_BAND))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        rank_offset = coalesce(F.sum("count").over(higher_bands), lit(0))
        offsets = (
            banded.groupBy(*partition_cols)
            .count()
            .select(*partition_cols, rank_offset.alias(_OFFSET))
        )
        local_rank = rank().over(
            Window.partitionBy(*partition_cols).orderBy(desc(value_col))
        )
        ranked = ranked.join(offsets, partition_cols).withColumn(
            rank_col, (col(_OFFSET) + local_rank).cast("int")
        )
        ranked = ranked.drop(_OFFSET)
    return ranked.select(*df.columns, *ranks)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `place`. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_with_ties(df: DataFrame, value_col: str, rank_col: str, n: int) -> DataFrame:
    """Return the global top `n` rows by `value_col`, including ties, with their rank in `rank_col`.

    Only the top `n` values are collected to the driver. A row's rank is its value's first position among them.
    """
    non_null = materialize(df.filter(col(value_col).isNotNull()))
    top_values = [
        row[value_col]
        for row in non_null.select(value_col)
        .orderBy(desc(value_col))
        .limit(n)
        .collect()
    ]
    top_array = lit(top_values).cast(
        f"array<{df.schema[value_col].dataType.simpleString()}>"
    )
    return non_null.withColumn(
        rank_col, array_position(top_array, col(value_col)).cast("int")
    ).filter(col(rank_col) > 0)


def with_row_numbers(df: DataFrame, name: str, *order_by: str) -> DataFrame:
    """Add 1-based row numbers as `name`. `order_by` must have no ties. Each task sorts and numbers one range."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        ordered.withColumns(
            {_SLICE: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(lit(0)).orderBy(_SLICE)
    )
    offsets = with_ids.groupBy(_SLICE).agg(
        (cumulative_count - F.max(name)).alias(_OFFSET)
    )
    numbered = with_ids.join(broadcast(offsets), _SLICE).withColumn(
        name, col(name) + col(_OFFSET)
    )
    return numbered.drop(_SLICE, _OFFSET)


def with_running_totals(
    df: DataFrame,
    weights: Mapping[str, Column],
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """For each weight, add its inclusive running total as `<name>` and its group total as `<name>_total`.

    `order_by` must order a group's rows without ties, and weights must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {_SLICE: spark_partition_id(), _GROUP: _group_key(partition_by)}
        )
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_partitions = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = (
        partitioned.groupBy(_GROUP, _SLICE)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            _GROUP,
            _SLICE,
            *(
                coalesce(F.sum(name).over(preceding_partitions), lit(0)).alias(name)
                for name in weights
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weights
            ),
        )
    )
    running_window = (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    return (
        partitioned.join(summary, [_GROUP, _SLICE])
        .withColumns(running_totals)
        .drop(_GROUP, _SLICE)
    )
