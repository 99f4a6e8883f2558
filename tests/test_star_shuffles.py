"""Tests for shuffle volume when assigning surrogate keys to dimension members. All data is synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col, format_string

from martflow.layers.star import merge_members
from martflow.session import clone_session
from tests.helpers import collect_sorted_rows, get_shuffle_row_counts


def test_assigns_surrogate_keys_in_id_order_without_extra_shuffle(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    ids_df = session.range(1000).select(
        format_string("m%04d", col("id") * 7 % 1000).alias("member_id")
    )
    source_df = ids_df.selectExpr(
        "member_id", "'label' AS label", "DATE '2024-01-01' AS landed_on"
    )
    members_df = merge_members(None, source_df, ids_df, 1)
    assert sum(get_shuffle_row_counts(members_df)) < 100
    assert collect_sorted_rows(members_df, "member_key", "member_id") == [
        (i + 1, f"m{i:04}") for i in range(1000)
    ]
