"""Tests for physical plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from martflow.operators.joins import salted_join, skew_join
from martflow.plans import marts
from martflow.queries.archive import read_silver
from martflow.session import session_settings, clone_session
from martflow.sources.storage import materialize


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_sales_mart_pushes_down_filters_and_prunes_columns(spark, odd_data, plan_of):
    plan = plan_of(
        marts.sales_summary(*read_silver(spark, odd_data, "orders", "order_items")),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*In\(order_status", plan)
    assert not re.search("ReadSchema: .*(order_note|coupon_code)", plan)


def test_sales_mart_shuffles_items_once_and_preaggregates_both_sides(
    spark, odd_data, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(
            marts.sales_summary(*read_silver(spark, odd_data, "orders", "order_items"))
        )
    items_side, orders_side, _ = plan.partition("SortMergeJoin")[2].split("FileScan")
    assert items_side.count("Exchange") == 1
    assert all(
        "partial_count" in side.rpartition("Exchange")[2]
        for side in (items_side, orders_side)
    )


def test_salting_distributes_identical_rows_without_aqe(spark):
    session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )
    duplicates_df = session.range(0, 8000, 1, 8).select(
        (col("id") / 10_000).cast("long").alias("key")
    )
    joined_df = salted_join(duplicates_df, session.range(3).toDF("key"), "key", hot=[0])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000


def test_skew_join_between_aggregations_splits_skewed_partition(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    session = clone_session(spark, skew_conf)
    skewed_df = session.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    joined_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
