"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from martflow.functions.money import round_money
from martflow.functions.times import month_label
from martflow.plans.lines import (
    dated_orders,
    order_lines,
    with_buyers,
    with_purchase_date,
)

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of `buyers` per `order_date`."""
    buyer_dates = with_buyers(
        dated_orders(orders).select("customer_id", "order_date").distinct(), customers
    )
    sketch = hll_sketch_agg(xxhash64("customer_unique_id"), _HLL_BITS)
    return buyer_dates.groupBy("order_date").agg(sketch.alias("buyers"))


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall ('all'), using only `daily_buyer_sketches`."""
    order_date = col("order_date")
    periods = array(
        month_label(order_date), date_format(order_date, "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The estimated median, 90th and 99th percentile of order value per month. Each is a real order's value."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_values = order_lines(with_purchase_date(orders), items, by_order=["month"])
    quantiles = percentile_approx(
        round_money(col("revenue")), list(percentiles.values()), _QUANTILE_ACCURACY
    )
    monthly = order_values.groupBy("month").agg(
        count("*").alias("total_orders"), quantiles.alias("quantiles")
    )
    return monthly.select(
        month_label(col("month")).alias("order_month"),
        "total_orders",
        *(
            col("quantiles")[index].alias(name)
            for index, name in enumerate(percentiles)
        ),
    )


def best_sellers(
    items: DataFrame, min_share: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Find products with an estimated unit share of at least `min_share`, in one pass that shuffles only sketches.

    Regardless of row order, each estimate is within `max_error` times the total units of the true count.
    """
    # A frequent-items sketch that tracks n products has an error below 3.5 / n of the total units.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = lit(min(max_items_tracked, math.ceil(1 / (min_share - max_error))))
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    return (
        items.groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), count("*").alias("units"))
        # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketch to merge.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("units").alias("total_units"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_units",
        )
        .filter(col("count") >= col("total_units") * min_share)
        .select(
            col("item").alias("product_id"),
            col("count").alias("units_estimate"),
            "total_units",
        )
    )
