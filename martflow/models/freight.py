"""Impute missing freight for order lines that would otherwise be excluded from gross revenue.

Each estimate is the median charge for the product's weight band, times the destination's median surcharge factor.
Medians are robust to the free and mistyped charges that would bias a mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    trim,
    upper,
    when,
)

from martflow.functions.money import number, try_to_decimal
from martflow.operators.joins import find_hot_keys, salted_join, skew_join
from martflow.sources.storage import materialize

# A weight band spans a factor of e^(1/6), about 18%.
_BANDS_PER_LOG_UNIT = 6
_MEDIAN_ACCURACY = 1000


def _with_weight_and_state(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add `weight_band` and `state` to each item, without fanning out on duplicate product or order records."""
    grams = try_to_decimal(col("product_weight_g"))
    band = floor(log(when(grams > 0, grams)) * _BANDS_PER_LOG_UNIT)
    weights = products.groupBy("product_id").agg(F.max(band).alias("weight_band"))
    accounts = customers.groupBy("customer_id").agg(
        F.min(upper(trim("customer_state"))).alias("state")
    )
    destinations = skew_join(
        orders.select("order_id", "customer_id").distinct(), accounts, "customer_id"
    )
    states = destinations.groupBy("order_id").agg(F.min("state").alias("state"))
    hot_keys = find_hot_keys(items, "product_id", "order_id")
    items_with_weight = salted_join(
        items, weights, "product_id", hot_keys["product_id"], "left"
    )
    return salted_join(
        items_with_weight, states, "order_id", hot_keys["order_id"], "left"
    )


def freight_estimates(
    items: DataFrame,
    raw_orders: DataFrame,
    raw_products: DataFrame,
    raw_customers: DataFrame,
    cutoff: str,
) -> DataFrame:
    """Return a `freight_estimate` for items that landed on or after the ISO date `cutoff` or lack parseable freight.

    The model trains on the remaining items. An unknown weight falls back to the global median, and an unknown
    destination to no surcharge. Bronze orders are used because even a cancelled order has a destination.
    """
    freight = col("freight_value")
    base = col("base")
    lines = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "landed_on",
        number(freight).alias("freight_value"),
    )
    enriched = materialize(
        _with_weight_and_state(lines, raw_orders, raw_products, raw_customers)
    )
    is_known = (col("landed_on") < lit(cutoff).cast("date")) & freight.isNotNull()
    training = enriched.filter(is_known & try_to_decimal(freight).isNotNull())

    def approx_median(value):
        return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)

    global_median = training.agg(approx_median(freight)).first()[0] or 0.0
    by_weight = materialize(
        training.groupBy("weight_band").agg(approx_median(freight).alias("base"))
    )
    by_state = materialize(
        skew_join(training, by_weight.filter(base > 0), "weight_band")
        .groupBy("state")
        .agg(approx_median(freight / base).alias("surcharge"))
    )
    to_score = skew_join(enriched.filter(~is_known), by_weight, "weight_band", "left")
    to_score = skew_join(to_score, by_state, "state", "left")
    estimate = coalesce(base, lit(global_median)) * coalesce("surcharge", lit(1.0))
    return to_score.select(
        *lines.columns, greatest(estimate, lit(0.0)).alias("freight_estimate")
    )
