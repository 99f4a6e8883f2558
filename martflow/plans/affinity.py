"""Market basket analysis. A basket is the set of distinct products in one order, with no size limit."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_sort, col, collect_list, lit, size

from martflow.functions.money import share
from martflow.operators.baskets import Baskets
from martflow.operators.centrality import basket_pagerank
from martflow.operators.joins import skew_join
from martflow.sources.storage import materialize


def order_baskets(orders: DataFrame, items: DataFrame) -> Baskets:
    """Build the baskets for the given orders, ignoring duplicate rows."""
    order_products = items.select("order_id", "product_id").distinct()
    return Baskets(
        skew_join(
            order_products,
            orders.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
    )


def products_bought_together(
    orders: DataFrame, items: DataFrame, partners: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """Return the top `partners` most frequently co-purchased products for each product.

    `confidence` is the fraction of the product's baskets that contain the partner, and `lift` divides that by
    the fraction of all baskets that contain the partner.
    """
    baskets = order_baskets(orders, items)
    product_counts = baskets.product_counts()
    partner_baskets = product_counts.withColumnsRenamed(
        {"product_id": "partner_id", "baskets": "partner_baskets"}
    )
    pairs = baskets.top_partners(partners, min_cooccurrences).join(
        product_counts, "product_id"
    )
    confidence = share(col("together"), col("baskets"))
    return skew_join(pairs, partner_baskets, "partner_id").select(
        "product_id",
        "partner_id",
        "partner_rank",
        "together",
        confidence.alias("confidence"),
        share(confidence, share(col("partner_baskets"), lit(baskets.count))).alias(
            "lift"
        ),
    )


def copurchase_pagerank(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's degree (`partners`) and PageRank `score` in the co-purchase graph."""
    baskets = order_baskets(orders, items)
    return baskets.partner_counts().join(basket_pagerank(baskets), "product_id")


def frequent_product_sets(
    orders: DataFrame,
    items: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = 5,
) -> DataFrame:
    """Find all itemsets of two or more products that meet both the `min_support` and `min_baskets` thresholds.

    Infrequent products are removed before baskets are aggregated into arrays. At most (mean basket size /
    `min_support`) products are frequent, which bounds the array size regardless of the order size.
    """
    baskets = order_baskets(orders, items)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    frequent_products = (
        baskets.product_counts()
        .filter(col("baskets") >= min_count)
        .select("product_id")
    )
    transactions = materialize(
        skew_join(baskets.members, frequent_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    num_transactions = transactions.count()
    if num_transactions < min_count:
        itemsets = transactions.filter(lit(False)).withColumn(
            "freq", lit(0).cast("long")
        )
    else:
        # FP-growth rounds fractional support up to a count; subtracting 0.5 makes that exactly `min_count`.
        parallelism = transactions.sparkSession.sparkContext.defaultParallelism
        itemsets = (
            FPGrowth(
                minSupport=(min_count - 0.5) / num_transactions,
                numPartitions=parallelism,
            )
            .fit(transactions)
            .freqItemsets
        )
    return itemsets.filter(size("items") > 1).select(
        array_join(array_sort("items"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        share(col("freq"), lit(baskets.count)).alias("support"),
    )
