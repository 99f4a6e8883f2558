"""Sales, product and buyer reports, computed directly from the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martflow.config import load_retail_config
from martflow.plans import affinity, buyers, estimates, identity, marts, products, sales
from martflow.queries.archive import Workspace, read_bronze, read_silver
from martflow.sources.publishing import overwrite_table

# Buyer metrics are computed as of the end of the last full year in the archive.
REPORT_YEAR = 2024
AS_OF = f"{REPORT_YEAR + 1}-01-01"

SALES_ENTITIES = ("orders", "order_items")
PRODUCT_SALES_ENTITIES = (*SALES_ENTITIES, "products")
BUYER_SALES_ENTITIES = (*SALES_ENTITIES, "customers")
BUYER_ORDER_ENTITIES = ("orders", "customers")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, freight, gross value and buyer for each order."""
    return marts.order_totals(*read_silver(spark, data_dir, *BUYER_SALES_ENTITIES))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, freight, orders, items and average order value per month."""
    return sales.monthly_sales(*read_silver(spark, data_dir, *SALES_ENTITIES))


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, revenue and coupon usage per month and sales channel."""
    return sales.channel_sales(*read_silver(spark, data_dir, *SALES_ENTITIES))


def deduplicated_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales after deduplicating orders and order lines to their latest versions."""
    bronze_dfs = read_bronze(spark, data_dir, *SALES_ENTITIES)
    silver_configs = load_retail_config().silver
    orders = silver_configs["orders"].validate(
        sales.latest_orders(bronze_dfs["orders"])
    )
    items = silver_configs["order_items"].validate(
        sales.latest_items(bronze_dfs["order_items"])
    )
    return marts.period_totals(orders, items, "order_date").drop(
        "total_freight", "gross_revenue"
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue on a date spine, with trailing averages, year-to-date and prior-year revenue."""
    return sales.daily_sales_trend(*read_silver(spark, data_dir, *SALES_ENTITIES))


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, order counts and buyer counts by city and state, with a grand total."""
    return sales.regional_sales_rollup(
        *read_silver(spark, data_dir, *BUYER_SALES_ENTITIES)
    )


def top_products_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by revenue, including ties."""
    return products.top_products_overall(
        *read_silver(spark, data_dir, *PRODUCT_SALES_ENTITIES), places=100
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category, with their share of category revenue."""
    return products.top_products_per_category(
        *read_silver(spark, data_dir, *PRODUCT_SALES_ENTITIES), places=5
    )


def revenue_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's revenue change from 2023 to 2024 into price, volume and assortment effects."""
    return products.price_volume_bridge(
        *read_silver(spark, data_dir, "orders", "order_items"), before=2023, after=2024
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold, units, order count, revenue and average price per category."""
    return products.category_revenue(
        *read_silver(spark, data_dir, *PRODUCT_SALES_ENTITIES)
    )


def category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category, using each product's category as of the purchase date."""
    return products.category_revenue_as_sold(
        *read_silver(spark, data_dir, *PRODUCT_SALES_ENTITIES)
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with its share of the monthly total and its growth."""
    return products.category_monthly_growth(
        *read_silver(spark, data_dir, *PRODUCT_SALES_ENTITIES)
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC classification of each sold product by cumulative revenue share."""
    return products.product_revenue_classes(
        *read_silver(spark, data_dir, *SALES_ENTITIES)
    )


def product_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly rank within its category and its change in rank."""
    return products.product_rank_movement(
        *read_silver(spark, data_dir, *PRODUCT_SALES_ENTITIES)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often co-purchased with each product, with confidence and lift."""
    return affinity.products_bought_together(
        *read_silver(spark, data_dir, *SALES_ENTITIES), partners=5
    )


def copurchase_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return affinity.copurchase_pagerank(*read_silver(spark, data_dir, *SALES_ENTITIES))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of products ordered together, as bundle candidates."""
    return affinity.frequent_product_sets(
        *read_silver(spark, data_dir, *SALES_ENTITIES)
    )


def trimmed_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and segment per buyer, with buyer IDs trimmed by `configs/trimmed_buyers.yml`."""
    bronze_dfs = read_bronze(spark, data_dir, *BUYER_SALES_ENTITIES)
    silver_configs = load_retail_config("trimmed_buyers").silver
    bronze_dfs["customers"] = bronze_dfs["customers"].withColumn(
        "id_spelling", col("customer_unique_id")
    )
    return buyers.merged_buyer_spellings(
        *(silver_configs[entity].validate(df) for entity, df in bronze_dfs.items())
    )


def customer_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer transitions between loyalty segments during the report year."""
    return buyers.customer_segment_moves(
        *read_silver(spark, data_dir, *BUYER_ORDER_ENTITIES), year=REPORT_YEAR
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly cohort of new buyers in each subsequent month."""
    return buyers.cohort_retention(*read_silver(spark, data_dir, *BUYER_ORDER_ENTITIES))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts and revenue, split into first orders and repeat orders."""
    return buyers.new_vs_returning_revenue(
        *read_silver(spark, data_dir, *BUYER_SALES_ENTITIES)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.customer_rfm_scores(
        *read_silver(spark, data_dir, *BUYER_SALES_ENTITIES), as_of=AS_OF
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals between each repeat buyer's purchase dates and whether the next order is overdue."""
    return buyers.repurchase_intervals(
        *read_silver(spark, data_dir, *BUYER_ORDER_ENTITIES), as_of=AS_OF
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of buyer IDs linked by shared accounts, directly or transitively."""
    return identity.customer_identity_groups(*read_silver(spark, data_dir, "customers"))


def city_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city names that differ only in case, padding or accents to a canonical spelling."""
    return identity.city_spelling_merge(*read_silver(spark, data_dir, "customers"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily buyer sketches and use them to estimate distinct buyers per month, per year and overall."""
    workspace = Workspace.create(spark)
    sketches = estimates.daily_buyer_sketches(
        *read_silver(spark, data_dir, *BUYER_ORDER_ENTITIES)
    )
    overwrite_table(sketches, workspace.table("daily_buyer_sketches"))
    return estimates.distinct_buyers(workspace.read("daily_buyer_sketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated median and upper percentiles of order value per month."""
    return estimates.order_value_quantiles(
        *read_silver(spark, data_dir, *SALES_ENTITIES)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for an estimated 0.3% or more of all units."""
    return estimates.best_sellers(*read_silver(spark, data_dir, "order_items"))
