"""Queries that run the silver layer on the archived bronze tables, using the retail rules and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martflow.config import ENTITIES, load_retail_config
from martflow.layers.silver import rebuild_silver, run_silver
from martflow.operators.rules import passes_all, with_failures
from martflow.plans.arrivals import rows_per_day
from martflow.queries.archive import Workspace, read_table


def _run_validation_twice(
    spark: SparkSession, data_dir: str, entities: tuple[str, ...], *overlays: str
) -> Workspace:
    """Stream bronze into silver, then rerun from the checkpoints. The rerun must not add any rows."""
    workspace = Workspace.create(spark)
    workspace.attach_bronze(data_dir, *entities)
    config = workspace.config(*overlays).only(*entities)
    run_silver(spark, config)
    run_silver(spark, config)
    return workspace


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all four entities and return valid and dropped row counts per entity and landing date."""
    workspace = _run_validation_twice(spark, data_dir, ENTITIES)
    bronze_counts, silver_counts = (
        rows_per_day(
            {entity: workspace.read(f"{layer}_{entity}") for entity in ENTITIES},
            f"{layer}_rows",
        )
        for layer in ("bronze", "silver")
    )
    counts = bronze_counts.join(silver_counts, ["entity", "landed_on"], "left").fillna(
        {"silver_rows": 0}
    )
    return counts.withColumn("dropped_rows", col("bronze_rows") - col("silver_rows"))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders, which have IDs and a purchase timestamp and are invoiced, shipped or delivered."""
    return _run_validation_twice(spark, data_dir, ("orders",)).read("silver_orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver items, which have a line number, a product and a non-negative price cast to a numeric type."""
    return _run_validation_twice(spark, data_dir, ("order_items",)).read(
        "silver_order_items"
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver products, which have a product ID."""
    return _run_validation_twice(spark, data_dir, ("products",)).read("silver_products")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers, which have both an account ID and a buyer ID."""
    return _run_validation_twice(spark, data_dir, ("customers",)).read(
        "silver_customers"
    )


def quarantine_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the items with quarantine enabled and return the rejected rows with their failure reasons."""
    return _run_validation_twice(spark, data_dir, ("order_items",), "quarantine").read(
        "quarantine_order_items"
    )


def custom_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that pass the stricter rules in `configs/strict_items.yml`, with its conversions applied."""
    return (
        load_retail_config("strict_items")
        .silver["order_items"]
        .validate(read_table(spark, data_dir, "raw_order_items"))
    )


def silver_rebuild_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver orders, then rebuild them with `configs/open_orders.yml`.

    Rows that fail the old rules are flagged as `newly_admitted`.
    """
    workspace = Workspace.create(spark)
    workspace.attach_bronze(data_dir, "orders")
    old_config = workspace.config().only("orders")
    new_config = workspace.config("open_orders").only("orders")
    run_silver(spark, old_config)
    rebuild_silver(spark, new_config)
    run_silver(spark, new_config)
    old_rules = old_config.silver["orders"].data_quality_filters
    return with_failures(workspace.read("silver_orders"), old_rules).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "landed_on",
        (~passes_all(old_rules)).alias("newly_admitted"),
    )
