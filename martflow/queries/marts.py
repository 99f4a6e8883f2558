"""Queries that run the jobs that materialize marts and other derived tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martflow.config import ENTITIES
from martflow.functions.money import round_money
from martflow.layers import trips
from martflow.layers.current import (
    PROFILE_COLUMNS,
    merge_address_history,
    upsert_orders,
)
from martflow.layers.gold import MARTS, drop_marts, run_gold
from martflow.layers.incremental import SalesTables, refresh_sales
from martflow.layers.silver import run_silver
from martflow.layers.star import DIMENSIONS, FACT_TABLE, load_star
from martflow.plans import sales
from martflow.plans.changes import mart_changes, mart_totals
from martflow.queries.archive import (
    Workspace,
    read_bronze_deliveries,
    split_deliveries,
    read_silver,
    read_table,
    create_summary_df,
)
from martflow.session import run_concurrently
from martflow.sources.merge import read_stored_rows
from martflow.sources.publishing import overwrite_table
from martflow.sources.storage import materialize
from martflow.sources.tables import register_parquet, scan_table


def _create_silver_workspace(
    spark: SparkSession, data_dir: str, entities: tuple[str, ...] = ENTITIES
) -> Workspace:
    workspace = Workspace.create(spark)
    workspace.attach_bronze(data_dir, *entities)
    run_silver(spark, workspace.config().only(*entities))
    return workspace


def _materialize_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    workspace = _create_silver_workspace(spark, data_dir, MARTS[mart].entities)
    run_gold(spark, workspace.config(), only=[mart])
    return workspace.read(mart)


def gold_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables, then materialize and return the daily sales mart."""
    return _materialize_mart(spark, data_dir, "gold_sales_summary")


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables, then materialize and return the product mart with rankings."""
    return _materialize_mart(spark, data_dir, "gold_product_performance")


def gold_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables, then materialize and return the customer mart with loyalty segments."""
    return _materialize_mart(spark, data_dir, "gold_repeat_customers")


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all marts, overwrite them in a second run, and return row, revenue and order totals per mart."""
    workspace = _create_silver_workspace(spark, data_dir)
    run_gold(spark, workspace.config())
    run_gold(spark, workspace.config())
    return reduce(
        DataFrame.union, (mart_totals(mart, workspace.read(mart)) for mart in MARTS)
    )


def gold_from_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all marts and return row, revenue and order totals per mart.

    The marts share a single shuffle of the order items, regardless of input size.
    """
    workspace = _create_silver_workspace(spark, data_dir)
    run_gold(spark, workspace.config(), share_from=0)
    return reduce(
        DataFrame.union, (mart_totals(mart, workspace.read(mart)) for mart in MARTS)
    )


def gold_marts_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts with rows landed before July 2024, then with all rows, and compare the results."""
    workspace = Workspace.create(spark)
    config, (initial_delivery, late_delivery) = (
        workspace.config(),
        read_bronze_deliveries(spark, data_dir, "2024-07-01"),
    )

    def refresh_marts(delivery: dict[str, DataFrame]) -> dict[str, DataFrame]:
        workspace.append_bronze(delivery)
        run_silver(spark, config)
        run_gold(spark, config)
        return {mart: workspace.read(mart) for mart in MARTS}

    initial_snapshots = {
        mart: materialize(df) for mart, df in refresh_marts(initial_delivery).items()
    }
    return mart_changes(initial_snapshots, refresh_marts(late_delivery))


def drop_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, drop the marts twice, and report which tables remain and their row counts."""
    workspace = _create_silver_workspace(spark, data_dir)
    config = workspace.config()
    run_gold(spark, config)
    table_names = [*(f"silver_{entity}" for entity in ENTITIES), *MARTS]

    def list_existing_tables() -> list[str]:
        return [
            name
            for name in table_names
            if spark.catalog.tableExists(workspace.table(name))
        ]

    tables_before = list_existing_tables()
    drop_marts(spark, config)
    drop_marts(spark, config)
    counts_after = run_concurrently(
        spark, {name: workspace.read(name).count for name in list_existing_tables()}
    )
    return create_summary_df(
        spark,
        [
            (name, name in tables_before, name in counts_after, counts_after.get(name))
            for name in table_names
        ],
        "table_name string, existed_before boolean, exists_after boolean, rows_after bigint",
    )


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a denormalized table of order lines with order, product and buyer attributes."""
    workspace = Workspace.create(spark)
    overwrite_table(
        sales.order_line_facts(*read_silver(spark, data_dir)),
        workspace.table("order_line_facts"),
    )
    return workspace.read("order_line_facts")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with 2023 rows, then the rest, rerun the load, and return sales per dimension member."""
    workspace = Workspace.create(spark)
    config = workspace.config()
    for delivery in read_bronze_deliveries(spark, data_dir, "2024-01-01"):
        workspace.load_bronze(delivery)
        run_silver(spark, config)
        load_star(spark, config)
    load_star(spark, config)

    def summarize_dimension(name: str) -> DataFrame:
        grouped_facts = workspace.read(FACT_TABLE).groupBy(
            col(DIMENSIONS[name].key_column).alias("member_key")
        )
        totals = grouped_facts.agg(
            count("*").alias("fact_rows"), round_money(F.sum("price")).alias("revenue")
        )
        members = (
            workspace.read(DIMENSIONS[name].table)
            .join(totals, "member_key", "left")
            .fillna(0, totals.columns[1:])
        )
        return members.select(
            lit(name).alias("dimension"),
            *(
                "member_id",
                "member_key",
                "label",
                "added_run",
                "described_run",
                "fact_rows",
                "revenue",
            ),
        )

    return reduce(DataFrame.union, map(summarize_dimension, DIMENSIONS))


def _register_trips_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Register the archived trips as a table and return its name and a namespace for derived tables."""
    workspace = Workspace.create(spark)
    register_parquet(
        spark, workspace.table("taxi_trips"), f"{data_dir}/taxi_trips.parquet"
    )
    return workspace.table("taxi_trips"), workspace.namespace


def materialize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a copy of the taxi trips, refresh it, and return it."""
    source_table, namespace = _register_trips_source(spark, data_dir)
    trips.materialize_trips(spark, source_table, namespace)
    return scan_table(spark, trips.materialize_trips(spark, source_table, namespace))


def materialize_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a copy of the taxi trips and the fare totals per pickup zone, and return the totals."""
    return scan_table(
        spark, trips.materialize_zones(spark, *_register_trips_source(spark, data_dir))
    )


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three deliveries of orders, replay the last one, and return the current row for each order."""
    table = Workspace.create(spark).table("current_orders")
    deliveries = split_deliveries(
        read_table(spark, data_dir, "raw_orders"), "2024-01-01", "2024-07-01"
    )
    for delivery in [*deliveries, deliveries[-1]]:
        upsert_orders(delivery, table)
    return read_stored_rows(spark, table)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 2023 customer exports, then the rest, and return each account's SCD Type 2 history."""
    table = Workspace.create(spark).table("customer_history")
    for delivery in split_deliveries(
        *read_silver(spark, data_dir, "customers"), "2024-01-01"
    ):
        merge_address_history(delivery, table)
    return read_stored_rows(spark, table).select(
        "customer_id",
        "version_no",
        *PROFILE_COLUMNS,
        "valid_from",
        "valid_to",
        "is_current",
    )


def incremental_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales mart in three incremental runs and return it with the run that last changed each date."""
    workspace = Workspace.create(spark)
    tables = SalesTables(
        *map(workspace.table, ("silver_orders", "silver_order_items", "daily_sales"))
    )
    order_deliveries, item_deliveries = (
        split_deliveries(df, "2024-07-01", "2024-12-01")
        for df in read_silver(spark, data_dir, "orders", "order_items")
    )
    for run_no, delivery in enumerate(zip(order_deliveries, item_deliveries), start=1):
        refresh_sales(*delivery, tables, run_no)
    return read_stored_rows(spark, tables.mart).drop("exact_revenue")
