"""Incremental refresh of the daily sales mart, applying each batch's deltas instead of a full rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from martflow.functions.money import round_to_cents, exact, round_money, safe_ratio
from martflow.plans.lines import with_purchase_date
from martflow.session import run_concurrently
from martflow.sources.buckets import prune_buckets
from martflow.sources.merge import BATCH, merge_into, store_batch, store_bucketed_batch
from martflow.sources.storage import materialize, scratch_scope
from martflow.sources.tables import scan_table


@dataclass(frozen=True)
class SalesTables:
    """Names of the two silver tables that batches are appended to, and of the sales mart."""

    orders: str
    items: str
    mart: str

    @property
    def ledger(self) -> str:
        """Name of the narrow table of aggregates per order and run, which lets later runs avoid scanning silver."""
        return f"{self.mart}_orders"


def _build_ledger_entries(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate a batch by order: one row of `copies` per purchase date, plus one row of `units` and `revenue`."""
    headers = (
        with_purchase_date(orders)
        .groupBy("order_id", "order_date")
        .agg(count("*").alias("copies"))
    )
    lines = items.groupBy("order_id").agg(
        count("*").alias("units"), F.sum(exact(col("price"))).alias("revenue")
    )
    return headers.unionByName(lines, allowMissingColumns=True)


def _order_deltas(ledger: DataFrame, run_no: int) -> DataFrame:
    """Compute the run's deltas per order and date, reading only the ledger buckets that contain its orders."""
    changed_ids_df = ledger.filter(col(BATCH) == run_no).select("order_id")
    pruned_df = prune_buckets(
        ledger.filter(col(BATCH) <= run_no), changed_ids_df, ["order_id"]
    )
    history_df = materialize(pruned_df.join(changed_ids_df, "order_id", "left_semi"))

    def sum_new_and_old(*measures: str) -> list[Column]:
        is_prior_run = col(BATCH) < run_no
        old_totals = (
            F.sum(when(is_prior_run, col(name)).otherwise(0)).alias(f"old_{name}")
            for name in measures
        )
        return [*(F.sum(name).alias(name) for name in measures), *old_totals]

    def compute_delta(measure: str) -> Column:
        return col("copies") * col(measure) - col("old_copies") * col(f"old_{measure}")

    headers = (
        history_df.filter(col("copies") > 0)
        .groupBy("order_id", "order_date")
        .agg(*sum_new_and_old("copies"))
    )
    lines = (
        history_df.filter(col("units") > 0)
        .groupBy("order_id")
        .agg(*sum_new_and_old("units", "revenue"))
    )
    return headers.join(lines, "order_id").select(
        "order_date",
        compute_delta("revenue").alias("exact_revenue"),
        (col("old_copies") * col("old_units") == 0).cast("long").alias("total_orders"),
        compute_delta("units").alias("total_items_sold"),
        lit(run_no).alias("last_changed_run"),
    )


def _aggregate_sales(rows: DataFrame, group: list[str]) -> DataFrame:
    revenue = F.sum("exact_revenue")
    return rows.groupBy(*group).agg(
        round_money(revenue).alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_items_sold").alias("total_items_sold"),
        safe_ratio(round_to_cents(revenue), F.sum("total_orders")).alias(
            "avg_order_value"
        ),
        F.max("last_changed_run").alias("last_changed_run"),
        revenue.cast("decimal(38,6)").alias("exact_revenue"),
    )


def refresh_sales(
    orders: DataFrame, items: DataFrame, tables: SalesTables, run_no: int
) -> None:
    """Append a batch of validated rows to silver and upsert the mart rows for the affected dates.

    An order and its items may arrive in different runs; a line item is counted once both have arrived.
    The mart stores the unrounded `exact_revenue`, so it always matches a full rebuild. Run numbers must increase,
    and replaying a run is a no-op.
    """
    spark = orders.sparkSession
    run_concurrently(
        spark,
        {
            "orders": lambda: store_batch(orders, tables.orders, run_no),
            "order_items": lambda: store_batch(items, tables.items, run_no),
            "ledger": lambda: store_bucketed_batch(
                _build_ledger_entries(orders, items),
                tables.ledger,
                run_no,
                ["order_id"],
            ),
        },
    )
    with scratch_scope(spark):
        deltas_df = _order_deltas(scan_table(spark, tables.ledger), run_no)
        updates_df = _aggregate_sales(
            deltas_df.filter(col("total_items_sold") > 0), ["order_date"]
        )
        merge_into(
            tables.mart,
            updates_df,
            ["order_date"],
            "order_date",
            _aggregate_sales,
            once_per="last_changed_run",
        )
