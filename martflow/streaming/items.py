"""Streaming jobs for order items: row deduplication and running totals per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martflow.functions.money import exact, round_money
from martflow.functions.names import column
from martflow.operators.joins import find_hot_keys, salted_join
from martflow.operators.versions import latest_rows
from martflow.sources.merge import store_batch
from martflow.sources.publishing import overwrite_table
from martflow.sources.storage import materialize, scratch_scope
from martflow.sources.suppression import row_digest
from martflow.streaming.inbox import Feed, FeedBacklog
from martflow.streaming.state import state_partitions, state_settings

_DIGEST = "_digest"


def _first_seen_rows(rows: DataFrame) -> DataFrame:
    payload_df = rows.drop("landed_on")
    distinct_df = rows.groupBy(*map(column, payload_df.columns)).agg(
        F.min("landed_on").alias("first_landed_on")
    )
    return distinct_df.withColumn(_DIGEST, row_digest(payload_df))


def deduplicate(
    rows: Feed, table: str, checkpoint: str, partitions: int | None = None
) -> None:
    """Append the first occurrence of each distinct row to a table, with its `first_landed_on`.

    Rows are duplicates if they match on every column except `landed_on`. Duplicates are dropped no matter how late
    they arrive, so the state never expires, but it stores only a SHA-256 digest per row. Each batch is deduplicated
    before it reaches the state store, so no single task receives every copy of a row. Columns may be added to the
    feed between runs.
    """
    backlog = FeedBacklog([rows], checkpoint, [table], _first_seen_rows)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(batch_df.drop(_DIGEST), table, batch_id)

    settings = state_settings(state_partitions([rows], partitions))
    backlog.drain(
        backlog.stream().dropDuplicates([_DIGEST]), append_batch, settings=settings
    )


def category_totals(
    items: Feed,
    products: DataFrame,
    table: str,
    checkpoint: str,
    partitions: int | None = None,
) -> None:
    """Maintain a table of units and revenue per category, using each product's latest category.

    Items are joined to their category on arrival, so the state has one row per category. Each item is categorized
    using the catalog snapshot of the run that processes it; use a new checkpoint to recategorize all items.
    """
    backlog = FeedBacklog([items], checkpoint, [table])
    latest_products_df = latest_rows(
        products, ["product_id"], ["product_category_name"]
    )
    hot_product_ids = find_hot_keys(backlog.waiting(), "product_id")["product_id"]

    def overwrite_totals(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_table(materialize(batch_df, items.spark), table)

    with scratch_scope(items.spark):
        catalog_df = materialize(
            latest_products_df.select(
                "product_id", "product_category_name", lit(True).alias("listed")
            )
        )
        items_df = backlog.stream().select("product_id", "price", "landed_on")
        totals_df = (
            salted_join(items_df, catalog_df, "product_id", hot_product_ids, "left")
            .groupBy(
                col("listed").isNotNull().alias("product_known"),
                "product_category_name",
            )
            .agg(
                count("*").alias("total_units"),
                round_money(F.sum(exact(col("price")))).alias("total_revenue"),
                F.max("landed_on").alias("last_landed_on"),
            )
        )
        backlog.drain(
            totals_df,
            overwrite_totals,
            "complete",
            state_settings(state_partitions([items], partitions)),
        )
