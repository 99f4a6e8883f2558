"""Star schema built alongside the marts: sales facts that reference products and customers by surrogate key.

The marts drop sales with an unknown product or customer. The star schema handles these late-arriving dimensions by
inserting a placeholder member, which a later export updates under the same key, so stored facts never change.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from martflow.config import ENTITIES, Config, ConfigError
from martflow.functions.money import exact
from martflow.functions.times import utc_date
from martflow.layers.gold import mart_table, silver_table
from martflow.operators.joins import find_hot_keys, salted_join
from martflow.operators.ranking import with_row_numbers
from martflow.operators.versions import latest_rows
from martflow.plans.lines import valid_orders
from martflow.session import run_concurrently
from martflow.sources.following import LoadSink
from martflow.sources.landing import landed_on
from martflow.sources.loads import LoadTable
from martflow.sources.publishing import overwrite_table
from martflow.sources.storage import materialize, scratch_scope
from martflow.sources.tables import TableConflictError, scan_table

log = logging.getLogger(__name__)

FACT_TABLE = "fact_sales"
_FACT_FIELDS = (
    "order_id string, order_item_id string, order_date date, product_key long, customer_key long, "
    "price decimal(28,6), freight_value decimal(28,6)"
)


@dataclass(frozen=True)
class Dimension:
    """A dimension's table, its source silver entity with id and label columns, and its foreign key in the fact table."""

    table: str
    entity: str
    id_column: str
    label_column: str
    key_column: str


DIMENSIONS = {
    "product": Dimension(
        "dim_product", "products", "product_id", "product_category_name", "product_key"
    ),
    "customer": Dimension(
        "dim_customer", "customers", "customer_id", "customer_unique_id", "customer_key"
    ),
}
STAR_TABLES = (FACT_TABLE, *(dimension.table for dimension in DIMENSIONS.values()))


def merge_members(
    members: DataFrame | None,
    exports: DataFrame,
    referenced_ids: DataFrame,
    run_id: int,
) -> DataFrame:
    """Upsert a run's `exports` (`member_id`, `label`, `landed_on`) and its facts' `referenced_ids` into a dimension.

    Each member takes the label from its latest export; same-day ties are broken by ascending label, nulls last.
    New members get the next available surrogate keys. The merge is idempotent for a given run.
    """
    updates = exports.withColumn("described_run", lit(run_id)).unionByName(
        referenced_ids.distinct(), allowMissingColumns=True
    )
    updates = updates.withColumns(
        {"added_run": lit(run_id), "member_key": lit(None).cast("long")}
    )
    combined = (updates if members is None else updates.unionByName(members)).dropna(
        subset="member_id"
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("member_key", "added_run", "described_run")
    ]
    with_default_dates = combined.withColumn(
        "landed_on", coalesce("landed_on", lit("0001-01-01").cast("date"))
    )
    merged = latest_rows(with_default_dates, ["member_id"], ["label"], also=min_aggs)
    merged = materialize(
        merged.withColumn("landed_on", when(col("described_run") > 0, col("landed_on")))
    )

    key = col("member_key")
    max_key = merged.agg(F.max(key)).first()[0] or 0
    new_members = with_row_numbers(merged.filter(key.isNull()), "place", "member_id")
    new_members = new_members.withColumn("member_key", col("place") + max_key).select(
        merged.columns
    )
    all_members = merged.filter(key.isNotNull()).union(new_members)
    return all_members.select(
        "member_key", "member_id", "label", "landed_on", "added_run", "described_run"
    )


def _join_orders_and_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    headers = orders.select(
        "order_id",
        "customer_id",
        utc_date(col("order_purchase_timestamp")).alias("order_date"),
    )
    amounts = (exact(col(name)).alias(name) for name in ("price", "freight_value"))
    lines = items.select("order_id", "order_item_id", "product_id", *amounts)
    return salted_join(
        lines,
        headers,
        "order_id",
        find_hot_keys(items, "order_id")["order_id"],
        join=DataFrame.join,
    )


def _load_run(config: Config, silver: dict[str, LoadTable], sink: LoadSink) -> None:
    spark, (run_id, start_loads, end_loads) = sink.table.spark, (
        sink.progress[name] for name in ("run", "before", "after")
    )
    new_rows = {
        entity: table.rows(start_loads[entity], end_loads[entity])
        for entity, table in silver.items()
    }
    filter_orders = partial(valid_orders, excluded=config.gold.excluded_statuses)
    lines = _join_orders_and_items(
        filter_orders(silver["orders"].rows(0, end_loads["orders"])),
        new_rows["order_items"],
    )
    if start_loads["order_items"]:
        lines = lines.unionByName(
            _join_orders_and_items(
                filter_orders(new_rows["orders"]),
                silver["order_items"].rows(0, start_loads["order_items"]),
            )
        )
    lines = materialize(lines)

    def upsert_dimension(dimension: Dimension) -> None:
        table = mart_table(config, dimension.table)
        source_df = new_rows[dimension.entity]
        if not spark.catalog.tableExists(table) and run_id > 1:
            raise TableConflictError(
                f"{table} is missing, and with it the keys that the stored facts refer to."
            )
        members = scan_table(spark, table) if spark.catalog.tableExists(table) else None
        exports = source_df.select(
            dimension.id_column, dimension.label_column, landed_on(source_df)
        )
        referenced_ids = lines.select(col(dimension.id_column).alias("member_id"))
        overwrite_table(
            merge_members(
                members,
                exports.toDF("member_id", "label", "landed_on"),
                referenced_ids,
                run_id,
            ),
            table,
        )

    run_concurrently(
        spark,
        {
            name: partial(upsert_dimension, dimension)
            for name, dimension in DIMENSIONS.items()
        },
    )
    hot_keys = find_hot_keys(
        lines, *(dimension.id_column for dimension in DIMENSIONS.values())
    )

    def with_surrogate_key(facts: DataFrame, dimension: Dimension) -> DataFrame:
        members = scan_table(spark, mart_table(config, dimension.table)).select(
            "member_id", "member_key"
        )
        key_lookup = members.toDF(dimension.id_column, dimension.key_column)
        joined = salted_join(
            facts,
            key_lookup,
            dimension.id_column,
            hot_keys[dimension.id_column],
            join=DataFrame.join,
        )
        return joined.drop(dimension.id_column)

    # Join customers first: an order's lines are adjacent and share a customer, so they compress well in that shuffle.
    sink.table.append(
        reduce(
            with_surrogate_key, (DIMENSIONS["customer"], DIMENSIONS["product"]), lines
        ),
        run_id,
    )


def load_star(spark: SparkSession, config: Config) -> None:
    """Upsert new silver rows into both dimensions and append newly matched sales to the fact table.

    A sale is loaded by the first run in which both its order and its item are available, so the order ids of earlier
    silver rows are rescanned. The next run completes an interrupted one, and a run with no new silver loads is a no-op.
    """
    if not config.gold.star_checkpoint:
        raise ConfigError(
            "The star schema needs gold.star_checkpoint in the configuration."
        )
    silver = {
        entity: LoadTable.open(spark, silver_table(config, entity))
        for entity in ENTITIES
    }
    sink = LoadSink(
        spark,
        mart_table(config, FACT_TABLE),
        config.gold.star_checkpoint,
        StructType.fromDDL(_FACT_FIELDS),
    )
    progress = sink.progress
    source_ids = [table.identity for table in silver.values()]
    if progress.get("sources", source_ids) != source_ids:
        raise TableConflictError(
            f"Silver was rebuilt since checkpoint {sink.checkpoint} began. Rebuild the star schema."
        )
    latest_loads = {entity: table.last_load for entity, table in silver.items()}
    with scratch_scope(spark):
        if progress.get("run", 0) > sink.table.last_load:
            _load_run(config, silver, sink)
        if progress.get("after") != latest_loads:
            start_loads = progress.get("after", dict.fromkeys(ENTITIES, 0))
            progress.save(
                sources=source_ids,
                run=sink.table.last_load + 1,
                before=start_loads,
                after=latest_loads,
            )
            _load_run(config, silver, sink)
    log.info("The star schema is loaded up to run %d", progress["run"])
