"""Data retention: erase the personal data of inactive buyers while preserving their sales."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, every, lit, when

from martflow.config import Config, ConfigError
from martflow.functions.names import column
from martflow.layers.gold import mart_table, published_marts, run_gold
from martflow.layers.star import DIMENSIONS
from martflow.operators.joins import skew_join
from martflow.operators.rules import CLEANERS
from martflow.session import run_concurrently
from martflow.sources.landing import landed_on
from martflow.sources.loads import LoadTable
from martflow.sources.publishing import drop_unused_versions, overwrite_table
from martflow.sources.storage import materialize, scratch_scope
from martflow.sources.suppression import add_to_suppression_list
from martflow.sources.tables import scan_table

log = logging.getLogger(__name__)

_ACCOUNT = "customer_id"
_BUYER = "customer_unique_id"
_NOTE = "order_note"
_BUYER_MART = "gold_repeat_customers"
_KEY, _EXPIRED = "_key", "_expired"


def flag_expired_buyers(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return each distinct (account, buyer) pair in `customers` with an `expired` flag for the buyer.

    A buyer is active if any of their customer rows, or an order from any of their accounts, landed on or after
    `cutoff`. Rows with a null buyer id never expire.
    """
    pairs = customers.groupBy(_ACCOUNT, _BUYER).agg(
        bool_or(landed_on(customers) >= cutoff).alias("exported")
    )
    order_flags = (
        orders.filter(landed_on(orders) >= cutoff)
        .select(_ACCOUNT, lit(True).alias("ordered"))
        .distinct()
    )
    pairs = materialize(skew_join(pairs, order_flags, _ACCOUNT, "left"))
    active_buyers = (
        pairs.filter(col("exported") | col("ordered"))
        .select(_BUYER, lit(True).alias("active"))
        .distinct()
    )
    is_expired = col(_BUYER).isNotNull() & col("active").isNull()
    return skew_join(pairs, active_buyers, _BUYER, "left").select(
        _ACCOUNT, _BUYER, is_expired.alias("expired")
    )


class _Erasure:
    """Delete rows whose `key` belongs only to expired buyers, or null out their `redacted_column` if one is given.

    If silver cleans the key, ids are compared after cleaning, so an id that normalizes to an active buyer's is kept.
    """

    def __init__(
        self,
        expiry_df: DataFrame,
        key: str,
        redacted_column: str | None,
        cleaning: Mapping[str, str],
    ):
        cleaning_step = {name.lower(): step for name, step in cleaning.items()}.get(key)
        self._key = CLEANERS[cleaning_step](key) if cleaning_step else col(key)
        self.blanked = redacted_column
        expiry_by_key_df = expiry_df.groupBy(self._key.alias(_KEY)).agg(
            every("expired").alias(_EXPIRED)
        )
        self._ids = materialize(expiry_by_key_df.filter(_EXPIRED))

    def concerned(self, df: DataFrame) -> DataFrame:
        if self.blanked:
            df = df.filter(
                col(self.blanked).isNotNull()
                if self.blanked in df.columns
                else lit(False)
            )
        return skew_join(
            df.withColumn(_KEY, self._key), self._ids, _KEY, "left_semi"
        ).drop(_KEY)

    def _erased(self, df: DataFrame) -> DataFrame:
        if not self.blanked:
            return skew_join(
                df.withColumn(_KEY, self._key), self._ids, _KEY, "left_anti"
            )
        # Rows where the column is already null bypass the join to avoid a shuffle.
        value = col(self.blanked)
        flagged_df = skew_join(
            df.filter(value.isNotNull()).withColumn(_KEY, self._key),
            self._ids,
            _KEY,
            "left",
        )
        redacted_df = flagged_df.withColumn(
            self.blanked, when(col(_EXPIRED).isNull(), value)
        )
        return df.filter(value.isNull()).union(
            redacted_df.select(*map(column, df.columns))
        )

    def unlabel(self, spark: SparkSession, dimension_table: str) -> None:
        """Null out expired ids in a dimension's labels. Surrogate keys are kept, so the related sales still count."""
        dimension_df = scan_table(spark, dimension_table)
        flagged_df = skew_join(
            dimension_df.withColumn(_KEY, col("label")), self._ids, _KEY, "left"
        )
        redacted_df = flagged_df.withColumn(
            "label", when(col(_EXPIRED).isNull(), col("label"))
        )
        overwrite_table(redacted_df.select(dimension_df.columns), dimension_table)
        drop_unused_versions(spark, dimension_table)

    def apply(self, table: LoadTable) -> None:
        table.rewrite(self.concerned, self._erased)


def _erase_from_gold(
    spark: SparkSession, config: Config, buyer_erasure: _Erasure
) -> None:
    if _BUYER_MART in published_marts(spark, config):
        run_gold(spark, config, [_BUYER_MART])
        drop_unused_versions(spark, mart_table(config, _BUYER_MART))
    dimension_table = mart_table(config, DIMENSIONS["customer"].table)
    if spark.catalog.tableExists(dimension_table):
        buyer_erasure.unlabel(spark, dimension_table)


def erase_inactive(spark: SparkSession, config: Config, cutoff: date) -> None:
    """Erase buyers with no customer row or order since `cutoff` from all layers.

    Their customer rows are deleted from bronze, silver and quarantine, and order notes are set to null for accounts
    left with no customer row. Only affected partitions are rewritten. The customer mart and dimension are overwritten
    and their previous versions dropped. If the same rows are delivered again, bronze suppresses them on ingestion.

    The bronze customers table determines who has expired, so it is rewritten last. This makes the job idempotent and
    lets a rerun complete an interrupted run. Landing files, merged tables and streaming tables are not modified.
    """
    if not {"customers", "orders"} <= set(config.silver):
        raise ConfigError(
            "Erasing buyers needs silver.customers and silver.orders in the configuration."
        )
    specs = {"orders": (_ACCOUNT, _NOTE), "customers": (_BUYER, None)}
    bronze = {
        entity: LoadTable.open(spark, config.silver[entity].source_table)
        for entity in specs
    }
    with scratch_scope(spark):
        expiry_df = materialize(
            flag_expired_buyers(
                bronze["customers"].rows(), bronze["orders"].rows(), cutoff
            )
        )
        if expiry_df.filter("expired").isEmpty():
            return

        def erase_from_silver(entity: str) -> tuple[_Erasure, _Erasure]:
            raw_erasure = _Erasure(expiry_df, *specs[entity], {})
            silver = config.silver[entity]
            add_to_suppression_list(
                raw_erasure.concerned(bronze[entity].rows()),
                bronze[entity].name,
                raw_erasure.blanked,
            )
            cleaned_erasure = (
                _Erasure(expiry_df, *specs[entity], silver.data_cleaning)
                if silver.data_cleaning
                else raw_erasure
            )
            for table_name in filter(spark.catalog.tableExists, silver.tables):
                cleaned_erasure.apply(LoadTable.open(spark, table_name))
            return raw_erasure, cleaned_erasure

        erasures = run_concurrently(
            spark, {entity: partial(erase_from_silver, entity) for entity in specs}
        )
        _, buyer_erasure = erasures["customers"]
        _erase_from_gold(spark, config, buyer_erasure)
        for entity, (raw_erasure, _) in erasures.items():
            raw_erasure.apply(bronze[entity])
    log.info("Buyers who were inactive since %s are erased", cutoff)
