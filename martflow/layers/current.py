"""Current order state and SCD Type 2 account history, merged from repeated exports.

Silver keeps every export of a record. These tables deduplicate them, with the same result regardless of how
batches are split, ordered or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    lag,
    lead,
    struct,
)

from martflow.operators.versions import first_rows, latest_rows
from martflow.sources.merge import merge_into

PROFILE_COLUMNS = ["customer_unique_id", "customer_city", "customer_state"]


def upsert_orders(raw_orders: DataFrame, table: str) -> None:
    """Upsert a batch into a table with one row per order, holding its latest export and first landing date.

    All statuses are included so that cancellations take effect. An older export never overwrites a newer one.
    """

    def get_latest_records(df: DataFrame, keys: list[str]) -> DataFrame:
        excluded_columns = (*keys, "landed_on", "first_landed_on")
        value_columns = [
            name
            for name in df.columns
            if name not in excluded_columns and not name.startswith("_")
        ]
        return latest_rows(
            df,
            keys,
            value_columns,
            also=[F.min("first_landed_on").alias("first_landed_on")],
        )

    exports_df = raw_orders.filter(col("order_id").isNotNull()).withColumn(
        "first_landed_on", col("landed_on")
    )
    merge_into(
        table,
        get_latest_records(exports_df, ["order_id"]),
        ["order_id"],
        "first_landed_on",
        get_latest_records,
    )


def _build_profile_versions(exports_df: DataFrame, keys: list[str]) -> DataFrame:
    """Build SCD Type 2 versions of each account's profile. The windows process at most one row per account and day."""
    daily_df = first_rows(exports_df, [*keys, "landed_on"], PROFILE_COLUMNS)
    account_window = Window.partitionBy(*keys).orderBy("landed_on")
    profile = struct(*PROFILE_COLUMNS)
    has_changed = ~profile.eqNullSafe(lag(profile).over(account_window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("version_no")
    )
    return (
        daily_df.withColumn(
            "version_no",
            F.sum(has_changed.cast("int")).over(account_window).cast("int"),
        )
        .groupBy(*keys, "version_no", *PROFILE_COLUMNS)
        .agg(
            F.min("landed_on").alias("valid_from"),
            array_sort(collect_list("landed_on")).alias("seen_on"),
        )
        .withColumn("valid_to", next_valid_from)
        .withColumn("is_current", col("valid_to").isNull())
    )


def merge_address_history(customers: DataFrame, table: str) -> None:
    """Merge a batch into an SCD Type 2 table that tracks each account's buyer id, city and state.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Its export dates are stored in
    `seen_on`, so a late-arriving export that falls between them splits the version correctly.
    """

    def rebuild_history(versions_df: DataFrame, keys: list[str]) -> DataFrame:
        return _build_profile_versions(
            versions_df.withColumn("landed_on", explode("seen_on")), keys
        )

    merge_into(
        table,
        _build_profile_versions(customers, ["customer_id"]),
        ["customer_id"],
        "valid_from",
        rebuild_history,
    )
