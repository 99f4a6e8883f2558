"""Tests for reports on synthetic data small enough to verify by hand. Each row covers one case."""

from __future__ import annotations

from martflow.plans import sales
from martflow.queries import marts
from tests.helpers import (
    collect_csv_lines,
    create_df,
    collect_sorted_rows,
    create_df_from_csv,
)


def build_raw_schema(*columns: str) -> str:
    return ", ".join([*(f"{column} string" for column in columns), "landed_on date"])


ORDERS_SCHEMA = build_raw_schema(
    "order_id", "customer_id", "order_status", "order_purchase_timestamp"
)


def test_channel_sales_reconcile_with_monthly_sales_including_unparseable_timestamps(
    spark,
):
    orders_df = create_df_from_csv(
        spark,
        "order_id,order_purchase_timestamp,sales_channel\no1,2024-01-05,web\no2,soon,app",
    )
    items_df = create_df_from_csv(
        spark,
        "order_id,order_item_id,price,freight_value,coupon_code\no1,1,3,0,x\no2,1,4,0,",
    )
    channel_df, monthly_df = (
        build_report(orders_df, items_df)
        for build_report in (sales.channel_sales, sales.monthly_sales)
    )
    expected = [(None, 4.0), ("2024-01", 3.0)]
    assert collect_sorted_rows(channel_df, "order_month", "total_revenue") == expected
    assert collect_sorted_rows(monthly_df, "order_month", "total_revenue") == expected


def test_late_arriving_dimensions_update_product_ranks_and_customer_segment(
    spark, tmp_path
):
    initial_date = "2024-06-30"
    late_date = "2024-07-01"
    tables = {
        "orders": (
            ORDERS_SCHEMA,
            [
                (order, f"c{order}", "delivered", "2024-06-01", initial_date)
                for order in "12"
            ],
        ),
        "order_items": (
            build_raw_schema(
                "order_id", "order_item_id", "product_id", "price", "freight_value"
            ),
            [
                ("1", "1", "cheap", "5", "0", initial_date),
                ("2", "1", "dear", "9", "0", initial_date),
            ],
        ),
        "products": (
            build_raw_schema("product_id", "product_category_name"),
            [("cheap", "toys", initial_date), ("dear", "toys", late_date)],
        ),
        "customers": (
            build_raw_schema(
                "customer_id", "customer_unique_id", "customer_city", "customer_state"
            ),
            [
                ("c1", "u", "town", "ST", initial_date),
                ("c2", "u", "town", "ST", late_date),
            ],
        ),
    }
    for entity, (schema, rows) in tables.items():
        create_df(spark, schema, rows).write.parquet(f"{tmp_path}/raw_{entity}.parquet")
    assert collect_csv_lines(
        marts.gold_marts_after_late_rows(spark, str(tmp_path)).orderBy(
            "mart", "product_id"
        )
    ) == [
        "customers,,,,u,town,ST,5.00,14.00,1,2,,,,,One-Time,Occasional",
        "products,,cheap,toys,,,,5.00,5.00,1,1,1,2,1,2,,",
        "products,,dear,toys,,,,,9.00,,1,,1,,1,,",
        "sales,2024-06-01,,,,,,14.00,14.00,2,2,,,,,,",
    ]
