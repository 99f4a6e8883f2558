"""Tests for the gold marts on a synthetic dataset small enough to verify by hand. Each row covers one case."""

from __future__ import annotations

from datetime import date

import pytest

from martflow.config import ENTITIES, load_retail_config
from martflow.plans import marts
from martflow.plans.lines import valid_orders
from tests.helpers import (
    collect_csv_lines,
    land,
    collect_sorted_rows,
    create_df_from_csv,
)

CSV_EXPORTS = {
    "orders": """
order_id,customer_id,order_status,order_purchase_timestamp
o1,c1,delivered,2024-01-31 09:00:00
o2,c2,shipped,2024-01-31 23:59:59
o3,c1,invoiced,2024-02-01 00:00:00
o4,c2,delivered,2024-03-01 12:00:00
o5,c3,delivered,2024-02-01 08:00:00
o6,c3,delivered,2024-03-01 08:00:00
o7,c4,delivered,2024-03-01 10:00:00
o8,c5,delivered,2024-03-01 11:00:00
o9,c9,delivered,2024-02-01 10:00:00
o10,c6,delivered,not-a-date
o11,c1,canceled,2024-02-01 10:00:00
o12,c1,DELIVERED,2024-02-01 10:00:00
o13,c1,delivered,
o14,,delivered,2024-02-01 10:00:00
,c1,delivered,2024-02-01 10:00:00
o15,c1,delivered,2024-04-01 10:00:00
""",
    "order_items": """
order_id,order_item_id,product_id,price,freight_value
o1,1,p1,10.00,1.00
o1,2,p1,10.00,1.00
o2,1,p2,20.00,
o3,1,p3,5.00,0.50
o4,1,p3,0,0.50
o5,1,p4,1.00,0.10
o6,1,p4,1.01,0.10
o7,1,p5,7.00,n/a
o8,1,p9,3.00,0.30
o9,1,p5,8.00,0.80
o10,1,p3,4.00,0.40
o11,1,p1,99.00,9.00
o1,3,p1,-0.50,1.00
o1,4,p1,abc,1.00
o1,,p1,1.00,1.00
o1,5,,1.00,1.00
,1,p1,2.00,0.20
""",
    "products": """
product_id,product_category_name
p1,toys
p2,toys
p3,toys
p4,books
p5,
,toys
""",
    "customers": """
customer_id,customer_unique_id,customer_city,customer_state
c1,u1,Lyon,ARA
c2,u1,Lyon,ARA
c3,u2,Nice,PAC
c4," u2 ",Nice,PAC
c5,u1,Lille,HDF
c6,u3,Metz,GES
c7,,Metz,GES
,u4,Metz,GES
""",
}

EXPECTED_SALES = [
    ",,,4.00,0.40,4.40,1,1,4.00",
    "2024-01-31,2024-01,2024,40.00,2.00,22.00,2,3,20.00",
    "2024-02-01,2024-02,2024,14.00,1.40,15.40,3,3,4.67",
    "2024-03-01,2024-03,2024,11.01,0.90,4.91,4,4,2.75",
]

EXPECTED_PRODUCTS = [
    "p1,toys,2,1,20.00,2.00,22.00,10.00,1,1",
    "p2,toys,1,1,20.00,,,20.00,1,1",
    "p5,,2,2,15.00,0.80,8.80,7.50,1,3",
    "p3,toys,3,3,9.00,1.40,10.40,3.00,3,4",
    "p4,books,2,2,2.01,0.20,2.21,1.01,1,5",
]

EXPECTED_BUYERS = [
    "u1,Lyon,ARA,4,45.00,28.00,11.25,9.33,2024-01-31,2024-03-01,True,Loyal,30",
    "u2,Nice,PAC,2,2.01,2.21,1.01,1.11,2024-02-01,2024-03-01,True,Occasional,29",
    " u2 ,Nice,PAC,1,7.00,,7.00,,2024-03-01,2024-03-01,False,One-Time,0",
    "u3,Metz,GES,1,4.00,4.40,4.00,4.40,,,False,One-Time,",
    "u1,Lille,HDF,1,3.00,3.30,3.00,3.30,2024-03-01,2024-03-01,False,One-Time,0",
]


def silver(spark, *entities: str, overlays: tuple[str, ...] = ()):
    silver_config = load_retail_config(*overlays).silver
    return [
        silver_config[entity].validate(create_df_from_csv(spark, CSV_EXPORTS[entity]))
        for entity in entities
    ]


def test_data_quality_rules_keep_valid_rows(spark):
    assert [df.count() for df in silver(spark, *ENTITIES)] == [11, 13, 5, 6]


def test_valid_orders_excludes_only_canceled_and_null_timestamp_orders(spark):
    orders_df = create_df_from_csv(spark, CSV_EXPORTS["orders"])
    assert collect_sorted_rows(
        orders_df.exceptAll(valid_orders(orders_df)), "order_id"
    ) == [("o11",), ("o13",)]


def test_sales_summary_sorts_by_date_with_nulls_first(spark):
    assert (
        collect_csv_lines(marts.sales_summary(*silver(spark, "orders", "order_items")))
        == EXPECTED_SALES
    )


def test_product_performance_sorts_by_revenue_and_ranks_ties_equally(spark):
    actual = collect_csv_lines(
        marts.product_performance(*silver(spark, "orders", "order_items", "products"))
    )
    assert [*sorted(actual[:2]), *actual[2:]] == EXPECTED_PRODUCTS


def test_repeat_customers_sorts_by_order_count_and_groups_by_untrimmed_id_and_location(
    spark,
):
    assert (
        collect_csv_lines(
            marts.repeat_customers(*silver(spark, "orders", "order_items", "customers"))
        )
        == EXPECTED_BUYERS
    )


def test_trimming_merges_whitespace_padded_buyer_ids(spark):
    trimmed_dfs = silver(
        spark, "orders", "order_items", "customers", overlays=("trimmed_buyers",)
    )
    buyers = collect_sorted_rows(
        marts.repeat_customers(*trimmed_dfs),
        "customer_unique_id",
        "total_orders",
        "total_revenue",
    )
    assert ("u2", 3, 9.01) in buyers and len(buyers) == 4
