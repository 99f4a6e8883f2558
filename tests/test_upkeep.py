"""Test retraction, erasure, quarantine release and star schema loads on synthetic data over multiple runs, some interrupted."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_date

from martflow.config import ConfigError, parse_config
from martflow.layers import erasure
from martflow.layers.compaction import compact_layers
from martflow.layers.release import release_quarantine
from martflow.layers.silver import run_silver
from martflow.layers.star import load_star
from martflow.session import ConcurrentJobsError
from martflow.sources.loads import LoadTable
from tests.helpers import (
    list_files,
    interrupted_at,
    land,
    collect_sorted_rows,
    create_df_from_csv,
)

HEADERS = {
    "orders": "order_id,customer_id,order_status,order_purchase_timestamp,order_note,landed_on",
    "order_items": "order_id,order_item_id,product_id,price,freight_value,landed_on",
    "products": "product_id,product_category_name,landed_on",
    "customers": "customer_id,customer_unique_id,customer_city,customer_state,landed_on",
}


def load(workspace, config, **lines: list[str]) -> None:
    """Append CSV lines to each entity's bronze table, then run the silver layer."""
    entity_dfs = {
        entity: create_df_from_csv(
            workspace.spark, "\n".join([HEADERS[entity], *csv_lines])
        )
        for entity, csv_lines in lines.items()
    }
    workspace.load_bronze(
        {
            entity: df.withColumn("landed_on", to_date("landed_on"))
            for entity, df in entity_dfs.items()
        }
    )
    run_silver(workspace.spark, config)


def list_table_files(workspace) -> set:
    return list_files(f"{workspace.folder}/tables")


@pytest.mark.parametrize("step", ["append", "delete"])
def test_interrupted_release_moves_rows_exactly_once_despite_intervening_jobs(
    spark, workspace, step
):
    strict_config = workspace.config("quarantine").only("order_items")
    repair_config = workspace.config("quarantine", "price_repairs").only("order_items")
    prices = ["1", "$2", "$2", '"3,50"', '"$-4,00"', "", "n/a"]
    load(
        workspace,
        strict_config,
        order_items=[f"o,1,p,{price},0,2024-01-01" for price in prices],
    )
    with interrupted_at(LoadTable, step):
        release_quarantine(spark, repair_config)
    load(
        workspace,
        strict_config,
        order_items=["o,1,p,$2,0,2024-01-01", "o,1,p,9,0,2024-01-01"],
    )
    compact_layers(spark, strict_config)
    for path in list_files(f"{workspace.folder}/tables/bronze_order_items__v1"):
        path.write_bytes(b"deliberately corrupted for the test")
    release_quarantine(spark, repair_config)
    assert collect_sorted_rows(workspace.read("silver_order_items"), "price") == [
        (1,),
        (2,),
        (2,),
        (2,),
        (3.5,),
        (9,),
    ]
    assert collect_sorted_rows(workspace.read("quarantine_order_items"), "price") == [
        (None,),
        ("$-4,00",),
        ("n/a",),
    ]
    files_before_rerun = list_table_files(workspace)
    release_quarantine(spark, repair_config)
    assert list_table_files(workspace) == files_before_rerun


def test_release_requires_completed_silver_run_and_valid_config(spark, workspace):
    config = workspace.config("quarantine").only("order_items")
    workspace.load_bronze(
        {
            "order_items": create_df_from_csv(
                spark, f"{HEADERS['order_items']}\no,1,p,1,0,2024-01-01"
            )
        }
    )
    with interrupted_at(LoadTable, "append"):
        run_silver(spark, config)
    with pytest.raises(ConcurrentJobsError, match="did not finish"):
        release_quarantine(spark, config)
    with pytest.raises(ConfigError, match="quarantine_table"):
        release_quarantine(spark, workspace.config())
    with pytest.raises(ConfigError, match="data_repairs.price"):
        parse_config({"silver": {"items": {"data_repairs": {"price": "trim"}}}})


def test_inferred_member_update_preserves_surrogate_key_and_existing_facts(
    spark, workspace
):
    config = workspace.config()
    load(
        workspace,
        config,
        orders=["o1,c1,shipped,2024-01-01,,2024-01-01"],
        order_items=["o1,1,p9,5,1,2024-01-01", "o2,1,p1,7,1,2024-01-01"],
        products=["p5,toys,2024-01-01"],
        customers=[],
    )
    load_star(spark, config)
    initial_fact_files = list_files(f"{workspace.folder}/tables/fact_sales__v1")
    members = collect_sorted_rows(
        workspace.read("dim_product"), "member_key", "member_id", "label"
    )
    assert members == [(1, "p5", "toys"), (2, "p9", None)]

    late_records = {
        "orders": ["o2,c0,shipped,2024-01-01,,2024-02-01"],
        "products": ["p9,b,2024-02-01", "p9,a,2024-02-01"],
    }
    load(workspace, config, **late_records)
    with interrupted_at(LoadTable, "append"):
        load_star(spark, config)
    load(
        workspace,
        config,
        products=["p5,older,2023-01-01"],
        order_items=["o1,2,p5,3,1,2024-03-01"],
    )
    load_star(spark, config)
    members = collect_sorted_rows(workspace.read("dim_product").drop("landed_on"))
    assert members == [
        (1, "p5", "toys", 1, 1),
        (2, "p9", "a", 1, 2),
        (3, "p1", None, 2, None),
    ]
    facts = collect_sorted_rows(
        workspace.read("fact_sales"), "product_key", "customer_key", "price"
    )
    assert facts == [(1, 1, 3), (2, 1, 5), (3, 2, 7)]
    files_before_rerun = list_table_files(workspace)
    load_star(spark, config)
    assert initial_fact_files < files_before_rerun == list_table_files(workspace)
