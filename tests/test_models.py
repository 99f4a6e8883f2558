"""Models recover known patterns from synthetic data without target leakage."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from martflow.models.categories import predict_product_categories
from martflow.models.clusters import cluster_buyers
from martflow.models.forecast import category_sales_forecast
from martflow.models.freight import freight_estimates
from martflow.models.repeat_purchase import repeat_purchase_model
from tests.helpers import create_df, collect_sorted_rows

CUTOFF = date(2024, 7, 1)
PRODUCTS_SCHEMA = "product_id string, product_category_name string, product_title string, product_weight_g string, landed_on date"


class SalesFixture:
    """Silver DataFrames built from single-item orders, given as (buyer, day offset from CUTOFF, product, price, freight).

    Product IDs have the form "<category> <weight>".
    """

    def __init__(self, spark, lines: list[tuple]):
        order_rows = [("undated", "nobody", "soon")]
        item_rows = [(None, "1", "toy 1", 1.0, "n/a", CUTOFF)]
        for i, (buyer, day_offset, product, price, freight) in enumerate(lines):
            order_date = CUTOFF + timedelta(day_offset)
            order_rows.append((f"o{i}", buyer, str(order_date)))
            item_rows.append(
                (f"o{i}", "1", product, float(price), str(freight), order_date)
            )
        self.orders = create_df(
            spark,
            "order_id string, customer_id string, order_purchase_timestamp string",
            order_rows,
        )
        self.items = create_df(
            spark,
            "order_id string, order_item_id string, product_id string, price double, freight_value string, "
            "landed_on date",
            item_rows,
        )
        product_rows = {
            (line[2], line[2].split()[0], None, line[2].split()[1], CUTOFF)
            for line in lines
        }
        self.products = create_df(spark, PRODUCTS_SCHEMA, product_rows)
        customer_rows = {(line[0], line[0], line[0][:2]) for line in lines}
        self.customers = create_df(
            spark,
            "customer_id string, customer_unique_id string, customer_state string",
            customer_rows,
        )


def test_clustering_separates_distinct_buyer_segments(spark):
    segments = {"lapsed": (1, -500, 5), "fresh": (1, -3, 5), "keen": (9, -20, 400)}
    lines = [
        (f"{segment} {i}", day_offset - i % 2, "toy 1", price + i % 3, 0)
        for segment, (num_orders, day_offset, price) in segments.items()
        for i in range(20)
        for _ in range(num_orders)
    ]
    sales = SalesFixture(spark, lines)
    clusters_df = cluster_buyers(
        sales.orders, sales.items, sales.customers, str(CUTOFF), clusters=3
    )
    assignments = {
        (buyer.split()[0], cluster)
        for buyer, cluster in collect_sorted_rows(
            clusters_df, "customer_unique_id", "cluster"
        )
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 3


def test_repeat_purchase_model_identifies_regular_buyers_and_ignores_post_cutoff_orders(
    spark,
):
    history = [
        (f"regular {i}", -days_ago, "toy 1", 1, 0)
        for i in range(20)
        for days_ago in range(5, 400, 40)
    ]
    history += [(f"casual {i}", -10 * i - 1, "toy 1", 1, 0) for i in range(40)]

    def predict_probabilities(future_lines: list[tuple]) -> dict[str, float]:
        sales = SalesFixture(spark, history + future_lines)
        predictions_df = repeat_purchase_model(
            sales.orders, sales.customers, str(CUTOFF), "2024-10-01"
        )
        return dict(
            collect_sorted_rows(predictions_df, "customer_unique_id", "probability")
        )

    baseline = predict_probabilities([])
    assert all(
        (probability > 0.5) == buyer.startswith("regular")
        for buyer, probability in baseline.items()
    )
    assert predict_probabilities(
        [(f"casual {i}", 3, "toy 1", 1, 0) for i in range(40)]
    ) == pytest.approx(baseline)


def test_forecast_captures_weekly_seasonality_and_ignores_post_cutoff_sales(spark):
    def get_daily_units(category: str, day_offset: int) -> int:
        return (12 if day_offset % 7 == 5 else 3) * (2 if category == "toy" else 1)

    lines = [
        ("buyer", day_offset, f"{category} 1", 1, 0)
        for category in ("toy", "book")
        for day_offset in range(-364, 0)
        for _ in range(get_daily_units(category, day_offset))
    ]
    sales = SalesFixture(spark, [*lines, *[("buyer", 1, "toy 1", 1, 0)] * 500])
    forecast = collect_sorted_rows(
        category_sales_forecast(
            sales.orders, sales.items, sales.products, str(CUTOFF), days=14
        )
    )
    assert len(forecast) == 28 and sum(row[2] for row in forecast) == 500
    for category, forecast_date, _, estimate in forecast:
        assert estimate == pytest.approx(
            get_daily_units(category, (forecast_date - CUTOFF).days), rel=0.1
        )


def test_freight_estimates_depend_on_weight_and_destination(spark):
    charges = {
        (buyer, f"toy {grams}"): grams / 100 * surcharge
        for buyer, surcharge in (("near", 1), ("mid", 1), ("far", 2))
        for grams in (200, 5000)
    }
    history = [
        (buyer, -5, product, 1, charge)
        for (buyer, product), charge in charges.items()
        for _ in range(5)
    ]
    outliers = [("near", -5, "toy 200", 1, charge) for charge in (0, 9999)]
    future_lines = [(buyer, 5, product, 1, 12345) for buyer, product in charges]
    sales = SalesFixture(spark, future_lines + history + outliers)
    estimates_df = freight_estimates(
        sales.items, sales.orders, sales.products, sales.customers, str(CUTOFF)
    )
    estimates = dict(collect_sorted_rows(estimates_df, "order_id", "freight_estimate"))
    assert estimates.pop(None) > 0
    assert list(estimates.values()) == pytest.approx(list(charges.values()))


def test_category_classifier_learns_only_from_training_titles(spark):
    rows = [(f"t{i}", "toys", f"Acme plush bear {i}", None, CUTOFF) for i in range(12)]
    rows += [(f"b{i}", "books", "ACME paperback novel", None, CUTOFF) for i in range(8)]
    rows += [
        ("held out", "mislabelled", "A novel in paperback", None, CUTOFF),
        ("long", None, "filler " * 5000 + "paperback novel", None, CUTOFF),
        ("unknown words", None, "", None, CUTOFF),
        ("untitled", None, None, None, CUTOFF),
    ]
    predictions_df = predict_product_categories(
        create_df(spark, PRODUCTS_SCHEMA, rows), col("product_id") == "held out"
    )
    assert collect_sorted_rows(
        predictions_df, "product_id", "role", "predicted_category"
    ) == [
        ("held out", "test", "books"),
        ("long", "unlabelled", "books"),
        ("unknown words", "unlabelled", "toys"),
    ]
