"""Test that repeated sums over co-purchased product pairs shuffle only the values, not the pairs."""

from __future__ import annotations

from martflow.operators.baskets import Baskets
from martflow.session import clone_session
from tests.helpers import collect_sorted_rows, get_shuffle_row_counts


def test_repeated_partner_sums_do_not_shuffle_pairs(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    num_products = 300
    baskets = Baskets(
        session.range(num_products).selectExpr(
            "'o1' AS order_id", "string(id) AS product_id"
        )
    )
    values_df = session.range(num_products).selectExpr(
        "string(id) AS product_id", "double(id) AS value"
    )
    expected = sorted(
        (str(product_id), float(sum(range(num_products)) - product_id))
        for product_id in range(num_products)
    )
    with baskets.repeated_partner_sums() as partner_sums:
        assert sum(get_shuffle_row_counts(partner_sums(values_df))) <= num_products * (
            spark.sparkContext.defaultParallelism + 1
        )
        assert collect_sorted_rows(partner_sums(values_df)) == expected
