"""Note erasure shuffles only orders with a non-null note. All test data is synthetic."""

from __future__ import annotations

from martflow.layers.erasure import _Erasure
from martflow.session import clone_session
from tests.helpers import collect_sorted_rows, get_shuffle_row_counts


def test_orders_with_null_notes_are_not_shuffled(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    customer_expiry_df = session.range(4).selectExpr(
        "string(id) AS customer_id", "id < 2 AS expired"
    )
    note_expr = "if(id < 8, 'x', NULL) AS order_note"
    orders_df = session.range(1000).selectExpr(
        "id", "string(id % 4) AS customer_id", note_expr
    )
    erased_df = _Erasure(customer_expiry_df, "customer_id", "order_note", {})._erased(
        orders_df
    )
    assert sum(get_shuffle_row_counts(erased_df)) <= 8 + 2
    assert collect_sorted_rows(erased_df, "id", "order_note") == [
        (n, "x" if n in (2, 3, 6, 7) else None) for n in range(1000)
    ]
