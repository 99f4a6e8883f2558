"""Models distribute join fan-out across tasks. All test data is synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col

from martflow.models import categories
from tests.helpers import collect_sorted_rows, get_shuffle_row_counts

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_scoring_does_not_shuffle_product_category_pairs(spark):
    products_df = spark.range(1000).selectExpr(
        "string(id) AS product_id",
        "concat('c', id % 20) AS product_category_name",
        "concat('common ', chr(97 + id % 20)) AS product_title",
        "DATE '2024-01-01' AS landed_on",
    )
    predictions_df = categories.predict_product_categories(
        products_df, col("product_id").cast("int") >= 500
    )
    assert max(get_shuffle_row_counts(predictions_df)) <= 500
    assert collect_sorted_rows(predictions_df, "product_id", "predicted_category") == [
        (str(n), f"c{n % 20}") for n in range(500, 1000)
    ]
