"""Test that a ratio with a denominator of one rounds the numerator and skips the division."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import col, lit

from martflow.functions.money import rounded_ratio
from tests.helpers import create_df, collect_sorted_rows


def test_denominator_of_one_rounds_without_division(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004999": "0.00",
        "9" * 22 + ".994": "9" * 22 + ".99",
    }
    amounts_df = create_df(
        spark, "amount decimal(38,6)", [(Decimal(amount),) for amount in cases]
    )
    rounded_df = amounts_df.select(rounded_ratio(col("amount"), lit(1)))
    assert collect_sorted_rows(rounded_df) == sorted(
        (Decimal(mean),) for mean in cases.values()
    )
    means_df = spark.range(1).select(
        rounded_ratio(col("id").cast("decimal(38,6)"), lit(1)).alias("mean")
    )
    assert "%" not in means_df._jdf.queryExecution().optimizedPlan().toString()
