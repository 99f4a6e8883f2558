"""Tests for column functions, using synthetic and deliberately malformed values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions import money, times
from tests.helpers import create_df


def assert_maps(
    spark,
    transform: Callable[[Column], Column],
    expected: dict,
    data_type: str = "string",
) -> None:
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("value", transform(F.col("value"))).collect()) == expected
    )


def test_number_parses_leniently_and_returns_null_for_invalid_input(spark):
    expected = {"12.90": 12.9, " 3.995": 3.995, "-0.40": -0.4, "+7": 7.0}
    assert_maps(
        spark,
        money.number,
        {**expected, **dict.fromkeys(["n/a", "12,90", "$12.90", "", None])},
    )


def test_money_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": 1.01,
        "-1.005": -1.01,
        "2.674999": 2.67,
        "NaN": None,
        "Infinity": None,
        "1e12": 1e12,
    }
    expected |= {"99999999999.994999": 99999999999.99, " 1e21 ": 1e21}
    assert_maps(spark, lambda col: money.round_money(money.exact(col)), expected)


def test_amount_overflow_raises_instead_of_returning_null(spark):
    with pytest.raises(Exception, match="over 22 digits"):
        assert_maps(spark, money.exact, {"-1e22": None})


def test_safe_ratio_matches_decimal_division(spark):
    cases = [
        (Decimal(cents) / 100, count)
        for cents in range(-310, 310, 3)
        for count in (1, 2, 4, 6, 7, 200)
    ]
    input_df = create_df(
        spark, "amount decimal(18,6), n bigint", [*cases, (Decimal(5), 0)]
    )
    for amount, count, ratio in input_df.select(
        "*", money.safe_ratio(F.col("amount"), F.col("n"))
    ).collect():
        assert ratio == (
            float((amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if count
            else None
        )


def test_timestamps_parse_to_utc_regardless_of_session_time_zone(spark):
    expected = {
        "2024-01-31": datetime(2024, 1, 31),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-31T09:00:00.25Z": datetime(2024, 1, 31, 9, 0, 0, 250_000),
        "2024-01-31T23:30:00-03:00": datetime(2024, 2, 1, 2, 30),
        "2024-01-01 00:15:00+05:30": datetime(2023, 12, 31, 18, 45),
    }
    unparseable = dict.fromkeys(
        ["31/01/2024 09:00", "2023-02-30 10:00:00", "yesterday", "", None]
    )
    assert_maps(spark, times.utc_time, {**expected, **unparseable})
