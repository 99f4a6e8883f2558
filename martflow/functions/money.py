"""Exact decimal arithmetic for monetary amounts.

Floating-point sums depend on row order, so the same data could produce marts that differ by a cent.
Amounts are therefore summed as decimals and cast to double only in the final output.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)

# Micro-unit values below this limit fit in a 64-bit long, and in Spark's compact long-backed decimal.
MICRO_UNITS_LIMIT = 10**18


def number(text: Column) -> Column:
    """Parse a string as a double, ignoring surrounding whitespace. Return null if it is not numeric."""
    return text.try_cast("double")


def try_to_decimal(amount: Column) -> Column:
    """Cast a string or double directly to decimal(28,6), with no intermediate double. Return null on failure.

    The type allows 22 integer digits, the most that still leaves Spark enough precision for sums.
    """
    return amount.try_cast("decimal(28,6)")


def exact(amount: Column) -> Column:
    """Cast like `try_to_decimal`, but raise on overflow. Only unparseable or non-finite amounts become null."""
    is_overflow = F.abs(number(amount)).between(1e22, sys.float_info.max)
    error = raise_error(
        concat(
            lit("An amount has over 22 digits; reject it by a rule: "),
            amount.cast("string"),
        )
    )
    return coalesce(try_to_decimal(amount), when(is_overflow, error))


def to_micro_units(amount: Column, is_double: bool = False) -> Column:
    """Convert the `exact` amount to integer micro-units, or `MICRO_UNITS_LIMIT` if it overflows a long.

    Doubles with up to 15 digits, six of them decimal places, take a fast path that avoids string conversion.
    """
    overflow_sentinel = when(exact(amount).isNotNull(), MICRO_UNITS_LIMIT)
    converted = coalesce(
        (exact(amount) * 1_000_000).try_cast("long"), overflow_sentinel
    )
    if not is_double:
        return converted
    scaled = rint(amount * 1e6)
    return when(
        (F.abs(amount) < 1e9) & (scaled / 1e6 == amount), scaled.cast("long")
    ).otherwise(converted)


def from_micro_units(micro_units: Column) -> Column:
    """Convert integer micro-units below `MICRO_UNITS_LIMIT` to a decimal amount."""
    return (micro_units.cast("decimal(18,0)") * expr("0.000001BD")).cast(
        "decimal(18,6)"
    )


def gross_value(price: Column, freight: Column) -> Column:
    """Return price plus freight. Null freight means unknown rather than zero, so the null propagates."""
    return price + freight


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount half up to two places, keeping the decimal type."""
    return F.round(amount, 2)


def round_money(amount: Column) -> Column:
    """Round a decimal amount half up to two places and cast it to double for output."""
    return round_to_cents(amount).cast("double")


def rounded_ratio(amount: Column, count: Column) -> Column:
    """Return `amount / count` as a decimal rounded half up to two places, or null if `count` is 0.

    Decimal division followed by rounding to cents would round twice, so the remainder is subtracted first. The
    modulo and the division are both slow, so they are skipped when `count` is 1.
    """
    dividend = F.abs(amount) * 200 + count
    divisor = when(count != 0, count * 2)
    abs_ratio = (dividend - dividend % divisor) / divisor / 100
    return when(count == 1, round_to_cents(amount)).otherwise(
        round_to_cents(when(amount < 0, -abs_ratio).otherwise(abs_ratio))
    )


def safe_ratio(amount: Column, count: Column) -> Column:
    """Return `rounded_ratio` cast to double for output."""
    return rounded_ratio(amount, count).cast("double")


def share(part: Column, total: Column) -> Column:
    """Return `part / total` as an unrounded double, or null if `total` is 0."""
    return try_divide(part.cast("double"), total.cast("double"))
