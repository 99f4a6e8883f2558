"""Forecast daily unit sales per category for the coming weeks.

The forecast is the product of the shop's recent sales level, the category's share and a weekday factor. Level and
share are both seasonally scaled using the same weeks last year, since each category has its own seasonality.
Small prior-year counts are mostly noise, so their seasonal factors are shrunk towards 1.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    when,
)

from martflow.plans.products import CATEGORY, product_sales_by
from martflow.sources.storage import materialize

_YEAR_DAYS = 364
_LEVEL_DAYS = 28
_SHARE_DAYS = 91

# Shrinkage strength for the shop and for a category: the prior-year units at which a seasonal change gets half weight.
_SHOP_EVIDENCE = 5000
_CATEGORY_EVIDENCE = 200
# Pseudo-count added to every weekday, so that a short history gives near-uniform weekday factors.
_WEEKDAY_PRIOR = 20


def _units_between(start: int, end: int, condition: Column | None = None) -> Column:
    """Sum the units sold in [`start`, `end`), given as day offsets from the cutoff."""
    in_range = col("day").between(start, end - 1)
    return F.sum(
        when(
            in_range if condition is None else in_range & condition, col("units")
        ).otherwise(0)
    )


def _period_aggregates(days: int) -> dict[str, Column]:
    return {
        "level": _units_between(-_LEVEL_DAYS, 0),
        "share": _units_between(-_SHARE_DAYS, 0),
        "last_level": _units_between(-_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS),
        "last_share": _units_between(-_YEAR_DAYS - _SHARE_DAYS, -_YEAR_DAYS),
        "last_ahead": _units_between(-_YEAR_DAYS, -_YEAR_DAYS + days),
    }


def category_sales_forecast(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: str,
    days: int = 28,
) -> DataFrame:
    """Return `forecast_units` per category for `days` days from the ISO date `cutoff`, using only earlier sales.

    `actual_units` holds the observed sales, for evaluating the forecast.
    """
    start = date.fromisoformat(cutoff)
    sales = product_sales_by("order_date", orders, items, products).filter(
        col(CATEGORY).isNotNull() & (col("order_date") < start + timedelta(days))
    )
    by_day = sales.groupBy(CATEGORY, datediff("order_date", lit(start)).alias("day"))
    daily = materialize(by_day.agg(F.sum("units").alias("units")))
    history = daily.filter(col("day") < 0)

    period_totals = [
        total.alias(name) for name, total in _period_aggregates(days).items()
    ]
    weekday_totals = [
        _units_between(-_YEAR_DAYS, 0, pmod("day", lit(7)) == offset)
        for offset in range(7)
    ]
    shop = (
        history.agg(*period_totals, array(*weekday_totals).alias("week"))
        .na.fill(0)
        .first()
    )
    smoothed_units = [(units or 0) + _WEEKDAY_PRIOR for units in shop.week]
    weekday_factors = lit([7 * units / sum(smoothed_units) for units in smoothed_units])

    has_last_year = shop.last_level > 0
    last_year_units = shop.last_ahead if has_last_year else 0
    shop_factor = (last_year_units * _LEVEL_DAYS / days + _SHOP_EVIDENCE) / (
        shop.last_level + _SHOP_EVIDENCE
    )
    expected = col("last_share") * (last_year_units / max(shop.last_share, 1))
    category_factor = (col("last_ahead") * int(has_last_year) + _CATEGORY_EVIDENCE) / (
        expected + _CATEGORY_EVIDENCE
    )
    daily_rate = (
        col("share")
        / max(shop.share, 1)
        * category_factor
        * (shop.level / _LEVEL_DAYS * shop_factor)
    )

    return (
        history.groupBy(CATEGORY)
        .agg(*period_totals)
        .select(
            CATEGORY,
            daily_rate.alias("rate"),
            explode(lit(list(range(days)))).alias("day"),
        )
        .join(daily, [CATEGORY, "day"], "left")
        .select(
            CATEGORY,
            date_add(lit(start), "day").alias("order_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            (col("rate") * weekday_factors[col("day") % 7]).alias("forecast_units"),
        )
    )
