"""Two small taxi trip tables: a materialised copy of the source, and fare totals aggregated from that copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, when

from martflow.functions.money import try_to_decimal
from martflow.sources.publishing import overwrite_table
from martflow.sources.tables import scan_table


def fare_by_zone(trips: DataFrame) -> DataFrame:
    """Return the unrounded `total_fare` for each `pickup_zip`.

    Fares are summed as decimals so that totals are deterministic across refreshes. A zone falls back to summing
    doubles if any of its fares cannot be represented as a decimal, such as NaN.
    """
    fare = col("fare_amount")
    all_exact = every(try_to_decimal(fare).cast("double").eqNullSafe(fare))
    total = when(all_exact, F.sum(try_to_decimal(fare)).cast("double")).otherwise(
        F.sum(fare)
    )
    return trips.groupBy("pickup_zip").agg(total.alias("total_fare"))


def materialize_trips(spark: SparkSession, source_table: str, namespace: str) -> str:
    """Overwrite the trips table in `namespace` with an exact copy of the source, and return the table name."""
    table = f"{namespace}.trips"
    overwrite_table(scan_table(spark, source_table), table)
    return table


def materialize_zones(spark: SparkSession, source_table: str, namespace: str) -> str:
    """Refresh the trips table, rebuild the zone fares from it, and return the name of the zone fares table."""
    table = f"{namespace}.zone_fares"
    overwrite_table(
        fare_by_zone(
            scan_table(spark, materialize_trips(spark, source_table, namespace))
        ),
        table,
    )
    return table
