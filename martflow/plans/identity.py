"""Customer entity resolution: match the ID and spelling variants that split a buyer across rows in the mart."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)

from martflow.operators.components import connected_components
from martflow.operators.joins import skew_join
from martflow.sources.storage import materialize

BUYER = "customer_unique_id"


def normalize_spelling(text: Column) -> Column:
    """Strip accents, lowercase and trim the text. Only the Unicode decomposition needs a Python UDF."""

    @pandas_udf("string")
    def decompose_unicode(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    return trim(lower(regexp_replace(decompose_unicode(text), r"\p{Mn}", "")))


def city_spelling_merge(customers: DataFrame) -> DataFrame:
    """Map each city spelling to `standard_city`, the most frequent spelling of the same name in its state.

    Rows are aggregated first, so the normalized key is computed once per spelling. Typos are not merged.
    """
    city = col("customer_city")
    spellings = (
        customers.where(city.isNotNull())
        .groupBy("customer_state", city)
        .agg(count("*").alias("row_count"))
    )
    city_window = Window.partitionBy("customer_state", "city_key")
    standard_city = F.min(struct(-col("row_count"), city)).over(city_window)[
        "customer_city"
    ]
    return spellings.withColumn("city_key", normalize_spelling(city)).select(
        "customer_state",
        city,
        "city_key",
        standard_city.alias("standard_city"),
        "row_count",
        count("*").over(city_window).alias("group_spellings"),
    )


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Group the trimmed buyer IDs that share an account, directly or transitively.

    `group_id` is the group's minimum ID. Each ID is linked only to its account's minimum ID (the anchor) rather
    than pairwise, and only the few accounts with multiple IDs enter the graph.
    """
    account_buyers = (
        customers.select("customer_id", trim(BUYER).alias(BUYER))
        .where(col(BUYER) != "")
        .distinct()
    )
    anchors = account_buyers.groupBy("customer_id").agg(F.min(BUYER).alias("anchor"))
    buyer_anchors = materialize(
        skew_join(account_buyers, anchors, "customer_id").select(BUYER, "anchor")
    )
    is_anchor = col(BUYER) == col("anchor")

    edges = buyer_anchors.where(~is_anchor).select(
        col(BUYER).alias("node"), col("anchor").alias("neighbour")
    )
    components = connected_components(edges).withColumnRenamed("node", BUYER)
    # Count each account only at its anchor, so that summing over a group's IDs gives its distinct account count.
    buyers = materialize(
        buyer_anchors.groupBy(BUYER)
        .agg(count_if(is_anchor).alias("accounts"))
        .join(components, BUYER, "left")
        .withColumn("component", coalesce("component", BUYER))
    )
    groups = buyers.groupBy("component").agg(
        F.min(BUYER).alias("group_id"),
        count("*").alias("group_buyers"),
        F.sum("accounts").alias("group_accounts"),
    )
    return skew_join(buyers, groups, "component").select(
        BUYER, "group_id", "group_buyers", "group_accounts"
    )
