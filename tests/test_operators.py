"""Compare operators with brute-force implementations on synthetic data with nulls, ties and a skewed key."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, substring

from martflow.operators.baskets import Baskets
from martflow.operators.components import connected_components
from martflow.operators.joins import (
    find_hot_keys,
    null_safe_join,
    salted_join,
    skew_join,
)
from martflow.operators.ranking import top_n_with_ties, with_ranks, with_running_totals
from martflow.operators.sessions import with_session_start
from martflow.session import session_settings
from martflow.sources.storage import materialize
from tests.helpers import create_df, sort_rows, collect_sorted_rows


@pytest.fixture
def scores(spark):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["big"] * 4 + ["small", None]),
            rng.choice([5.0, None, 0.0, rng.randrange(-50, 50) / 4]),
        )
        for row_id in range(1500)
    ]
    return create_df(spark, "id int, team string, score double", rows)


def test_ranks_match_window_rank(scores):
    ranked_df = with_ranks(scores, "score", {"overall": [], "in_team": ["team"]})
    overall_rank, team_rank = (
        F.rank().over(Window.partitionBy(key).orderBy(desc("score")))
        for key in (lit(0), "team")
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        scores.select("*", overall_rank, team_rank)
    )


@pytest.mark.parametrize("places", [1, 40, 5000])
def test_top_n_keeps_all_ties(scores, places):
    ranked_df = scores.dropna(subset="score").withColumn(
        "rank", F.rank().over(Window.orderBy(desc("score")))
    )
    assert collect_sorted_rows(
        top_n_with_ties(scores, "score", "rank", places)
    ) == collect_sorted_rows(ranked_df.filter(col("rank") <= places))


def test_running_totals_carry_across_partitions_of_large_group(spark, scores):
    order_by = [desc("score"), col("id")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_running_totals(scores, {"sum": col("id")}, order_by, ["team"])
    team_window = Window.partitionBy("team")
    expected_df = scores.select(
        "id",
        F.sum("id").over(team_window.orderBy(*order_by)),
        F.sum("id").over(team_window),
    )
    assert collect_sorted_rows(
        actual_df, "id", "sum", "sum_total"
    ) == collect_sorted_rows(expected_df)


def test_skew_aware_joins_match_standard_joins(spark, scores):
    teams_df = create_df(
        spark,
        "team string, coach int",
        [("big", 1), ("big", 2), (None, 3), ("idle", 4)],
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert collect_sorted_rows(
            skew_join(scores, teams_df, "team", how)
        ) == collect_sorted_rows(scores.join(teams_df, "team", how))
    assert find_hot_keys(scores, "team", "id", share=0.1) == {
        "team": ["big", "small"],
        "id": [],
    }
    for how in ("inner", "left"):
        salted_df = salted_join(
            scores.repartition(5), teams_df, "team", ["big", "small"], how
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            scores.join(teams_df, "team", how)
        )
    null_key_df = null_safe_join(scores, teams_df, ["team"]).filter(
        col("team").isNull()
    )
    assert null_key_df.count() == scores.filter(col("team").isNull()).count()


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(200)]
    star_edges = [("hub", f"s{i}") for i in range(200)]
    edges = [*chain_edges, *star_edges, ("a", "b"), ("b", "a"), ("alone", "alone")]
    components_df = connected_components(
        create_df(spark, "node string, neighbour string", edges)
    )
    actual = {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert actual == {
        frozenset(sum(subgraph, ()))
        for subgraph in (chain_edges, star_edges, [("a", "b")], [("alone",)])
    }


@pytest.mark.parametrize("wide_above", [1000, 6, 1])
def test_cooccurrence_is_exact_for_any_wide_basket_threshold(spark, wide_above):
    rng = random.Random(2)
    sizes = [*(rng.randint(1, 4) for _ in range(60)), 10, 15, 25]
    basket_products = [
        rng.sample([f"p{i:02}" for i in range(40)], size) for size in sizes
    ]
    order_items = [
        (order, product)
        for order, products in enumerate(basket_products)
        for product in products
    ]
    baskets = Baskets(
        create_df(spark, "order_id int, product_id string", order_items), wide_above
    )

    pair_counts = Counter(
        pair for products in basket_products for pair in permutations(products, 2)
    )
    expected_top_partners = []
    partner_counts = Counter()
    for (product, partner), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        partner_counts[product] += 1
        if partner_counts[product] <= 3:
            expected_top_partners.append(
                (product, partner, partner_counts[product], count)
            )
    assert collect_sorted_rows(baskets.top_partners(3)) == sort_rows(
        expected_top_partners
    )
    assert collect_sorted_rows(baskets.partner_counts()) == sort_rows(
        partner_counts.items()
    )

    expected_sums = Counter()
    for (product, partner), count in pair_counts.items():
        expected_sums[product] += count * int(partner[1:])
    values_df = baskets.product_counts().select(
        "product_id", substring("product_id", 2, 2).cast("int").alias("value")
    )
    assert collect_sorted_rows(baskets.partner_sums(values_df)) == sort_rows(
        expected_sums.items()
    )


def test_overlapping_wide_baskets_are_exact_without_materializing_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    product_ids = [f"p{i:04}" for i in range(2400)]
    incidence_matrix = np.zeros((16, len(product_ids)), int)
    for basket in incidence_matrix:
        basket[rng.sample(range(len(product_ids)), 1200)] = 1
    order_items = [
        (int(order), product_ids[product])
        for order, product in np.argwhere(incidence_matrix)
    ]
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("martflow.operators.baskets.materialize", materialize_spy)
    baskets = Baskets(create_df(spark, "order_id int, product_id string", order_items))

    cooccurrence = (
        incidence_matrix.T
        @ incidence_matrix
        * (1 - np.eye(len(product_ids), dtype=int))
    )
    expected_top_partners = [
        (product_id, product_ids[partner], rank, counts[partner])
        for product_id, counts in zip(product_ids, cooccurrence)
        for rank, partner in enumerate(np.argsort(-counts, kind="stable")[:2], start=1)
        if counts[partner] >= 2
    ]
    assert collect_sorted_rows(baskets.top_partners(2, min_together=2)) == sort_rows(
        expected_top_partners
    )
    assert collect_sorted_rows(baskets.partner_counts()) == [
        row for row in zip(product_ids, (cooccurrence > 0).sum(axis=1)) if row[1]
    ]
    assert max(df.count() for df in materialized_dfs) <= len(order_items)


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    base_time = datetime(2024, 1, 1, 12, 10)
    session_start_by_minute = {0: 0, 30: 0, 59: 0, 89: 0, 120: 120, 121: 120, 500: 500}
    events = [
        (key, base_time + timedelta(minutes=minute))
        for key in "ab"
        for minute in session_start_by_minute
    ]
    events_df = create_df(spark, "key string, time timestamp_ntz", events)
    expected = [
        base_time + timedelta(minutes=start)
        for start in session_start_by_minute.values()
    ] * 2
    sessions_df = with_session_start(events_df, "key", "time", timedelta(minutes=30))
    assert [
        row[2]
        for row in collect_sorted_rows(sessions_df, "key", "time", "session_start")
    ] == expected
