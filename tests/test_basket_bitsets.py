"""Tests that bitset co-occurrence counts match brute force and that bounds prune most comparisons."""

from __future__ import annotations

import numpy as np
import pytest

from martflow.operators import basket_bitsets
from martflow.operators.basket_bitsets import BasketBitsets
from martflow.operators.baskets import Baskets
from tests.helpers import create_df, sort_rows, collect_sorted_rows


def create_baskets(spark, incidence: np.ndarray, wide_threshold: int) -> Baskets:
    return Baskets(
        create_df(
            spark, "order_id int, product_id int", np.argwhere(incidence).tolist()
        ),
        wide_threshold,
    )


def compute_reference_top_cooccurrences(
    cooccurrences: np.ndarray, k: int, min_count: int
) -> list[tuple]:
    return sort_rows(
        (product, other_product, rank, counts[other_product])
        for product, counts in enumerate(cooccurrences)
        for rank, other_product in enumerate(
            np.argsort(-counts, kind="stable")[:k], start=1
        )
        if counts[other_product] >= min_count
    )


@pytest.mark.parametrize("by_bitsets", [True, False])
def test_counts_match_brute_force_with_and_without_bitsets(
    spark, monkeypatch, by_bitsets
):
    monkeypatch.setattr(basket_bitsets, "_BLOCK", 16)
    monkeypatch.setattr(
        "martflow.operators.baskets._FEW_MEETINGS", 0 if by_bitsets else 10**18
    )
    rng = np.random.default_rng(1)
    # 70 wide baskets span two bitset words. Some products are in nearly all, some in none, and 20 share a bitset.
    wide_baskets = rng.random((70, 300)) < rng.random(300) ** 4
    wide_baskets[:, 100:120] = wide_baskets[:, [wide_baskets.sum(axis=0).argmax()]]
    incidence = np.vstack([wide_baskets, rng.random((200, 300)) < 0.01]).astype(int)
    baskets = create_baskets(spark, incidence, 20)
    cooccurrences = incidence.T @ incidence * (1 - np.eye(300, dtype=int))

    assert (baskets._bitsets is not None) == by_bitsets
    assert collect_sorted_rows(
        baskets.top_partners(3, min_together=2)
    ) == compute_reference_top_cooccurrences(cooccurrences, 3, 2)
    assert collect_sorted_rows(baskets.partner_counts()) == [
        row for row in enumerate((cooccurrences > 0).sum(axis=1)) if row[1]
    ]
    assert baskets.top_partners(3, min_together=500).isEmpty()


def test_bounds_prune_most_blocks_before_unpacking(spark, monkeypatch):
    original_unpack = BasketBitsets._unpacked
    visit_counts = []

    def unpack_spy(bitsets, visited_df, blocks):
        visit_counts.append(visited_df.count())
        return original_unpack(bitsets, visited_df, blocks)

    monkeypatch.setattr(basket_bitsets, "_BLOCK", 64)
    monkeypatch.setattr(BasketBitsets, "_unpacked", unpack_spy)
    incidence = np.random.default_rng(2).random((14, 4000)) < 0.5
    cooccurrences = (incidence.T.astype(np.float32) @ incidence).astype(np.int8)
    np.fill_diagonal(cooccurrences, 0)
    assert collect_sorted_rows(
        create_baskets(spark, incidence, 1000).top_partners(2)
    ) == compute_reference_top_cooccurrences(cooccurrences, 2, 1)
    assert 0 < sum(visit_counts) < 0.2 * len(np.unique(incidence.T, axis=0)) * 4000 / 64
