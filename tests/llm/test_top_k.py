"""Tests that top-k search matches brute force and prunes blocks that cannot affect the result."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from martflow.llm import queries
from martflow.llm.top_k import (
    BlockIndex,
    build_index,
    quantize,
    search_index,
    partition_by_similarity,
    top_k_search,
)
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def compute_reference_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    results = []
    for query_id, query in dict(filter_valid(query_rows)).items():
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidate_rows)
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "broadcast_bytes"), [(2, 1 << 20), (500, 2500), (2**29, 1 << 20)]
)
def test_search_matches_brute_force_with_ties_and_edge_cases(
    spark, largest, broadcast_bytes
):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(-5, 400)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(400, 600)]
    rows += [
        rows[7],
        (None, [1]),
        (700, None),
        (710, [1, None]),
        (720, []),
        (730, [3]),
        (740, [1] * 9),
    ]
    query_rows = [row for row in rows if row[0] is None or row[0] % 10 in (0, 2)][
        ::2
    ] + rows[-6:]
    input_dfs = (
        corpus.table(spark, records, VECTORS_SCHEMA) for records in (query_rows, rows)
    )
    result_df = top_k_search(
        *input_dfs, 4, block_size=8, broadcast_bytes=broadcast_bytes
    )
    assert sorted(map(tuple, result_df.collect())) == compute_reference_top_k(
        query_rows, rows, 4
    )


def test_fewer_candidates_than_k_and_empty_tables(spark):
    vectors_df = corpus.table(spark, [(1, [1]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = corpus.table(spark, [], VECTORS_SCHEMA)
    assert sorted(map(tuple, top_k_search(vectors_df, vectors_df, 5).collect())) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        top_k_search(empty_df, vectors_df, 5).isEmpty()
        and top_k_search(vectors_df, empty_df, 5).isEmpty()
    )


def generate_vector_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (vec_id, [rng.randint(-50, 50) for _ in range(4)]) for vec_id in range(count)
    ]


def test_candidates_are_read_once_across_query_batches(spark):
    rows = generate_vector_rows(120)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA).select("vec_id", "vector")
    result_df = top_k_search(
        vectors_df,
        vectors_df.mapInArrow(count_rows_read, VECTORS_SCHEMA),
        2,
        block_size=8,
        broadcast_bytes=3000,
    )
    assert sorted(map(tuple, result_df.collect())) == compute_reference_top_k(
        rows, rows, 2
    )
    assert rows_read.value == len(rows)


def test_stored_index_supports_appends_and_repartitioning(spark, tmp_path):
    rows = generate_vector_rows(300)
    path = str(tmp_path / "index")
    for batch in (rows[:200], rows[200:]):
        build_index(
            corpus.table(spark, batch, VECTORS_SCHEMA), block_size=8
        ).write.mode("append").parquet(path)
    queries_df = corpus.table(spark, rows[::7], VECTORS_SCHEMA)
    index_df = spark.read.parquet(path)
    for variant_df in (index_df, index_df.repartition(3, "id")):
        assert sorted(
            map(tuple, search_index(queries_df, variant_df, 3).collect())
        ) == compute_reference_top_k(rows[::7], rows, 3)


def test_prunes_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-100, 100, (32, 8)).repeat(128, axis=0) + rng.integers(
        -3, 3, (4096, 8)
    )
    ids = np.arange(4096)
    query_slice = slice(None, None, 64)
    top_scores = np.full((64, 3), -(2**62))
    top_ids = np.zeros((64, 3), np.int64)
    index = BlockIndex(ids, vectors, partition_by_similarity(vectors, 32))
    block_visits = index.search(
        ids[query_slice], vectors[query_slice], top_scores, top_ids, skip_own=False
    )
    assert (
        top_scores == -np.sort(-(vectors[query_slice] @ vectors.T), axis=1)[:, :3]
    ).all()
    assert block_visits < 0.3 * 64 * 128


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [None],
        [math.nan],
        [-math.inf],
        [1e30, math.nan],
        [1e7],
    ]
    embeddings_df = corpus.table(
        spark, list(enumerate(vectors)), "doc_id long, embedding array<float>"
    )
    quantized = corpus.collect_by_doc_id(
        embeddings_df.withColumn("whole", quantize(col("embedding"))), "whole"
    )
    assert quantized == [[128, -1], [], *[None] * 5, [2_560_000_000]]


def run_nearest_vectors_query(spark, data_dir, vectors: list) -> list[tuple]:
    embeddings_df = corpus.table(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return sorted(map(tuple, queries.nearest_vectors(spark, str(data_dir)).collect()))


def test_supports_large_magnitudes_when_top_scores_do_not_overflow(spark, tmp_path):
    actual = run_nearest_vectors_query(
        spark, tmp_path / "a", [[1, 0], [1e7, 0], [0.5, 0]]
    )
    assert actual == [(0, 1, 1, 655_360_000_000), (0, 2, 2, 32768)]
    # The query's dot products with itself and the last vector overflow; the top match's large terms cancel out.
    vectors = [
        [1e9, 1e9],
        [1e9 + 9, -1e9],
        *([magnitude, 0] for magnitude in (4, 3, 2, 1)),
        [-1e9, -1e9],
    ]
    expected = [
        (0, rank, rank, magnitude * 65536 * 10**9)
        for rank, magnitude in enumerate([9, 4, 3, 2, 1], start=1)
    ]
    assert run_nearest_vectors_query(spark, tmp_path / "b", vectors) == expected


@pytest.mark.parametrize("vectors", [[[1e9], [1e9]], [[1.0], [1e30]]])
def test_raises_on_unavoidable_overflow(spark, tmp_path, vectors):
    with pytest.raises(Exception, match="overflows a long"):
        run_nearest_vectors_query(spark, tmp_path, vectors)


def test_query_matches_reference_sql(spark, sample_data):
    result_df = queries.nearest_vectors(spark, sample_data)
    corpus.assert_matches_sql(
        result_df, queries.NEAREST_VECTORS_SQL, sample_data, "embeddings"
    )
