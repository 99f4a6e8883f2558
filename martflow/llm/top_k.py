"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Each task clusters similar vectors into blocks. A block tracks the maximum and minimum weight per dimension, which
give an upper bound on the score of any vector in it. Each query visits blocks in descending order of that bound,
scores them using their forward index, and stops once the bound falls below its k-th best score. The blocks are
built and materialized once, and the queries are broadcast. Candidates are never shuffled; only each task's local
top-k results per query are.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    raise_error,
    row_number,
    transform,
    when,
    xxhash64,
)

from martflow.functions.names import column
from martflow.llm.tasks import map_batches
from martflow.sources.storage import materialize

_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
_QUERIES_PER_BATCH = 2048

# Scores that overflow a long are clamped to +/- this value and only raise an error if they reach the top k.
_OVERFLOW_SENTINEL = np.iinfo(np.int64).max

# Limits below which integer sums are exact in a double and safe from overflow in a long, respectively.
_EXACT_IN_DOUBLES = 2.0**53
_EXACT_IN_LONGS = 2.0**62


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Null vectors and null or non-finite components give null.

    Raises an error if a quantized component of a finite vector overflows a long.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow = raise_error(
            concat(lit("A quantised component overflows a long: "), x.cast("string"))
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow)

    return when(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf),
        transform(vector, quantize_component),
    )


def _inner_products(
    queries: np.ndarray, forward_index: np.ndarray, abs_bound: float
) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that can represent sums up to `abs_bound`."""
    dtype = (
        float
        if abs_bound < _EXACT_IN_DOUBLES
        else np.int64 if abs_bound < _EXACT_IN_LONGS else object
    )
    scores = queries.astype(dtype) @ forward_index.astype(dtype)
    if dtype is object:
        scores = np.clip(scores, -_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL)
    return scores.astype(np.int64)


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `num_dims` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(num_dims, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def partition_by_similarity(
    vectors: np.ndarray, size: int, rows: np.ndarray | None = None
) -> list[np.ndarray]:
    """Bisect rows on their highest-variance dimension until they fit a block, which keeps block bounds tight."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= size:
        return [rows]
    sorted_rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    mid = size * (math.ceil(len(rows) / size) // 2)
    return partition_by_similarity(
        vectors, size, sorted_rows[:mid]
    ) + partition_by_similarity(vectors, size, sorted_rows[mid:])


class BlockIndex:
    """Block-max index holding a forward index and per-dimension min/max weights for each block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, blocks: Sequence[np.ndarray]
    ):
        self._ids = [ids[rows] for rows in blocks]
        self._forward = [vectors[rows].T for rows in blocks]
        self._highest = np.stack(
            [matrix.max(axis=1) for matrix in self._forward], axis=1
        ).astype(float)
        self._lowest = np.stack(
            [matrix.min(axis=1) for matrix in self._forward], axis=1
        ).astype(float)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        skip_own: bool,
    ) -> int:
        """Update each query's top-k `scores` and `ids` in place and return the number of query-block pairs scored."""
        abs_bounds = np.abs(queries.astype(float)) @ np.maximum(
            self._highest, -self._lowest
        )
        upper_bounds = (
            np.maximum(queries, 0) @ self._highest
            + np.minimum(queries, 0) @ self._lowest
        )
        upper_bounds += np.where(abs_bounds < _EXACT_IN_DOUBLES, 0, abs_bounds * 1e-9)
        block_order = np.argsort(-upper_bounds, axis=1)

        # Advance all queries together, doubling the blocks per round, so each block is scored for many queries at once.
        offset = num_scored = 0
        while offset < len(self._ids):
            round_blocks = block_order[:, offset : 2 * offset + 1]
            query_idx, block_pos = np.nonzero(
                np.take_along_axis(upper_bounds, round_blocks, axis=1) >= scores[:, -1:]
            )
            if not len(query_idx):
                break
            blocks = round_blocks[query_idx, block_pos]
            candidates = []
            for block in np.unique(blocks):
                active_idx = query_idx[blocks == block]
                vec_ids = self._ids[block]
                new_scores = _inner_products(
                    queries[active_idx],
                    self._forward[block],
                    abs_bounds[active_idx, block].max(),
                )
                kth_score = scores[active_idx, -1:]
                kth_id = ids[active_idx, -1:]
                is_better = (new_scores > kth_score) | (
                    (new_scores == kth_score) & (vec_ids < kth_id)
                )
                row, col = np.nonzero(
                    is_better & (vec_ids != query_ids[active_idx, None])
                    if skip_own
                    else is_better
                )
                candidates.append((active_idx[row], new_scores[row, col], vec_ids[col]))
            _update_top_k(scores, ids, *map(np.concatenate, zip(*candidates)))
            offset = 2 * offset + 1
            num_scored = num_scored + len(query_idx)
        return num_scored


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    num_queries, k = scores.shape
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    new_scores = np.append(scores, new_scores)
    new_ids = np.append(ids, new_ids)
    order = np.lexsort((new_ids, ~new_scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    scores[:], ids[:] = new_scores[top_k_idx], new_ids[top_k_idx]


def _search_partition(
    batches: Iterable[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own: bool,
) -> Iterator[tuple]:
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.full((len(queries), k), _NO_ID)
    for batch in batches:
        blocks = np.split(
            np.arange(len(batch)),
            np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1,
        )
        index = BlockIndex(
            batch["id"].to_numpy(),
            _to_matrix(batch["vector"], queries.shape[1]),
            blocks,
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            query_slice = slice(start, start + _QUERIES_PER_BATCH)
            index.search(
                query_ids[query_slice],
                queries[query_slice],
                scores[query_slice],
                ids[query_slice],
                skip_own,
            )
    query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
    yield query_ids[query_idx], ids[query_idx, rank_idx], scores[query_idx, rank_idx]


def _select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector).cast("array<long>").alias("all"),
    )
    valid_vectors = F.filter(
        array("all"), lambda values: forall(values, lambda value: value.isNotNull())
    )
    return vectors_df.filter(F.col("id").isNotNull()).select(
        "id", explode(valid_vectors).alias("vector")
    )


def build_index(
    candidates: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    block_size: int = 128,
) -> DataFrame:
    """Cluster valid candidates into contiguous blocks of similar vectors, returning `id`, `vector` and `block`.

    Persist the result as is and query it repeatedly with `search_index`. An index built from additional candidates
    can be appended. Block bounds are computed at read time, so repartitioning or reordering the stored rows can
    make pruning less effective but never changes the results.
    """

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        next_block_id = 0
        for batch in batches:
            num_dims = batch["vector"].value_lengths().to_numpy().max(initial=1)
            blocks = partition_by_similarity(
                _to_matrix(batch["vector"], num_dims), block_size
            )
            block_ids = np.repeat(
                next_block_id + np.arange(len(blocks)), [len(rows) for rows in blocks]
            )
            yield *batch.take(np.concatenate(blocks)).columns, block_ids
            next_block_id += len(blocks)

    return map_batches(
        _select_valid_vectors(candidates, id_column, vector),
        assign_blocks,
        "id long, vector array<long>, block long",
    )


def search_index(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Search a persisted index from `build_index`. See `top_k_search` for the semantics."""
    queries_df = materialize(
        _select_valid_vectors(queries, id_column, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    num_queries, num_dims = queries_df.agg(
        count("*"), greatest(F.max(F.size("vector")), lit(1))
    ).first()
    num_buckets = max(
        math.ceil(num_queries * (num_dims + 2 * k + 1) * 8 / broadcast_bytes), 1
    )

    overflow = raise_error(
        concat_ws(
            " ", lit("The score overflows a long for the ids"), "query_id", "vec_id"
        )
    )
    checked_score = when(F.abs("score") < _OVERFLOW_SENTINEL, F.col("score")).otherwise(
        overflow
    )

    def search_bucket(bucket: int) -> DataFrame:
        query_table = queries_df.filter(
            pmod(xxhash64("id"), lit(num_buckets)) == bucket
        ).toArrow()
        matrix = _to_matrix(query_table["vector"].combine_chunks(), num_dims)
        broadcast_queries = queries_df.sparkSession.sparkContext.broadcast(
            (query_table["id"].to_numpy(), matrix)
        )
        local_top_k_df = map_batches(
            index,
            lambda batches: _search_partition(
                batches, *broadcast_queries.value, k, skip_own
            ),
            "query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        top_k_df = local_top_k_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
        result_df = materialize(top_k_df.withColumn("score", checked_score))
        broadcast_queries.destroy()
        return result_df

    return functools.reduce(DataFrame.union, map(search_bucket, range(num_buckets)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    block_size: int = 128,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return up to `k` top candidates per query by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an id and an integer vector, as produced by `quantize`. Ties are broken by the smaller id.
    `skip_own` excludes candidates with the query's id. Candidates are read and indexed once. Queries are broadcast
    in hash buckets of about `broadcast_bytes`, and each bucket requires one scan of the materialized index.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate candidates
    are ranked separately. Queries are deduplicated by id, keeping the smallest vector. Other columns are ignored,
    and the result is empty if either input is empty. Vectors may have any size; an overflow error is raised only
    if a score in the final result does not fit in a long.
    """
    column_kwargs = {"id_column": id_column, "vector": vector}
    index = materialize(build_index(candidates, block_size=block_size, **column_kwargs))
    return search_index(
        queries,
        index,
        k,
        skip_own=skip_own,
        broadcast_bytes=broadcast_bytes,
        **column_kwargs,
    )
