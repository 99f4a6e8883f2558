"""Near-duplicate document detection with bottom-k sketches (Broder 1997; Cohen and Kaplan 2007).

1. Hash all shingles with a single hash function. A document's sketch is its k smallest hashes. Documents with
   identical shingle sets are deduplicated to one representative.
2. Add each sketch's rarest hashes to an inverted index: just enough that similar sketches share a posting list.
3. Within a posting list, prune most pairs by size and bitmap, and estimate the similarity of the rest from the
   union sketch.
4. Verify the candidate pairs on their full shingle sets. Each text is shuffled once per tile, not once per pair,
   and a task only emits edges that merge components.

No task compares more than one tile of a posting list at a time. A long list is first split into cells, which are
searched independently. That connects most of a large duplicate cluster, so only documents outside the list's largest
component need cross-cell comparisons. Pages that share a template but stay below the threshold form no component, but
they are pruned in bulk by counting the shingles unique to each. Nothing is capped, and both kinds of cluster take
time linear in their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    log2,
    min_by,
    pmod,
    repeat,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from martflow.functions.names import column
from martflow.llm import sketches
from martflow.llm.sketches import TILE_KEYS, SimilarityConfig
from martflow.llm.tasks import map_batches, text_blocks, text_column, make_text_udf
from martflow.operators.components import connected_components
from martflow.operators.joins import skew_join
from martflow.sources.storage import materialize

_TILE_FIELDS = "value long, cell int, batch int"
_MEMBER_COLUMNS = [*TILE_KEYS, "doc_id", "side", "component", "tries"]
_MEMBER_FIELDS = f"{_TILE_FIELDS}, doc_id long, side long, component long, tries int"

# Broadcast size limits. Exceeding them slows the job down but does not change the result.
_MOST_COMMON_VALUES = 500_000
_MOST_BROADCAST_KEYS = 1_000_000

# Up to this many batches are compared with every cell of their list. Above it, pruning by unique shingles is cheaper.
_BATCH_COUNT_THRESHOLD = 2

# Approximate number of edges (16 MB) that a task passes to union-find at a time. Does not affect the result.
_MOST_LINKS_IN_A_TASK = 1_000_000


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects a narrow, materialized DataFrame."""
    return broadcast(keys) if keys.count() <= _MOST_BROADCAST_KEYS else keys


def _map_tiles(
    rows: DataFrame, func: Callable, fields: str, *sort_columns: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            func(tiles, tile_ids)
            for tiles, tile_ids in sketches.rebatch_by_tile(batches)
        )

    return map_batches(
        rows.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, *sort_columns),
        process_partition,
        fields,
    )


def _common_values(sketches_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent sketch hashes, sorted by value, and the integer log2 of their counts."""
    counts = (
        sketches_df.select(explode("sketch").alias("value")).groupBy("value").count()
    )
    levels = materialize(
        counts.filter(col("count") >= 4).select(
            "value", log2("count").cast("byte").alias("level")
        )
    )
    min_level, total = 64, 0
    for level, num_values in sorted(
        levels.groupBy("level").count().collect(), reverse=True
    ):
        total += num_values
        if total <= _MOST_COMMON_VALUES:
            min_level = level
    common = levels.filter(col("level") >= min_level).toArrow().sort_by("value")
    return common["value"].to_numpy(), common["level"].to_numpy()


def _select_representatives(
    sketches_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Deduplicate by shingle set, keeping the smallest id, and split each sketch into `posted` and `others`."""
    common = sketches_df.sparkSession.sparkContext.broadcast(
        _common_values(sketches_df)
    )
    distinct_sets = sketches_df.groupBy("fingerprint", "size", "sketch", "parity").agg(
        F.min("doc_id").alias("doc_id")
    )

    def split_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            parts = sketches.split_sketches(
                similarity, *common.value, batch["size"].to_numpy(), batch["sketch"]
            )
            yield [
                batch["doc_id"],
                batch["fingerprint"],
                batch["size"],
                batch["parity"],
                *parts,
            ]

    fields = "doc_id long, fingerprint binary, size long, parity binary, posted array<long>, others array<long>"
    split_df = map_batches(distinct_sets, split_sketches, f"{fields}, bitmap binary")

    # Most sets only ever use one of their two bitmaps. Zero the other so that it compresses away in the shuffle.
    (numerator, denominator), size, zeros = (
        similarity.ratio,
        col("size"),
        unhex(repeat(lit("00"), length("parity"))),
    )
    bitmap = concat(
        when(
            size * denominator >= similarity.largest_short_set * numerator,
            col("bitmap"),
        ).otherwise(zeros),
        when(size <= similarity.largest_short_set, col("parity")).otherwise(zeros),
    )
    return materialize(split_df.withColumn("bitmap", bitmap).drop("parity"))


def _num_partitions(count: Column, cell_size: int) -> Column:
    return ceil(count / cell_size).cast("int")


def _posting_partition(num_partitions_column: str, salt: int) -> Column:
    """Return a posting's hash partition within its list. Each list is partitioned differently."""
    return pmod(
        xxhash64("value", "doc_id", lit(salt)), col(num_partitions_column)
    ).cast("int")


def _build_intra_cell_tiles(postings: DataFrame, long_lists: DataFrame) -> DataFrame:
    """Build tiles for all-pairs comparison within each cell. Pairs in long lists get two tries, to connect cells."""
    return skew_join(postings, long_lists, "value", "left").withColumns(
        {
            "cell": coalesce(_posting_partition("cells", 0), lit(0)),
            "batch": lit(0),
            "side": col("doc_id"),
            "component": col("doc_id"),
            "tries": when(col("cells").isNull(), 1).otherwise(2),
        }
    )


def _long_list_members(
    postings: DataFrame, long_lists: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the postings of the long lists with their assigned cell (`home`) and current `component`."""
    return materialize(
        skew_join(postings, long_lists, "value")
        .join(labels, "doc_id", "left")
        .withColumns(
            {
                "component": coalesce("component", "doc_id"),
                "home": _posting_partition("cells", 0),
                "tries": lit(1),
            }
        )
    )


def _find_multi_group_lists(members: DataFrame, cell_size: int) -> DataFrame:
    """Return lists with multiple comparison groups, with the largest (`main`) and the `batches` needed for the rest."""
    largest_group = F.max(struct("count", "faction"))
    return (
        members.groupBy("value", "faction")
        .count()
        .groupBy("value")
        .agg(
            largest_group["faction"].alias("main"),
            _num_partitions(F.sum("count") - largest_group["count"], cell_size).alias(
                "batches"
            ),
        )
        .filter(col("batches") > 0)
    )


def _find_unlinkable_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of documents with so many unique shingles that no two of them can reach the threshold.

    If p of a document's n shingles are unique, then against any document with at least p unique shingles the
    intersection is at most n - p and the union is at least n + p.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in text_blocks(batches):
            shingle_sets = sketches.shingle_sets(
                block["text"], similarity.shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            yield [
                np.concatenate(shingle_sets),
                np.repeat(block["doc_id"].to_numpy(), sizes),
                np.repeat(sizes, sizes),
            ]

    by_shingle = map_batches(
        texts, explode_shingles, "shingle long, doc_id long, size long"
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("owners"),
        *(F.min(name).alias(name) for name in ("doc_id", "size")),
    )
    unique_counts = (
        doc_frequencies.filter(col("owners") == 1).groupBy("doc_id", "size").count()
    )
    (numerator, denominator), size, count = similarity.ratio, col("size"), col("count")
    single_row_ids = texts.groupBy("doc_id").count().filter(count == 1).select("doc_id")
    return (
        unique_counts.filter((size - count) * denominator < (size + count) * numerator)
        .select("doc_id")
        .join(single_row_ids, "doc_id")
    )


def _with_comparison_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    """Add `faction`, a comparison group whose members need not be compared with each other.

    The group is the component, or null for unlinkable documents in lists above the batch count threshold.
    """
    members = members.withColumn("faction", col("component"))
    hot_lists = materialize(
        _find_multi_group_lists(members, cell_size)
        .filter(col("batches") > _BATCH_COUNT_THRESHOLD)
        .select("value")
    )
    if hot_lists.isEmpty():
        return members
    members = skew_join(
        members,
        _broadcast_if_small(hot_lists).withColumn("crowded", lit(True)),
        "value",
        "left",
    )
    hot_list_doc_ids = materialize(
        members.filter("crowded").select("doc_id").distinct()
    )
    unlinkable_ids = _find_unlinkable_docs(
        materialize(
            texts.join(_broadcast_if_small(hot_list_doc_ids), "doc_id", "left_semi")
        ),
        similarity,
    )
    flagged = members.join(
        unlinkable_ids.withColumn("loner", lit(True)), "doc_id", "left"
    )
    comparison_group = when(col("crowded") & col("loner"), None).otherwise(
        col("component")
    )
    return materialize(flagged.withColumn("faction", comparison_group))


def _build_cross_cell_tiles(members: DataFrame, cell_size: int) -> DataFrame:
    """Build tiles that compare batches of documents outside a long list's largest group with its other cells."""
    members = skew_join(members, _find_multi_group_lists(members, cell_size), "value")
    build_side = members.withColumns({"side": lit(0), "cell": col("home")}).withColumn(
        "batch", explode(sequence(lit(0), col("batches") - 1))
    )
    probe_side = (
        members.filter(~col("faction").eqNullSafe(col("main")))
        .withColumns({"side": lit(1), "batch": _posting_partition("batches", 1)})
        .withColumn("cell", explode(sequence(lit(0), col("cells") - 1)))
        .filter(col("cell") != col("home"))
    )
    return build_side.unionByName(probe_side).withColumn(
        "side", col("side").cast("long")
    )


def _links(
    tiles: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified edges between the components of documents that share a tile."""
    overlapping = _map_tiles(
        tiles.select(*_MEMBER_COLUMNS, "size", "bitmap"),
        partial(sketches.overlapping_rows, similarity),
        f"{_MEMBER_FIELDS}, partners long",
        "size",
    )
    # If a document has the same candidate matches in several tiles, only the first tile is needed.
    deduplicated = (
        overlapping.groupBy("doc_id", "partners")
        .agg(F.min(struct(*_MEMBER_COLUMNS)).alias("first"))
        .select("first.*")
    )
    candidates = materialize(
        _map_tiles(
            deduplicated.join(representatives.drop("fingerprint"), "doc_id"),
            partial(sketches.estimated_partners, similarity),
            f"{_TILE_FIELDS}, doc_id long, component long, partners array<long>",
            "size",
        )
    )
    candidate_ids = _broadcast_if_small(candidates.select("doc_id"))
    candidates_with_text = candidates.join(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(), "doc_id"
    )
    return _map_tiles(
        candidates_with_text,
        partial(sketches.verified_links, similarity),
        "node long, neighbour long",
    )


def _union_find(edge_arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each node and the smallest node in its component, using tree hooking and path compression."""
    nodes, edge_index = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[edge_index])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def _union_find_blocks(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Run union-find on a partition's edges in bounded blocks. A node gets one root per block it appears in."""
    edge_arrays, num_buffered = [], 0
    for batch in batches:
        edge_arrays.append(
            np.stack([endpoints.to_numpy() for endpoints in batch.columns])
        )
        num_buffered += batch.num_rows
        if num_buffered > most_links:
            yield _union_find(edge_arrays)
            edge_arrays, num_buffered = [], 0
    if num_buffered:
        yield _union_find(edge_arrays)


def _label_by_contraction(edges: DataFrame, num_edges: int) -> DataFrame:
    """Label the connected components of `num_edges` materialized edges.

    Each task runs union-find locally, leaving only edges between roots. This repeats while it halves the edge count.
    The rest goes to `connected_components`, which shrinks any graph, unless it is small enough for a single task.
    """

    def find_local_roots(df: DataFrame) -> DataFrame:
        return map_batches(
            df,
            partial(_union_find_blocks, _MOST_LINKS_IN_A_TASK),
            "doc_id long, root long",
        )

    roots = materialize(find_local_roots(edges))
    labels = materialize(roots.groupBy("doc_id").agg(F.min("root").alias("component")))
    root_edges = skew_join(roots, labels, "doc_id").filter(
        col("root") != col("component")
    )
    root_edges = materialize(
        root_edges.select(
            col("root").alias("node"), col("component").alias("neighbour")
        ).distinct()
    )
    if not (num_remaining := root_edges.count()):
        return labels
    if 100 * num_remaining <= _MOST_LINKS_IN_A_TASK:
        merged = broadcast(find_local_roots(root_edges.coalesce(1)))
    else:
        merged = (
            _label_by_contraction(root_edges, num_remaining)
            if 2 * num_remaining <= num_edges
            else connected_components(root_edges)
        )
    labels = skew_join(labels, merged.toDF("component", "merged"), "component", "left")
    return materialize(
        labels.select("doc_id", coalesce("merged", "component").alias("component"))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return the materialized `component` label of every `doc_id` that has an edge."""
    edges = materialize(edges)
    return _label_by_contraction(edges, edges.count())


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    cell_size: int,
) -> DataFrame:
    """Return the component label of every representative that has a near duplicate."""
    postings = representatives.select(
        explode("posted").alias("value"), "doc_id", "size", "bitmap"
    )
    list_lengths = postings.groupBy("value").count().filter(col("count") > cell_size)
    long_lists = materialize(
        list_lengths.select(
            "value", _num_partitions(col("count"), cell_size).alias("cells")
        )
    )
    lookup = _broadcast_if_small(long_lists)
    labels = _label_components(
        _links(
            _build_intra_cell_tiles(postings, lookup),
            representatives,
            texts,
            similarity,
        )
    )
    if long_lists.isEmpty():
        return labels
    members = _with_comparison_groups(
        _long_list_members(postings, lookup, labels), texts, similarity, cell_size
    )
    long_list_docs = representatives.join(
        _broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    cross_cell_labels = _label_components(
        _links(
            _build_cross_cell_tiles(members, cell_size),
            long_list_docs,
            texts,
            similarity,
        )
    )
    merged = cross_cell_labels.select(
        col("doc_id").alias("component"), col("component").alias("merged")
    )
    relabelled = skew_join(labels, merged, "component", "left")
    relabelled = relabelled.select(
        "doc_id", coalesce("merged", "component").alias("component")
    )
    return materialize(
        relabelled.unionByName(cross_cell_labels.join(labels, "doc_id", "left_anti"))
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    cell_size: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are connected if the Jaccard
    similarity of their shingle sets reaches the threshold. Sets hold 62-bit hashes of all shingles of the whole text.

    A null or blank text has no shingles and no edges. A row with a null id has no edges, a null component, and is
    kept. Duplicate rows each get the same result. Other columns are ignored, and empty input returns no rows.
    `cell_size` sets how many documents of a posting list a task compares at a time, and does not affect the result.
    """
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"), text_column(text).alias("text")
    )
    fields = "size long, fingerprint binary, sketch array<long>, parity binary"
    sketch_udf = make_text_udf(
        documents.sparkSession, partial(sketches.sketch_texts, similarity), fields
    )
    sketches_df = materialize(
        texts.select("doc_id", sketch_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
    representatives = _select_representatives(
        sketches_df.filter(is_linkable), similarity
    )

    labels = _find_components(representatives, texts, similarity, cell_size)
    min_id_by_component = labels.groupBy("component").agg(
        F.min("doc_id").alias("smallest")
    )
    min_id_by_doc = skew_join(labels, min_id_by_component, "component").select(
        "doc_id", "smallest"
    )
    min_id_by_fingerprint = representatives.join(
        min_id_by_doc, "doc_id", "left"
    ).select("fingerprint", coalesce("smallest", "doc_id").alias("smallest"))
    component = when(is_linkable, col("smallest")).otherwise(col("doc_id"))
    return skew_join(
        sketches_df.drop("sketch", "parity"),
        min_id_by_fingerprint,
        "fingerprint",
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id or no words are kept. Among rows that share an id, the one whose text sorts first is kept.
    """
    groups = near_duplicate_groups(
        documents, similarity, id_column=id_column, text=text
    )
    affected_ids = materialize(
        groups.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").alias(id_column))
        .agg(bool_or("kept").alias("_kept"), F.count("*").alias("_rows"))
        .filter(~col("_kept") | (col("_rows") > 1))
    )
    key = column(id_column)
    deduplicated = documents.join(
        _broadcast_if_small(affected_ids.select(key)), id_column, "left_anti"
    )
    repeated_ids = affected_ids.filter("_kept").select(key)
    if not repeated_ids.isEmpty():
        first_row = min_by(struct("*"), coalesce(column(text), lit("")))
        versions = documents.join(
            _broadcast_if_small(repeated_ids), id_column, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            versions.groupBy(key).agg(first_row.alias("_first")).select("_first.*")
        )
    return deduplicated.select(*map(column, documents.columns))
