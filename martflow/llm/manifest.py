"""Merkle manifests for datasets: one root hash over all rows, and an inclusion proof for each row.

The rows of each group, such as a source, form a tree whose root is the group's subroot, and the subroots form a
top-level tree. Only every `stride`-th level is stored. Proofs need the intermediate levels, so these are recomputed
from the stored nodes below, one aligned subtree at a time, and discarded once the sibling hashes are extracted.

Each subtree is one row of bounded size and joins to exactly one node of the stored level above. As a result, no task
processes a whole group, no join has a hot key, and the leaf proofs, which are most of the output, are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline_outer,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martflow.functions.names import column
from martflow.operators.joins import skew_join
from martflow.operators.ranking import with_running_totals
from martflow.sources import storage

_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Configuration of the hashed fields, leaf grouping and ordering, and tree shape.

    Each parent has up to `arity` children, and every `stride`-th level is stored. The stride does not affect digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"
    arity: int = 3
    stride: int = 5

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1:
            raise ValueError(
                "A manifest needs an arity of 2 or more and a stride of 1 or more"
            )

    @property
    def span(self) -> int:
        """The fan-out between consecutive stored levels."""
        return self.arity**self.stride


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the per-group trees and of the top-level tree over their subroots, each ordered bottom-up.

    A node has a `group`, a `position` among the `width` nodes of its group and level, and a `digest`.
    """

    layout: MerkleLayout
    root: str | None
    group_levels: list[DataFrame]
    top_levels: list[DataFrame]


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each serialized as `<byte length>:<value>`, or `-` if null."""
    values = (column(name).cast("string") for name in fields)
    return _digest(
        *(
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof, for comparison with a trusted root. Returns null for a null leaf."""
    root = aggregate(
        proof,
        leaf,
        lambda node, siblings: _digest(siblings["left"], node, siblings["right"]),
    )
    return when(leaf.isNotNull(), root)


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    ranked = with_running_totals(
        nodes, {"position": lit(1)}, [col(name) for name in order_by], ["group"]
    )
    return ranked.withColumn("position", col("position") - 1).withColumnRenamed(
        "position_total", "width"
    )


def _subtrees(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Return one row per aligned subtree, with its stored `members` and recomputed levels from `level_0` upwards."""
    arity = layout.arity

    def compute_parents(level: Column) -> Column:
        starts = sequence(lit(1), size(level), lit(arity))
        return transform(starts, lambda start: _digest(F.slice(level, start, arity)))

    member = struct("position", *nodes.drop("group", "position", "width").columns)
    subtrees = (
        nodes.groupBy(
            "group", "width", _div(col("position"), layout.span).alias("subtree")
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("level_0", col("members.digest"))
    )
    for height in range(layout.stride):
        level = col(f"level_{height}")
        is_root = col("width") <= arity**height
        subtrees = subtrees.withColumn(
            f"level_{height + 1}",
            when(is_root, level).otherwise(compute_parents(level)),
        )
    return subtrees


def _write_levels(
    nodes: DataFrame, layout: MerkleLayout, folder: str
) -> list[DataFrame]:
    """Write the nodes and every `stride`-th level above them, until each group has one node left."""

    def write_level(level: DataFrame, level_index: int) -> DataFrame:
        level.write.parquet(f"{folder}/{level_index}")
        return level.sparkSession.read.schema(level.schema).parquet(
            f"{folder}/{level_index}"
        )

    levels = [write_level(nodes, 0)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while max_width > layout.span ** (len(levels) - 1):
        subtree_roots = _subtrees(
            levels[-1].select("group", "position", "width", "digest"), layout
        ).select(
            "group",
            col("subtree").alias("position"),
            (_div(col("width") - 1, layout.span) + 1).alias("width"),
            col(f"level_{layout.stride}")[0].alias("digest"),
        )
        levels.append(write_level(subtree_roots, len(levels)))
    return levels


def write_manifest(
    rows: DataFrame, folder: str | None = None, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Hash all rows and write their manifest to a new folder, by default in the cluster's scratch space.

    Each group's leaves are sorted by id (nulls first), then by digest. Until a level has a single node, every `arity`
    consecutive nodes (possibly fewer at the end) get a parent: the SHA-256 of their concatenated hex digests.
    Subroots are sorted by group, where null is a valid group and sorts first.

    Every row becomes a leaf regardless of size or duplicates, and null hashes differently from an empty string.
    Columns outside the layout are ignored. Empty input produces no leaves and a root of None.
    """
    spark = rows.sparkSession
    folder = folder or storage.scratch_folder(spark)
    # Wrap the join keys in structs to make joins null-safe.
    leaves = rows.select(
        struct(column(layout.group_column).alias("value")).alias("group"),
        struct(column(layout.id_column).alias("value")).alias("id"),
        leaf_digest(layout.fields).alias("digest"),
    )
    group_levels = _write_levels(
        _with_positions(storage.materialize(leaves), "id", "digest"),
        layout,
        f"{folder}/groups",
    )
    subroots = (
        group_levels[-1]
        .select(col("group").alias("id"), "digest")
        .withColumn("group", lit(0))
    )
    top_levels = _write_levels(_with_positions(subroots, "id"), layout, f"{folder}/top")
    root_row = top_levels[-1].first()
    root = root_row["digest"] if root_row else None
    summary = {
        "layout": asdict(layout),
        "root": root,
        "groups": len(group_levels),
        "top": len(top_levels),
    }
    storage.write_metadata(spark, f"{folder}/summary", json.dumps(summary))
    return Manifest(layout, root, group_levels, top_levels)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """The manifest that `write_manifest` stored. It is an error if that did not finish."""
    summary_json = storage.read_metadata(spark, f"{folder}/summary")
    if summary_json is None:
        raise FileNotFoundError(f"{folder} holds no complete manifest")
    summary = json.loads(summary_json)

    def read_levels(tree: str) -> list[DataFrame]:
        return [
            spark.read.parquet(f"{folder}/{tree}/{level_index}")
            for level_index in range(summary[tree])
        ]

    return Manifest(
        MerkleLayout(**summary["layout"]),
        summary["root"],
        read_levels("groups"),
        read_levels("top"),
    )


def _sibling_path(index: Column, layout: MerkleLayout) -> Column:
    """Return the proof segment from a subtree member to the subtree's root, or to the group's root if that is lower."""

    def get_siblings(height: int) -> Column:
        level = col(f"level_{height}")
        node = _div(index, layout.arity**height).cast("int")
        n_left = node % layout.arity
        left = F.slice(level, node - n_left + 1, n_left)
        right = F.slice(level, node + 2, layout.arity - 1 - n_left)
        return when(
            col("width") > layout.arity**height,
            struct(left.alias("left"), right.alias("right")),
        )

    return array_compact(array(*map(get_siblings, range(layout.stride))))


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, layout: MerkleLayout, *root_cols: str
) -> DataFrame:
    """Return the leaves with their `proof`, propagating each `group`'s proof and `root_cols` down from `roots`."""

    def attach_proof(member: Column, index: Column) -> Column:
        return member.withField("proof", concat(_sibling_path(index, layout), "proof"))

    proofs = roots.withColumn("position", lit(0))
    for nodes in reversed(levels[:-1] or levels):
        parents = proofs.select(
            "group", col("position").alias("subtree"), "proof", *root_cols
        )
        subtrees = _subtrees(nodes, layout).join(parents, ["group", "subtree"])
        proofs = subtrees.select(
            "group", *root_cols, inline_outer(transform("members", attach_proof))
        )
    return proofs


def _with_proofs(
    manifest: Manifest, leaves: DataFrame, *passthrough_cols: str
) -> DataFrame:
    layout = manifest.layout
    root = manifest.top_levels[-1].select(
        "group", array().cast(_PROOF_TYPE).alias("proof")
    )
    subroots = _propagate_proofs(manifest.top_levels, root, layout)
    subroots = subroots.select(
        col("id").alias("group"), col("digest").alias("subroot"), "proof"
    )
    return _propagate_proofs(
        [leaves, *manifest.group_levels[1:]], subroots, layout, "subroot"
    ).select(
        col("id.value").alias("doc_id"),
        col("digest").alias("leaf"),
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        *passthrough_cols,
    )


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return each leaf's `doc_id`, `leaf`, `subroot`, `root`, and the `proof` to pass to `compute_root_from_proof`.

    A proof lists the `left` and `right` siblings at each level, from the leaf through its subroot up to the root.
    """
    return _with_proofs(manifest, manifest.group_levels[0])


def inclusion_proofs_for_ids(manifest: Manifest, ids: DataFrame) -> DataFrame:
    """Return the `inclusion_proofs` for the given ids. Within groups, only subtrees that contain them are recomputed.

    `ids` must have the layout's id column; other columns are ignored. Null is a valid id, ids are deduplicated,
    and ids missing from the manifest produce no rows.
    """
    layout = manifest.layout
    requested_ids = ids.select(
        struct(column(layout.id_column).alias("value")).alias("id")
    ).distinct()
    positions = skew_join(
        manifest.group_levels[0], requested_ids, "id", "left_semi"
    ).select("group", "position")
    positions = storage.materialize(positions)

    def prune_level(level_index: int, nodes: DataFrame) -> DataFrame:
        required = positions.select(
            "group",
            _div(col("position"), layout.span ** (level_index + 1)).alias("subtree"),
        )
        nodes = nodes.withColumn("subtree", _div(col("position"), layout.span))
        return nodes.join(required.distinct(), ["group", "subtree"], "left_semi").drop(
            "subtree"
        )

    levels = [
        prune_level(level_index, nodes)
        for level_index, nodes in enumerate(manifest.group_levels)
    ]
    leaves = levels[0].join(
        positions.withColumn("asked", lit(True)), ["group", "position"], "left"
    )
    return (
        _with_proofs(replace(manifest, group_levels=levels), leaves, "asked")
        .filter("asked")
        .drop("asked")
    )


def audit_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Return the `inclusion_proofs` with a `folded_root` recomputed from `rows` and a `verified` flag.

    Each leaf is checked against the row with the same id and digest, falling back to the smallest digest for its id.
    If no row has that id, `folded_root` is null and `verified` is false. A single row verifies all duplicate leaves.
    """
    layout = manifest.layout
    id_key = struct(column(layout.id_column).alias("value")).alias("id")
    row_digests = storage.materialize(
        rows.select(id_key, leaf_digest(layout.fields).alias("digest"))
    )
    exact = row_digests.distinct().withColumn("equal", col("digest"))
    fallback = row_digests.groupBy("id").agg(F.min("digest").alias("namesake"))
    leaves = skew_join(
        skew_join(manifest.group_levels[0], exact, ["id", "digest"], "left"),
        fallback,
        "id",
        "left",
    )
    leaves = leaves.withColumn("presented", coalesce("equal", "namesake")).drop(
        "equal", "namesake"
    )
    return (
        _with_proofs(manifest, leaves, "presented")
        .withColumn(
            "folded_root", compute_root_from_proof(col("presented"), col("proof"))
        )
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
        .drop("presented")
    )


def find_unlisted_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Return added or modified rows that have no matching manifest leaf, preserving all columns and duplicates."""
    digest_col = f"_{storage.unique_name()}"
    manifest_digests = (
        manifest.group_levels[0].select(col("digest").alias(digest_col)).distinct()
    )
    hashed_rows = rows.withColumn(digest_col, leaf_digest(manifest.layout.fields))
    return skew_join(hashed_rows, manifest_digests, digest_col, "left_anti").drop(
        digest_col
    )
