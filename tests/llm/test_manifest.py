"""Manifests and inclusion proofs match full in-memory Merkle trees, regardless of which levels are stored."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from martflow.llm import manifest as manifests
from martflow.llm.manifest import (
    MerkleLayout,
    audit_rows,
    inclusion_proofs,
    inclusion_proofs_for_ids,
    read_manifest,
    find_unlisted_rows,
    write_manifest,
)
from tests.helpers import sort_rows
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_reference_leaf_hash(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            proof.append(
                (nodes[start:node_index], nodes[node_index + 1 : start + arity])
            )
        nodes, span = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return the document id, leaf hash, subroot, root and inclusion proof for each row."""
    groups = defaultdict(list)
    for source, doc_id, leaf in sort_rows(
        (row[1], row[0], compute_reference_leaf_hash(row)) for row in rows
    ):
        groups[source].append((doc_id, leaf))
    trees = [
        build_reference_merkle_tree([leaf for _, leaf in members], arity)
        for members in groups.values()
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (*member, subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for member, proof in zip(members, proofs)
    ]


def generate_document_rows(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    random.Random(3).shuffle(sources)
    return [(i - 5, source, "en", i, f"text\n{i}") for i, source in enumerate(sources)]


@pytest.mark.parametrize(("arity", "stride"), [(3, 2), (2, 3), (3, 5)])
def test_proofs_match_reference_merkle_trees(spark, arity, stride):
    source_sizes = {
        "hot": 250,
        None: 10,
        "": 1,
        "é": 2,
        "😀": 3,
        "\uffee": 4,
        "Z": 9,
        "a": 27,
        "b": 28,
        "c": 81,
        "d": 82,
    }
    rows = generate_document_rows(source_sizes) + [
        (1000 + i, "odd", None, None, text)
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        rows[0],
        (*rows[1][:4], "another text"),
        (None,) * 5,
        (None, "hot", "-", 0, "-"),
    ]
    manifest = write_manifest(
        corpus.table(spark, rows, DOCUMENTS_SCHEMA),
        layout=MerkleLayout(arity=arity, stride=stride),
    )
    actual = [
        (*row[:4], list(map(tuple, row.proof)))
        for row in inclusion_proofs(manifest).collect()
    ]
    assert sort_rows(actual) == sort_rows(build_reference_manifest(rows, arity))


def test_proofs_for_ids_regenerate_only_ancestor_subtrees(spark, tmp_path, monkeypatch):
    rows, manifest_dir = generate_document_rows(
        {"hot": 700, None: 30, "alone": 1, "other": 200}
    ), str(tmp_path / "manifest")
    rows += [rows[0], (None, "hot", None, None, None)]
    write_manifest(
        corpus.table(spark, rows, DOCUMENTS_SCHEMA),
        manifest_dir,
        MerkleLayout(stride=2),
    )
    manifest = read_manifest(spark, manifest_dir)
    regenerated_dfs = []
    original_subtrees = manifests._subtrees

    def spy_subtrees(*args):
        regenerated_dfs.append(original_subtrees(*args))
        return regenerated_dfs[-1]

    monkeypatch.setattr(manifests, "_subtrees", spy_subtrees)
    last_id_by_source = {source: doc_id for doc_id, source, *_ in rows}
    requested_ids = [
        rows[0][0],
        rows[0][0],
        None,
        last_id_by_source["alone"],
        last_id_by_source[None],
        99_999,
    ]
    ids_df = corpus.table(spark, [(doc_id,) for doc_id in requested_ids], "doc_id long")
    actual = [
        (*row[:4], list(map(tuple, row.proof)))
        for row in inclusion_proofs_for_ids(manifest, ids_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        proof for proof in build_reference_manifest(rows) if proof[0] in requested_ids
    )
    assert (
        len(actual) == 5
        and sum(subtrees_df.count() for subtrees_df in regenerated_dfs) < 15
    )
    assert inclusion_proofs_for_ids(manifest, ids_df.limit(0)).isEmpty()


def test_levels_stored_at_stride_are_sufficient_for_audit(spark, tmp_path):
    rows = generate_document_rows({"hot": 800, "small": 2})
    manifest_dir = str(tmp_path / "manifest")
    written_manifest = write_manifest(
        corpus.table(spark, rows, DOCUMENTS_SCHEMA),
        manifest_dir,
        MerkleLayout(stride=3),
    )
    manifest = read_manifest(spark, manifest_dir)
    assert [level.count() for level in manifest.group_levels] == [
        802,
        30 + 1,
        2 + 1,
        1 + 1,
    ]
    assert (
        manifest.root == written_manifest.root == build_reference_manifest(rows)[0][3]
    )
    assert (
        audit_rows(manifest, corpus.table(spark, rows, DOCUMENTS_SCHEMA))
        .filter("verified")
        .count()
        == 802
    )
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path / "unfinished"))


def test_audit_finds_altered_missing_and_added_rows(spark):
    rows = generate_document_rows({"a": 20, None: 5})
    rows += [(*rows[9][:4], "same id, other text"), rows[10]]
    manifest = write_manifest(corpus.table(spark, rows, DOCUMENTS_SCHEMA))
    modified_rows = [
        (*rows[0][:4], "altered"),
        (rows[1][0], "moved", *rows[1][2:]),
        (99, "a", "en", 3, "new"),
        *rows[3:],
    ]
    modified_df = corpus.table(spark, modified_rows, DOCUMENTS_SCHEMA)
    audit_results = audit_rows(manifest, modified_df).collect()
    assert len(audit_results) == len(rows)
    is_missing = {
        row.doc_id: row.folded_root is None for row in audit_results if not row.verified
    }
    assert is_missing == {-5: False, -4: False, -3: True}
    assert corpus.collect_by_doc_id(
        find_unlisted_rows(manifest, modified_df), "doc_id"
    ) == [-5, -4, 99]


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    single_row_df, empty_df = (
        corpus.table(spark, rows, DOCUMENTS_SCHEMA)
        for rows in (generate_document_rows({"a": 1}), [])
    )
    (row,) = audit_rows(
        write_manifest(single_row_df.withColumn("digest", lit(1))), single_row_df
    ).collect()
    assert (
        row.leaf == row.subroot == row.root == row.folded_root
        and row.proof == []
        and row.verified
    )
    empty_manifest = write_manifest(empty_df)
    assert (
        empty_manifest.root is None
        and audit_rows(empty_manifest, single_row_df).isEmpty()
    )
