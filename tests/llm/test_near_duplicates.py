"""Near-duplicate groups match the connected components of an all-pairs Jaccard comparison of full shingle sets."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from martflow.llm import near_duplicates, queries
from martflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from martflow.llm.sketches import SimilarityConfig
from tests.llm import corpus


def compute_reference_clusters(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    word_lists = [
        re.findall(r"[^\x20\x09-\x0D]+", corpus.ascii_lower(text)) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[left] and 5 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 4 * len(shingle_sets[left] | shingle_sets[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate copies with varying edit counts, a chain of successive edits, texts sharing a passage, and short texts."""
    rng = random.Random(6)

    def perturb_words(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = []
    for size, n_copies in (
        (150, 120),
        (20, 30),
        (1500, 10),
        (9, 10),
        (70, 3),
        (385, 12),
    ):
        original = corpus.generate_words(rng, size)
        texts += [
            perturb_words(original, rng.randint(0, size // 9)) for _ in range(n_copies)
        ]
    texts += itertools.accumulate(
        range(25),
        lambda words, _: perturb_words(words, 2),
        initial=corpus.generate_words(rng, 120),
    )
    base_words = corpus.generate_words(rng, 460)
    texts += [base_words[:size] for size in (250, 310, 380, 460)]
    passage = corpus.generate_words(rng, 60)
    texts += [
        passage + corpus.generate_words(rng, rng.randint(1, 40)) for _ in range(60)
    ]
    texts += [rng.choices(["a", "A", "b"], k=rng.randint(1, 6)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        rng.choice([" ", "\t\n"]).join(words) for words in texts
    ] + corpus.EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(("length", "cell_size"), [(2, 256), (2, 8), (5, 8)])
def test_groups_match_brute_force_across_tile_sizes(
    spark, monkeypatch, length, cell_size
):
    if length == 5:
        monkeypatch.setattr(near_duplicates, "_MOST_BROADCAST_KEYS", 0)
        monkeypatch.setattr(near_duplicates, "_MOST_COMMON_VALUES", 0)
        monkeypatch.setattr(near_duplicates, "_MOST_LINKS_IN_A_TASK", 0)
    texts = generate_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        corpus.create_documents_df(spark, texts),
        SimilarityConfig(length),
        cell_size=cell_size,
    )
    assert sorted(map(tuple, groups_df.collect())) == compute_reference_clusters(
        texts, length
    )


def test_small_graph_components_are_labelled_across_partitions(spark, monkeypatch):
    partition_counts = []
    original_map_batches = near_duplicates.map_batches

    def spy_map_batches(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_batches(df, *args)

    monkeypatch.setattr(near_duplicates, "map_batches", spy_map_batches)
    chain = random.Random(7).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *itertools.combinations(range(100, 130), 2),
        (200, 201),
    ]
    labels = near_duplicates._label_components(
        spark.createDataFrame(edges, "node long, neighbour long").repartition(4)
    ).collect()
    components = {
        label: sorted(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert sorted(components.values()) == [
        sorted(chain),
        list(range(100, 130)),
        [200, 201],
    ]
    assert (
        all(label in component for label, component in components.items())
        and partition_counts[0] > 1
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_duplicates._links

    def spy_links(tiles_df, *args):
        tile_row_counts[-1] += tiles_df.count()
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    template = " ".join(f"shared{i}" for i in range(100))
    for n_pages in (150, 300):
        texts = [
            f"{template} {' '.join(f'own{page}-{i}' for i in range(20))}"
            for page in range(n_pages)
        ]
        texts += [f"{texts[0]} copied", f"{texts[70]} copied"]
        tile_row_counts.append(0)
        groups_df = near_duplicate_groups(
            corpus.create_documents_df(spark, texts), SimilarityConfig(2), cell_size=16
        )
        assert sorted(map(tuple, groups_df.collect())) == compute_reference_clusters(
            texts, 2
        )
    assert tile_row_counts[1] < 2.3 * tile_row_counts[0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = "a b c d e f g h i j k l m n"
    rows = [
        (5, text),
        (3, f"{text} o"),
        (3, f"{text} o"),
        (7, text.upper()),
        (None, text),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.table(spark, rows, "doc_id long, text string")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *corpus.CONFLICTING_COLUMN_NAMES,
    ]
    assert corpus.collect_by_doc_id(deduplicated_df, "doc_id") == [3, 8, 9, None]


def test_keeps_smallest_text_for_duplicate_id(spark):
    rows = [(1, "z y x w v u"), (1, "a b c d e f"), (2, "k l m n o p")]
    deduplicated_df = drop_near_duplicates(
        corpus.table(spark, rows, "doc_id long, text string")
    )
    assert corpus.collect_by_doc_id(deduplicated_df, "text") == [
        "a b c d e f",
        "k l m n o p",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    result_df = queries.near_duplicate_components(spark, sample_data)
    corpus.assert_matches_sql(
        result_df, queries.NEAR_DUPLICATE_COMPONENTS_SQL, sample_data, "documents"
    )
