"""Contamination hits match a brute-force n-gram comparison, and decontamination leaves clean text unchanged."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from martflow.llm import decontamination, queries
from martflow.llm.decontamination import decontaminate, find_contamination
from martflow.llm.text import Words
from tests.llm import corpus

ITEMS_SCHEMA = "item_id long, text string"


def compute_reference_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = corpus.split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = corpus.split_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) if ngrams else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 150])
def test_single_and_multi_pass_scans_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(3)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "B", "é", "4", "longer9word"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n"]) for word in words)

    items = [(item_id, generate_text(rng.randint(2, 9))) for item_id in range(5, 15)]
    items += [items[0], (None, "X"), (20, None), (21, "?!"), (22, "text long")]
    texts = [
        generate_text(rng.randint(0, 30)) for _ in range(150)
    ] + corpus.EDGE_CASE_TEXTS
    result_df = find_contamination(
        corpus.create_documents_df(spark, texts),
        corpus.table(spark, items, ITEMS_SCHEMA),
        window=4,
        broadcast_bytes=broadcast_bytes,
    )
    actual = [
        (result["n_words"], result["n_hit"], result["items"])
        for result in corpus.collect_by_doc_id(result_df, "contamination")
    ]
    assert actual == [compute_reference_contamination(text, items, 4) for text in texts]


def test_hash_collision_causes_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 2
    )
    initial_results = pa.nulls(
        2, pa.struct({"items": pa.list_(pa.string()), "spans": pa.list_(pa.null())})
    )
    _, hits, items, *_ = decontamination._scan(
        index, pa.array(["a c", "A, b"]), initial_results
    )
    assert hits.tolist() == [0, 2] and items == [[], ["1"]]


def test_memory_is_bounded_when_many_items_share_a_prompt():
    items = pa.table(
        {
            "item_id": list(map(str, range(20_000))),
            "text": ["answer the question"] * 20_000,
        }
    )
    index = decontamination._BenchmarkIndex(items, 10)
    texts = pa.array([f"line {i}: answer the question" for i in range(500)])
    initial_results = pa.nulls(
        500, pa.struct({"items": pa.list_(pa.string()), "spans": pa.list_(pa.null())})
    )
    tracemalloc.start()
    *_, counts, digests = decontamination._scan(
        index, texts, initial_results, list_items=False
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == [20_000] * 500 and len(set(digests)) == 1 and peak_bytes < 20e6


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = corpus.table(spark, [(1, "What is two plus two?")], ITEMS_SCHEMA)
    texts = ["Été 😀: WHAT is two, plus two! Four.", "What is two times two?", None]
    documents_df = corpus.create_documents_df(spark, texts)
    assert corpus.collect_by_doc_id(
        decontaminate(documents_df.union(documents_df), benchmark_df), "doc_id"
    ) == [1, 1, 2, 2]
    assert corpus.collect_by_doc_id(
        decontaminate(documents_df, benchmark_df, remove="spans"), "text"
    ) == ["Été 😀: \n! Four.", *texts[1:]]


def test_empty_tables(spark):
    empty_benchmark_df = corpus.table(spark, [], ITEMS_SCHEMA)
    benchmark_df = corpus.table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert corpus.collect_by_doc_id(
        decontaminate(corpus.create_documents_df(spark, ["a"]), empty_benchmark_df),
        "text",
    ) == ["a"]
    assert find_contamination(
        corpus.create_documents_df(spark, []), benchmark_df
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    result_df = queries.benchmark_contamination(spark, sample_data)
    corpus.assert_matches_sql(
        result_df,
        queries.BENCHMARK_CONTAMINATION_SQL,
        sample_data,
        "documents",
        "benchmark",
    )
