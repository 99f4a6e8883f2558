"""Packed sequences contain each token exactly once, fill their context windows, and balance attention cost per step."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martflow.llm import queries
from martflow.llm.packing import PackingConfig, pack_documents
from martflow.llm.tokenizing import BlockTokenizer
from tests.llm import corpus

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "a",
    "é",
    "×",
    "語",
    "7",
    "'s",
    "!",
]
FRAGMENTS += ["<|endoftext|>", "÷", "Z", "[", "@", ".", ",", "\u0301"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def block_tokenizer(vocabulary):
    return BlockTokenizer(Path(vocabulary).read_text("utf-8"))


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_token_ids_match_full_text_encoding(block_tokenizer, plain_ids, texts):
    assert [
        ids.tolist() for ids in block_tokenizer.encode(pa.array(texts, pa.string()))
    ] == list(map(plain_ids, texts))


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, plain_ids):
    rng = random.Random(1)
    texts = [
        " ".join(corpus.generate_words(rng, int(rng.lognormvariate(2.5, 1.2))))
        for _ in range(900)
    ] + corpus.EDGE_CASE_TEXTS
    config = PackingConfig(tiers=(32, 64, 256), step_size=4, pool_tokens=5000)
    sequences = (
        pack_documents(corpus.create_documents_df(spark, texts), vocabulary, config)
        .toArrow()
        .to_pylist()
    )

    pieces = defaultdict(dict)
    steps = defaultdict(list)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset and piece["length"] > 0
            pieces[piece["doc_id"]][piece["start"]] = ids[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert offset == len(ids) == sequence["n_tokens"] <= sequence["tier"]
        steps[sequence["step_id"]].append(sequence)
    for doc_id, text in enumerate(texts):
        assert [
            token for _, ids in sorted(pieces[doc_id].items()) for token in ids
        ] == [*plain_ids(text), 0]

    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert {sequence["tier"] for sequence in sequences} == {32, 64, 256}
    assert sum(sequence["n_tokens"] < sequence["tier"] for sequence in sequences) <= 3
    assert all(
        len({sequence["tier"] for sequence in step}) == 1 for step in steps.values()
    )
    assert sum(len(step) != 4 for step in steps.values()) <= 9
    straggler_cost = sum(
        len(step) * max(sequence["attention_cost"] for sequence in step)
        for step in steps.values()
    )
    assert straggler_cost <= 1.03 * sum(
        sequence["attention_cost"] for sequence in sequences
    )


def test_packing_is_independent_of_row_order(spark, vocabulary):
    rng = random.Random(2)
    documents_df = corpus.create_documents_df(
        spark,
        [" ".join(corpus.generate_words(rng, rng.randint(1, 300))) for _ in range(60)],
    ).coalesce(1)
    ascending_df, descending_df = (
        documents_df.sortWithinPartitions("text", ascending=ascending)
        for ascending in (True, False)
    )
    assert (
        pack_documents(ascending_df, vocabulary).collect()
        == pack_documents(descending_df, vocabulary).collect()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    documents_df = corpus.table(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    pieces = queries.packed_pieces(documents_df).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert queries.packed_pieces(corpus.create_documents_df(spark, [])).isEmpty()


def test_query_checksums_token_ids_of_each_piece(spark, sample_data, plain_ids):
    texts = dict(
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_documents(spark, sample_data).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
