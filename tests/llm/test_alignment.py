"""Alignments match the intersection of all token end offsets, using ids from each vocabulary's own full-text encoder."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martflow.llm import alignment, queries
from martflow.llm.tokenizing import SentencePieceTokenizer
from tests.helpers import sort_rows
from tests.llm import corpus

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "a",
    "the",
    "é",
    "語",
    "😀",
    "7",
    "'s",
    ".",
    "<s>",
    "<0x41>",
    "▁",
]
TRICKY = [
    "<|endoftext|> a<|endoftext|>",
    "<s>x</s> <unk>",
    "low▁block",
    " ",
    "  a  b ",
    "a\r\n\r\n b",
    "=" * 999,
]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [
        str(Path(os.environ["TOKENIZER_DIR"]) / name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@pytest.fixture(scope="module")
def pieces(files) -> tuple[SentencePieceProcessor, SentencePieceTokenizer]:
    return SentencePieceProcessor(model_file=files[1]), SentencePieceTokenizer(
        Path(files[1]).read_bytes()
    )


@pytest.fixture(scope="module")
def plain_groups(files, pieces):
    """Return a reference function that computes a text's alignment groups as pairs of token id lists."""
    byte_tokenizer = Tokenizer.from_file(files[0])
    processor = pieces[0]
    byte_tokenizer.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text: str | None) -> list[tuple]:
        a, b = byte_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ), processor.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b)) != f" {text}".encode():
            return []
        a_count_by_end, b_count_by_end = (
            {
                end: count
                for count, end in enumerate(
                    itertools.accumulate(map(len, tokens), initial=0)
                )
            }
            for tokens in (a.tokens, map(get_piece_bytes, b))
        )
        boundaries, a = sorted(a_count_by_end.keys() & b_count_by_end.keys()), a.ids
        return [
            (
                a[a_count_by_end[x] : a_count_by_end[y]],
                b[b_count_by_end[x] : b_count_by_end[y]],
            )
            for x, y in itertools.pairwise(boundaries)
        ]

    return compute_groups


def build_reference_report(groups_by_row: list[tuple]) -> list[tuple]:
    link_counts = Counter(
        (a[-1], b[-1]) for _, groups in groups_by_row for a, b in groups
    )
    max_counts = {b: count for (_, b), count in reversed(link_counts.most_common())}

    def build_report_row(doc_id: int, groups: list[tuple]) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        links = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        return (
            *(
                doc_id,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                len(links),
            ),
            *(
                sum(count == max_count for count, max_count in links),
                sum(count for count, _ in links),
            ),
            sha256(serialized.encode()).hexdigest() if groups else "",
        )

    return sort_rows(itertools.starmap(build_report_row, groups_by_row))


@settings(max_examples=200, deadline=None)
@given(
    seed=st.integers(0, 2**32),
    size=st.integers(0, 3000),
    common=st.sampled_from([0, 0.003, 0.3, 0.9, 0.995, 1]),
)
def test_group_end_indices_match_offset_intersection(seed, size, common):
    sides = np.random.default_rng(seed).choice(
        3, size, p=[(1 - common) / 2, common, (1 - common) / 2]
    )
    sides[-1:] = 1
    a_ends = np.flatnonzero(sides <= 1) + 1
    b_ends = np.flatnonzero(sides >= 1) + 1
    a_indices, b_indices = alignment.find_group_end_indices(a_ends, b_ends)
    assert (
        a_ends[a_indices].tolist()
        == b_ends[b_indices].tolist()
        == np.intersect1d(a_ends, b_ends).tolist()
    )


def test_probe_detects_mismatches_that_cancel_out():
    a_ends = np.array([1, 2, 3, 4, 5, 7, 8, 9])
    b_ends = np.array([1, 2, 3, 5, 6, 7, 8, 9])
    assert [
        side.tolist() for side in alignment.find_group_end_indices(a_ends, b_ends)
    ] == [[0, 1, 2, 4, 5, 6, 7], [0, 1, 2, 3, 5, 6, 7]]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
def test_per_word_sentencepiece_ids_match_full_text_encoding(pieces, texts):
    processor, word_tokenizer = pieces
    assert word_tokenizer.id_lists(
        pa.array([f" {text}" for text in texts])
    ).to_pylist() == processor.encode(texts)


def test_groups_match_brute_force_on_edge_case_texts(spark, files, plain_groups):
    rng = random.Random(13)
    texts = [
        "".join(rng.choices(FRAGMENTS[:-1], k=rng.randint(1, 400))) for _ in range(150)
    ]
    texts += TRICKY + corpus.EDGE_CASE_TEXTS
    documents_df = corpus.create_documents_df(spark, texts).withColumn(
        "alignment", lit("replaced")
    )
    for text, actual in zip(
        texts,
        corpus.collect_by_doc_id(
            alignment.align_tokens(documents_df, *files), "alignment"
        ),
        strict=True,
    ):
        a_groups, b_groups = (
            np.split(actual[f"{side}_ids"], actual[f"{side}_ends"]) for side in "ab"
        )
        assert [
            (x.tolist(), y.tolist()) for x, y in zip(a_groups, b_groups, strict=True)
        ] == [*plain_groups(text), ([], [])]


def test_report_handles_duplicates_ties_and_edge_case_rows(
    spark, tmp_path, plain_groups
):
    rows = [
        *enumerate([*TRICKY, *corpus.EDGE_CASE_TEXTS, "日本 語", "日本 語"]),
        (None, "no id"),
        (0, TRICKY[0]),
    ]
    corpus.table(spark, rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.token_alignments(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == build_reference_report(
        [(doc_id, plain_groups(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_tokens(spark, tmp_path, texts):
    corpus.create_documents_df(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.token_alignments(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]


def test_query_matches_brute_force(spark, sample_data, plain_groups):
    rows = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.token_alignments(spark, sample_data).collect()
    assert sort_rows(actual) == build_reference_report(
        [(doc_id, plain_groups(text)) for doc_id, text in rows]
    )
