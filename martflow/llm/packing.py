"""Hierarchical packing of documents into training sequences of several lengths.

Each piece of a document is routed to the shortest tier it fits in. From the longest tier down, a window is filled
greedily with the longest pieces of its own tier, then of the shorter tiers. A piece is split to fill the remaining
space, so windows need no padding. Sequences of one tier with similar attention cost are then grouped into a step,
to avoid stragglers in data-parallel training.

Each task packs its own partition in pools of bounded size, so token ids are never shuffled. Rows are sorted first,
so the output is deterministic across task retries.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from martflow.functions.names import column
from martflow.llm.tasks import map_batches, text_blocks, text_column
from martflow.llm.tokenizing import load_tokenizer

_SEQUENCE_FIELDS = (
    "sequence_id long, step_id long, tier int, n_tokens int, attention_cost long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_IDS_PER_PARTITION = 1 << 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: window lengths, sequences per step, end-of-document token id, and pool size in tokens."""

    tiers: tuple[int, ...] = (256, 512, 1024)
    step_size: int = 8
    end_id: int = 0
    pool_tokens: int = 2_000_000


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        head = _Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, _Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


class _TierBuffer:
    """The pending pieces of one tier, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = {}

    def put(self, piece: _Piece) -> None:
        if len(piece.ids) not in self._pieces:
            bisect.insort(self.lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)

    def take_longest(self, max_length: int) -> _Piece | None:
        index = bisect.bisect_right(self.lengths, max_length) - 1
        if index < 0:
            return None
        pieces = self._pieces[self.lengths[index]]
        if len(pieces) == 1:
            del self._pieces[self.lengths.pop(index)]
        return pieces.pop()


def _attention_cost(window: Sequence[_Piece]) -> int:
    return sum(len(piece.ids) ** 2 for piece in window)


class _PackingPool:
    """Buffers pieces until they fill a window, and windows until they fill a step."""

    def __init__(self, config: PackingConfig):
        self.tokens = 0
        self._step_size = config.step_size
        self._tiers = sorted(set(config.tiers))
        self._shelves = [_TierBuffer() for _ in self._tiers]
        self._windows: dict[int, list[list[_Piece]]] = {
            tier: [] for tier in self._tiers
        }

    def route(self, piece: _Piece) -> None:
        self.tokens += len(piece.ids)
        while len(piece.ids) > self._tiers[-1]:
            head, piece = piece.cut(self._tiers[-1])
            self._shelves[-1].put(head)
        self._shelves[bisect.bisect_left(self._tiers, len(piece.ids))].put(piece)

    def _fill(self, tier_index: int) -> list[_Piece]:
        window, remaining = [], self._tiers[tier_index]
        for buffer in self._shelves[tier_index::-1]:
            while remaining and (piece := buffer.take_longest(remaining)):
                window.append(piece)
                remaining -= len(piece.ids)
        self.tokens -= self._tiers[tier_index] - remaining
        if remaining and self.tokens:
            buffer = next(buffer for buffer in self._shelves if buffer.lengths)
            head, tail = buffer.take_longest(buffer.lengths[0]).cut(remaining)
            self.tokens -= remaining + len(tail.ids)
            self.route(tail)
            window.append(head)
        return window

    def steps(self, is_final: bool) -> Iterator[tuple[int, list[list[_Piece]]]]:
        """Pack buffered pieces into steps. Partial windows and steps stay buffered unless `is_final` is set."""
        for tier_index, tier in reversed(list(enumerate(self._tiers))):
            windows = self._windows[tier]
            while self._shelves[tier_index].lengths and (
                is_final or self.tokens >= tier
            ):
                windows.append(self._fill(tier_index))
            windows.sort(key=_attention_cost, reverse=True)
            num_ready = (
                len(windows)
                if is_final
                else len(windows) - len(windows) % self._step_size
            )
            yield from (
                (tier, windows[start : start + self._step_size])
                for start in range(0, num_ready, self._step_size)
            )
            del windows[:num_ready]


def _build_sequence_row(window: Sequence[_Piece]) -> tuple:
    lengths = [len(piece.ids) for piece in window]
    pieces = [
        (piece.doc_id, piece.start, length, piece.doc_tokens, offset)
        for piece, length, offset in zip(
            window, lengths, itertools.accumulate(lengths, initial=0)
        )
    ]
    return (
        sum(lengths),
        _attention_cost(window),
        b"".join(piece.ids for piece in window),
        pieces,
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, config: PackingConfig
) -> Iterator[list]:
    pool = _PackingPool(config)
    end_token = np.array([config.end_id], "<u4")
    sequence_ids = step_ids = None

    def flush_pool(is_final: bool) -> Iterator[list]:
        rows = []
        for tier, windows in pool.steps(is_final):
            step_id = next(step_ids)
            rows += [
                (next(sequence_ids), step_id, tier, *_build_sequence_row(window))
                for window in windows
            ]
        if rows:
            yield list(zip(*rows))

    for block in text_blocks(batches, block_bytes=1 << 20):
        if sequence_ids is None:
            first_id = block["partition"][0].as_py() * _IDS_PER_PARTITION
            sequence_ids, step_ids = itertools.count(first_id), itertools.count(
                first_id
            )
        for doc_id, token_ids in zip(
            block["doc_id"].to_pylist(),
            load_tokenizer(tokenizer_json).encode(block["text"]),
        ):
            pool.route(
                _Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    np.concatenate([token_ids, end_token]),
                )
            )
            if pool.tokens >= config.pool_tokens:
                yield from flush_pool(is_final=False)
    yield from flush_pool(is_final=True)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with `step_id`, `tier` (window length), `ids` and `pieces`.

    `ids` holds unpadded little-endian uint32 token ids, and `pieces` records where they came from. Each document is
    tokenized in full and followed by the end token, and each token belongs to exactly one piece. Only a partition's
    last sequence may be shorter than its tier, and only its last step of each tier may be incomplete.

    A null or empty text yields only the end token. Duplicate rows are each packed, and null ids stay null. Other
    columns are ignored, and empty input returns no rows. The tokenizer file is read only on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"), text_column(text).alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return map_batches(
        sorted_texts,
        lambda batches: _pack_partition(batches, tokenizer_broadcast.value, config),
        _SEQUENCE_FIELDS,
    )
