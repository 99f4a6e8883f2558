"""Detect and remove benchmark contamination in training documents.

The hashes of all word n-grams in the benchmark are broadcast. Each task hashes the n-grams of its documents and
verifies every match against the benchmark's words, so hash collisions cannot cause false positives. The corpus
is scanned once and never shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64

from martflow.functions.names import column
from martflow.llm.tasks import replace_spans, text_column, make_text_udf
from martflow.llm.text import (
    LETTERS_AND_DIGITS,
    HashSet,
    Words,
    lists_by_row,
    concat_ranges,
)
from martflow.sources.storage import materialize, unique_name

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_CONTAMINATION_FIELDS = f"n_words long, n_hit long, items array<string>, spans {_SPANS_TYPE}, n_items long, items_sha256 string"


class _BenchmarkIndex:
    """Inverted index from n-gram hashes to their positions in the normalised text of the benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        lengths = np.minimum(words.counts, window)
        self.lengths = set(lengths.tolist()) - {0}
        self._item_ids = items["item_id"].to_pylist()
        self._data = words.data
        chunks = []
        for length, hashes in words.windows(window):
            rows = np.flatnonzero(lengths == length)
            first_idx = concat_ranges(
                words.first[rows], words.counts[rows] - length + 1
            )
            chunks.append(
                (
                    hashes[first_idx],
                    words.row[first_idx],
                    words.starts[first_idx],
                    words.ends[first_idx + length - 1],
                )
            )
        hashes, *positions = map(np.concatenate, zip(*chunks))
        order = np.argsort(hashes)
        self.windows = HashSet(hashes)
        self._places = np.stack(positions, axis=1)[order].astype(np.int32)
        self._first_place = np.append(
            np.searchsorted(hashes[order], self.windows.hashes), len(hashes)
        )

    def items_with(self, hash_idx: int, words: list[bytes]) -> frozenset[str | None]:
        """Return the ids of the items with an n-gram at `hash_idx` that exactly matches `words`."""
        positions = self._places[
            self._first_place[hash_idx] : self._first_place[hash_idx + 1]
        ].tolist()
        return frozenset(
            self._item_ids[row]
            for row, start, end in positions
            if self._data[start:end].split() == words
        )


def _summarize_matched_items(
    item_sets: frozenset[frozenset], list_items: bool
) -> tuple[list[str] | None, int, str]:
    items = sorted(frozenset().union(*item_sets) - {None})
    return (
        items if list_items else None,
        len(items),
        hashlib.sha256(",".join(items).encode()).hexdigest(),
    )


def _scan(
    index: _BenchmarkIndex,
    texts: pa.Array,
    prior_results: pa.StructArray,
    list_items: bool = True,
) -> tuple:
    """Scan a batch of texts and merge the matches with `prior_results` from earlier benchmark chunks."""
    words = Words(texts, LETTERS_AND_DIGITS)
    # Many items may share a prompt, so intern the item sets to keep a single copy of each across rows.
    intern_set = functools.cache(lambda item_set: item_set)
    item_sets = [
        {intern_set(frozenset(item_ids or ()))}
        for item_ids in prior_results.field("items").to_pylist()
    ]
    is_hit = np.zeros(len(words.starts), bool)
    for row, spans in enumerate(prior_results.field("spans").to_pylist()):
        for span in spans or ():
            is_hit[words.first[row] + span["first_word"] :][: span["n_words"]] = True

    items_by_ngram: dict[bytes, frozenset] = {}
    for length, hashes in words.windows(max(index.lengths, default=0)):
        if length not in index.lengths:
            continue
        first_idx, hash_indices = index.windows.find(hashes)
        in_bounds = words.within_text(first_idx, length)
        first_idx = first_idx[in_bounds]
        hash_indices = hash_indices[in_bounds]
        candidates = (
            first_idx,
            hash_indices,
            words.row[first_idx],
            words.starts[first_idx],
            words.ends[first_idx + length - 1],
        )
        for word_idx, hash_idx, row, start, end in zip(
            *(values.tolist() for values in candidates)
        ):
            ngram = words.data[start:end]
            if ngram not in items_by_ngram:
                items_by_ngram[ngram] = intern_set(
                    index.items_with(hash_idx, ngram.split())
                )
            if items_by_ngram[ngram]:
                item_sets[row].add(items_by_ngram[ngram])
                is_hit[word_idx : word_idx + length] = True

    hits = np.flatnonzero(is_hit)
    is_span_break = (np.diff(hits) > 1) | (np.diff(words.row[hits]) > 0)
    first_idx = np.append(hits[:1], hits[1:][is_span_break])
    last_idx = np.append(hits[:-1][is_span_break], hits[-1:])
    rows = words.row[first_idx]
    spans = pa.StructArray.from_arrays(
        [
            *words.code_points(rows, words.starts[first_idx], words.ends[last_idx]),
            first_idx - words.first[rows],
            last_idx - first_idx + 1,
        ],
        ["start", "end", "first_word", "n_words"],
    )
    summarize = functools.cache(_summarize_matched_items)
    items, counts, digests = map(
        list, zip(*(summarize(frozenset(matches), list_items) for matches in item_sets))
    )
    hit_counts = np.bincount(words.row[hits], minlength=len(texts))
    return (
        words.counts,
        hit_counts,
        items,
        lists_by_row(rows, len(texts), spans),
        counts,
        digests,
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    output: str = "contamination",
    list_items: bool = True,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a struct column `output` with `n_words`, `n_hit`, the sorted ids of matched `items`, and matched `spans`.

    `n_items` counts the matched items, and `items_sha256` hashes their comma-joined ids. With `list_items=False` these
    two are still set but `items` is null, which keeps rows small when thousands of items share a prompt.

    `benchmark` must have `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lower-cased. An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. A word
    counts as a hit if it is part of a matching n-gram. Spans are zero-based character offsets with an exclusive end.

    The benchmark's size is computed first. If it exceeds `broadcast_bytes`, the benchmark is split into chunks of about
    that size, each requiring its own pass over the documents. Chunking does not affect the result.

    Null and empty texts have no words, in both documents and items. An item with a null id still matches but is not
    listed, and duplicate items count once. Rows are scanned independently, so duplicate rows are preserved. An existing
    `output` column is replaced and all others are preserved. An empty benchmark matches nothing, and an empty
    `documents` DataFrame returns no rows.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        column("item_id").cast("string").alias("item_id"),
        text_column("text").alias("text"),
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)).first()[0]
        or 1
    )
    n_chunks = math.ceil(total_bytes / broadcast_bytes)

    def scan_chunk(df: DataFrame, chunk_id: int) -> DataFrame:
        chunk = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_chunks)) == chunk_id)
            .distinct()
            .toArrow()
        )
        index = spark.sparkContext.broadcast(_BenchmarkIndex(chunk, window))
        is_last = chunk_id == n_chunks - 1
        scan_udf = make_text_udf(
            spark,
            lambda *batch: _scan(index.value, *batch, list_items or not is_last),
            _CONTAMINATION_FIELDS,
        )
        prior_results = (
            column(output)
            if chunk_id
            else lit(None).cast(f"struct<{_CONTAMINATION_FIELDS}>")
        )
        df = df.withColumn(output, scan_udf(text_column(text), prior_results))
        if not is_last:
            df = materialize(df)
            index.destroy()
        return df

    return functools.reduce(scan_chunk, range(n_chunks), documents)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    window: int = 10,
    text: str = "text",
) -> DataFrame:
    """Drop contaminated documents or, with `remove="spans"`, keep all documents and remove only the matched spans.

    Each span is replaced with a newline. Unmatched texts, including nulls, and all other columns are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    temp_col = f"_{unique_name()}"
    scanned = find_contamination(
        documents,
        benchmark,
        window=window,
        text=text,
        output=temp_col,
        list_items=False,
    )
    if remove == "documents":
        return scanned.filter(col(temp_col)["n_hit"] == 0).drop(temp_col)
    return scanned.withColumn(
        text, replace_spans(text_column(text), col(temp_col)["spans"], "\n")
    ).drop(temp_col)
