"""Token alignment between two vocabularies, for cross-tokeniser distillation or model transfer.

Each tokenisation of a text is an array of token end offsets in bytes. Offsets present in both arrays are shared
boundaries, which split the tokens into groups. Most tokens align one to one, so the arrays have runs that are equal at
some index shift. Exponential search (1, 2, 4, ... tokens at a time) finds and skips each run. The multi-token group
that follows is resolved from the next few tokens, which gives the new shift. A batch of texts is split into segments
that are processed together with vectorised operations, avoiding per-token Python overhead.

Texts are aligned within their existing partitions, without a shuffle.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, shiftright

from martflow.functions.names import column
from martflow.llm.tasks import map_batches, text_column, make_text_udf
from martflow.llm.text import find_sorted, lists_by_row, counts_to_offsets
from martflow.llm.tokenizing import load_piece_tokenizer, load_tokenizer
from martflow.sources.storage import materialize

_ALIGNMENT_FIELDS = (
    "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
)
_SUMMARY_FIELDS = "n_a long, n_b long, n_groups long, groups_sha256 string"

_LANE_TOKENS, _LANE_TRIES = 128, 4
_SINGLE_STEPS = 16

# Two token ids and a row's index within its batch are bit-packed into one sort key.
_ID_BITS = 20


def _split_segments(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split at shared boundaries and return each segment's start in `a`, start in `b` and exclusive end in `a`."""
    candidates = np.arange(_LANE_TOKENS, len(a) - _LANE_TRIES, _LANE_TOKENS)[
        :, None
    ] + np.arange(_LANE_TRIES)
    b_indices = find_sorted(b, a[candidates.ravel()]).reshape(candidates.shape)
    segments = np.flatnonzero((b_indices >= 0).any(axis=1))
    splits = segments, (b_indices[segments] >= 0).argmax(axis=1)
    return (
        np.append(0, candidates[splits] + 1),
        np.append(0, b_indices[splits] + 1),
        np.append(candidates[splits] + 1, len(a)),
    )


def _one_to_one_run_lengths(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Count, for each segment, the consecutive tokens that align one to one starting at `a[i]` and `b[j]`.

    Each search step compares its whole range, since two multi-token groups can cancel out and leave the last
    offsets equal.
    """
    run_lengths = np.zeros_like(i)
    segments = np.arange(len(i))
    width = 1
    while len(segments):
        lookahead = np.arange(width - 1, 2 * width - 1)[:, None]
        a_idx = i[segments] + lookahead
        equal = (
            a.take(a_idx, mode="clip") == b.take(j[segments] + lookahead, mode="clip")
        ) & (a_idx < stop[segments])
        all_equal = equal.all(axis=0)
        run_lengths[segments] += np.where(all_equal, width, equal.argmin(axis=0))
        segments, width = segments[all_equal], 2 * width
    return run_lengths


def _resolve_groups(
    a: np.ndarray,
    b: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    end_masks: list[np.ndarray],
) -> None:
    """Advance each segment's `i` and `j` in place to the next shared boundary, clearing skipped tokens in `end_masks`."""
    segments = np.arange(len(i))
    for _ in range(_SINGLE_STEPS):
        gap = a[i[segments]] - b[j[segments]]
        for index, is_group_end, lagging in (
            (i, end_masks[0], segments[gap < 0]),
            (j, end_masks[1], segments[gap > 0]),
        ):
            is_group_end[index[lagging]] = False
            index[lagging] += 1
        segments = segments[gap != 0]
        if not len(segments):
            return
    # A repeated character can keep the two tokenisations misaligned for arbitrarily many tokens.
    for segment in segments:
        width, a_matches = _SINGLE_STEPS, ()
        while not len(a_matches):
            width *= 2
            _, a_matches, b_matches = np.intersect1d(
                a[i[segment] :][:width],
                b[j[segment] :][:width],
                True,
                return_indices=True,
            )
        for index, is_group_end, n_skipped in (
            (i, end_masks[0], a_matches[0]),
            (j, end_masks[1], b_matches[0]),
        ):
            is_group_end[index[segment] :][:n_skipped] = False
            index[segment] += n_skipped


def find_group_end_indices(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Return the index of each group's last token on both sides.

    `a` and `b` must be ascending token end offsets with the same final value.
    """
    end_masks = [np.ones(len(a), bool), np.ones(len(b), bool)]
    i, j, stop = _split_segments(a, b)
    while len(i) and len(a):
        run_lengths = _one_to_one_run_lengths(a, b, i, j, stop)
        unfinished = np.flatnonzero(i + run_lengths < stop)
        i = (i + run_lengths)[unfinished]
        j = (j + run_lengths)[unfinished]
        stop = stop[unfinished]
        _resolve_groups(a, b, i, j, end_masks)
        i, j = i + 1, j + 1
    return [np.flatnonzero(mask) for mask in end_masks]


class _Aligner:
    """Computes token ids and group ends for a batch of texts. Vocabularies are loaded lazily within the task."""

    def __init__(self, spark: SparkSession, *files: str):
        self._files = spark.sparkContext.broadcast(
            [Path(file).read_bytes() for file in files]
        )

    @functools.cached_property
    def _sides(self) -> list[tuple]:
        definition, model = self._files.value
        tokenizers = load_tokenizer(
            definition.decode(), plain_specials=True
        ), load_piece_tokenizer(model)
        return [(tokenizer, tokenizer.token_bytes()) for tokenizer in tokenizers]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        texts = texts.fill_null("").cast(pa.string())
        prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
        is_valid = pc.not_equal(texts, "")
        encoded = []
        for tokenizer, token_bytes in self._sides:
            ids = tokenizer.id_lists(prefixed_texts)
            tokens = token_bytes.take(ids.values)
            decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
            is_valid = pc.and_(
                is_valid, pc.equal(decoded, prefixed_texts.cast(pa.binary()))
            )
            encoded.append(
                (
                    ids.value_lengths().to_numpy(),
                    ids.values.to_numpy(),
                    pc.binary_length(tokens).to_numpy(),
                )
            )

        is_valid = is_valid.to_numpy(zero_copy_only=False)
        id_lists, text_offsets, token_ends = [], [], []
        for counts, ids, lengths in encoded:
            valid_tokens = (
                slice(None) if is_valid.all() else np.repeat(is_valid, counts)
            )
            text_offsets.append(counts_to_offsets(counts * is_valid).astype(np.int32))
            id_lists.append(
                pa.ListArray.from_arrays(
                    text_offsets[-1], ids[valid_tokens].view(np.int32)
                )
            )
            token_ends.append(np.cumsum(lengths[valid_tokens], dtype=np.int32))
        return [
            *id_lists,
            *map(_group_ends, find_group_end_indices(*token_ends), text_offsets),
        ]


def _group_ends(closing: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    """Return a list of exclusive group ends for each text, relative to the text's first token.

    `closing` holds the batch-level index of each group's last token, and `firsts` the token offsets of the texts.
    """
    offsets = np.searchsorted(closing, firsts).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, closing.astype(np.int32) - np.repeat(firsts[:-1] - 1, np.diff(offsets))
    )


def align_tokens(
    documents: DataFrame,
    byte_level_file: str,
    piece_model_file: str,
    *,
    text: str = "text",
    output: str = "alignment",
) -> DataFrame:
    """Add a struct column `output` with the full text's token ids (`a_ids`, `b_ids`) and groups (`a_ends`, `b_ends`).

    Tokeniser A is a byte-level vocabulary in JSON, and B is a SentencePiece model. B prepends a space to the text, so
    one is prepended for A too. No special tokens are added, and any in the input are treated as plain text. Group g
    ends before index `a_ends[g]` of `a_ids` and `b_ends[g]` of `b_ids`. Each group is a minimal pair of token spans
    that decode to the same bytes.

    A text that is null, empty or does not round-trip byte for byte through both tokenisers gets four empty arrays.
    Rows are aligned independently, so duplicates are preserved and empty input returns no rows. Each text and its ids
    must fit in a task's memory. An existing `output` column is replaced and all others are preserved. The tokeniser
    files are read only on the driver.
    """
    spark = documents.sparkSession
    align_udf = make_text_udf(
        spark, _Aligner(spark, byte_level_file, piece_model_file), _ALIGNMENT_FIELDS
    )
    return documents.withColumn(output, align_udf(text_column(text)))


@functools.lru_cache(maxsize=1)
def _build_id_string_table(bits: int) -> pa.Array:
    """Build a lookup table whose four entries from index `4 * id` are the id followed by `,`, `|`, `;` or nothing."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(1 << bits)
            for delimiter in (",", "|", ";", "")
        ]
    )


def _group_digests(
    ids: list[np.ndarray], ends: list[np.ndarray], text_offsets: np.ndarray
) -> list[str]:
    """Hash each text's groups, serialised like `1,2|3;4|5,6`, given a batch's ids and group ends for both sides."""
    sizes = np.stack([np.diff(side, prepend=0) for side in ends], axis=1).ravel()
    is_b_token = np.repeat(np.tile([False, True], len(ends[0])), sizes)
    codes = np.empty(len(is_b_token), np.int32)
    codes[np.flatnonzero(~is_b_token)], codes[np.flatnonzero(is_b_token)] = (
        4 * ids[0],
        4 * ids[1],
    )
    last_indices = np.cumsum(sizes) - 1
    codes[last_indices[::2]] += 1
    codes[last_indices[1::2]] += 2
    serialized = _build_id_string_table(
        max(int(codes.max(initial=0) // 4).bit_length(), 16)
    ).take(codes)
    _, offsets, data = serialized.buffers()
    byte_offsets, data = np.frombuffer(offsets, np.int32, len(codes) + 1)[
        text_offsets
    ].tolist(), memoryview(data or b"")
    spans = itertools.pairwise(byte_offsets)
    return [
        hashlib.sha256(data[start : end - 1]).hexdigest() if start < end else ""
        for start, end in spans
    ]


def _summarize_alignments(
    a_ids: pa.ListArray, b_ids: pa.ListArray, *group_ends: pa.ListArray
) -> list:
    group_counts = group_ends[0].value_lengths().to_numpy()
    token_counts = [side.value_lengths().to_numpy() for side in (a_ids, b_ids)]
    ids = [side.values.to_numpy() for side in (a_ids, b_ids)]
    ends = [
        relative_ends.values.to_numpy()
        + np.repeat(side.offsets.to_numpy()[:-1], group_counts)
        for relative_ends, side in zip(group_ends, (a_ids, b_ids))
    ]
    if max(side.max(initial=0) for side in ids) >> _ID_BITS:
        raise ValueError(f"Links can be counted only for ids below {1 << _ID_BITS}")
    rows = np.repeat(np.arange(len(group_counts)) << _ID_BITS, group_counts)
    keys, pair_counts = np.unique(
        (rows | ids[0][ends[0] - 1]) << _ID_BITS | ids[1][ends[1] - 1],
        return_counts=True,
    )
    rows, pairs = keys >> 2 * _ID_BITS, keys & ((1 << 2 * _ID_BITS) - 1)
    links = (
        lists_by_row(rows, len(group_counts), pa.array(values))
        for values in (pairs, pair_counts)
    )
    return [
        *token_counts,
        group_counts,
        _group_digests(ids, ends, counts_to_offsets(sum(token_counts))),
        *links,
    ]


def compute_alignment_stats(
    documents: DataFrame,
    byte_level_file: str,
    piece_model_file: str,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Align as in `align_tokens` and materialise each row's `doc_id`, `n_a`, `n_b`, `n_groups`, `groups_sha256` and links.

    Alignments are six times the size of the texts, so they are summarised on the worker that computes them. A link is
    the pair of tokens that end a group; `pairs` lists a row's distinct links and `times` their counts. The digest
    covers the groups serialised like `1,2|3;4|5,6`, and is empty if there are no tokens. Null ids and duplicate rows
    are preserved.
    """
    spark = documents.sparkSession
    aligner = _Aligner(spark, byte_level_file, piece_model_file)
    schema = f"{_SUMMARY_FIELDS}, pairs array<long>, times array<int>"
    stats_col = make_text_udf(
        spark, lambda texts: _summarize_alignments(*aligner(texts)), schema
    )(text_column(text)).alias("tally")
    stats_df = documents.select(
        column(id_column).cast("long").alias("doc_id"), stats_col
    )
    return materialize(stats_df.select("doc_id", "tally.*"))


def link_counts(stats_df: DataFrame) -> DataFrame:
    """Return the total `count` of each (`a_id`, `b_id`) link, with `is_best` flagging the highest count per `b_id`.

    When two tokens end at the same offset, one is a suffix of the other. The number of pairs is therefore at most twice
    the byte size of the two vocabularies, regardless of the corpus: about a million for 50,000-entry vocabularies.
    """
    links = stats_df.select(inline(arrays_zip("pairs", "times")))
    counts = links.groupBy("pairs").agg(F.sum("times").alias("count"))
    a_id = shiftright("pairs", _ID_BITS).cast("int")
    b_id = (col("pairs") % (1 << _ID_BITS)).cast("int")
    counts = counts.select(a_id.alias("a_id"), b_id.alias("b_id"), "count")
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(stats_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the links in `stats_df` with `n_links`, `n_best` and `count_sum`, using the output of `link_counts`.

    The scores measure how much of a text the best B-to-A id mapping covers. Links missing from `counts` have weight 0.
    """
    table = counts.toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    pairs = (
        table["a_id"].to_numpy().astype(np.int64) << _ID_BITS | table["b_id"].to_numpy()
    )
    weights = [
        np.append(table[name].to_numpy(), 0).astype(np.int64)
        for name in ("is_best", "count")
    ]
    broadcast_lookup = stats_df.sparkSession.sparkContext.broadcast((pairs, weights))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        known_pairs, pair_weights = broadcast_lookup.value
        for batch in batches:
            indices = find_sorted(known_pairs, batch["pairs"].flatten().to_numpy())
            pair_counts, offsets = batch[
                "times"
            ].flatten().to_numpy(), counts_to_offsets(
                batch["times"].value_lengths().to_numpy()
            )
            sums = (
                np.diff(counts_to_offsets(values)[offsets])
                for values in (
                    pair_counts,
                    *(pair_counts * weight[indices] for weight in pair_weights),
                )
            )
            yield [*batch.drop_columns(["pairs", "times"]).columns, *sums]

    return map_batches(
        stats_df,
        score_batches,
        f"doc_id long, {_SUMMARY_FIELDS}, n_links long, n_best long, count_sum long",
    )
