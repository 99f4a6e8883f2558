"""Bottom-k sketches of shingle sets, and pairwise document comparisons within each tile of a posting list."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from martflow.llm.text import (
    GOLDEN_RATIO_64,
    NON_WHITESPACE,
    Words,
    block_slices,
    find_sorted,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

TILE_KEYS = ["value", "cell", "batch"]
_BITMAP_BITS = 256
_LOOK_BACK = 3
_PAIRS_PER_BATCH = 4096
_SENTINEL_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and sketch parameters for near-duplicate detection.

    `miss_chance` bounds the false-negative probability for a pair exactly at the threshold. That probability drops
    sharply for more similar pairs, and is zero for sets that fit in a sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-7

    @functools.cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    @functools.cached_property
    def tolerance(self) -> int:
        """Maximum number of unshared values in a matching pair's union sketch, computed as a binomial quantile."""
        size, tail_prob = self.sketch_size, 0.0
        for unshared in range(size, 0, -1):
            tail_prob += (
                math.comb(size, unshared)
                * (1 - self.threshold) ** unshared
                * self.threshold ** (size - unshared)
            )
            if tail_prob > self.miss_chance:
                return unshared
        return 0

    @functools.cached_property
    def largest_short_set(self) -> int:
        """Maximum set size for the parity filter.

        Up to this size, matching sets differ in under a third of the bitmap's bits, so the filter stays selective.
        """
        numerator, denominator = self.ratio
        return (
            _BITMAP_BITS
            // 6
            * (denominator + numerator)
            // max(denominator - numerator, 1)
        )

    def difference_limit(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching shingle sets."""
        numerator, denominator = self.ratio
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def unshared_limit(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the tolerance for each pair, capped by `difference_limit` for small sets."""
        return np.minimum(self.tolerance, self.difference_limit(size_sums))

    def posted_count(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length to index for each sketch.

        Under any global ordering, matching sets share at least one value in sketch prefixes of this length.
        """
        numerator, denominator = self.ratio
        return (
            np.minimum(self.tolerance, sizes * (denominator - numerator) // numerator)
            + 1
        )


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 62-bit hashes. A text under `length` words is one shingle."""
    words = Words(texts, NON_WHITESPACE)
    shingles = np.zeros(len(words.starts), np.uint64)
    for size, window in words.windows(length):
        short_text_starts = words.first[:-1][words.counts == size]
        shingles[short_text_starts] = window[short_text_starts]
        if size == length:
            starts = concat_ranges(
                words.first[:-1], np.maximum(words.counts - length + 1, 0)
            )
            shingles[starts] = window[starts]
    hashes = (mix64(shingles) >> np.uint64(2)).view(np.int64)
    counts = np.minimum(words.counts, np.maximum(words.counts - length + 1, 1))
    return [
        _distinct(hashes[start : start + count])
        for start, count in zip(words.first.tolist(), counts.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, is_duplicate.nonzero()[0]) if is_duplicate.any() else values
    )


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def _row_bytes(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


def _pad_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    counts = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), width), _SENTINEL_VALUE)
    matrix[np.arange(width) < counts[:, None]] = lists.flatten().to_numpy()
    return matrix


def sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    """Return each text's shingle set size, 128-bit set fingerprint, bottom-k sketch and `parity` bitmap.

    Each shingle flips one bit of the parity bitmap, so shared shingles cancel out when two bitmaps are XORed.
    """
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    offsets = counts_to_offsets(sizes)
    salted_hashes = [
        mix64(shingles.view(np.uint64) + salt)
        for salt in (np.uint64(1), GOLDEN_RATIO_64)
    ]
    fingerprints = np.stack(
        [
            np.diff(np.insert(np.cumsum(hashes), 0, 0)[offsets])
            for hashes in salted_hashes
        ],
        axis=1,
    )
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    bit_indices = (
        np.repeat(np.arange(len(sets)) * _BITMAP_BITS, sizes) + shingles % _BITMAP_BITS
    )
    flip_counts = np.bincount(bit_indices, minlength=len(sets) * _BITMAP_BITS).reshape(
        len(sets), -1
    )
    sketches = _lists(sketch_sizes, shingles[concat_ranges(offsets[:-1], sketch_sizes)])
    return (
        sizes,
        _row_bytes(fingerprints),
        sketches,
        _row_bytes(np.packbits(flip_counts & 1, axis=1)),
    )


def split_sketches(
    similarity: SimilarityConfig,
    frequent_values: np.ndarray,
    frequency_levels: np.ndarray,
    sizes: np.ndarray,
    sketches: pa.Array,
) -> tuple:
    """Return each sketch's rarest values to index (`posted`), its remaining values, and a bitmap of all its values.

    `frequency_levels` gives the frequency level of each of the sorted `frequent_values`; other values count as rarer.
    """
    values = _pad_to_matrix(sketches, similarity.sketch_size)
    is_valid = values != _SENTINEL_VALUE
    value_levels = np.append(frequency_levels, 0)[
        find_sorted(frequent_values, values.ravel())
    ].reshape(values.shape)
    ranks = np.argsort(
        np.argsort(
            np.where(is_valid, value_levels, _SENTINEL_VALUE), axis=1, kind="stable"
        ),
        axis=1,
    )
    is_posted = is_valid & (ranks < similarity.posted_count(sizes)[:, None])
    bits = np.zeros((len(values), _BITMAP_BITS), bool)
    bits[np.nonzero(is_valid)[0], values[is_valid] % _BITMAP_BITS] = True
    bitmaps = _row_bytes(np.packbits(bits, axis=1))
    return (
        *(
            _lists(mask.sum(axis=1), values[mask])
            for mask in (is_posted, is_valid & ~is_posted)
        ),
        bitmaps,
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by tile so that no tile spans batches. Yield each batch with its rows' tile indices."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in TILE_KEYS])
        tile = counts_to_offsets((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        if last_tile_start:
            yield rows[:last_tile_start], tile[:last_tile_start]
        pending = rows[last_tile_start:]
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def _candidate_pairs(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tile: np.ndarray
) -> Iterator[tuple]:
    """Yield row index pairs within a tile that differ in side and component and pass the size and bitmap filters.

    Rows are sorted by size, so each is compared with the following rows until one is too large. The `bitmap` column
    holds the sketch bitmap followed by the set's parity bitmap. A bit that differs between two rows implies a value
    present in only one sketch or set, respectively. Short sets are filtered by parity, others by the sketch bitmap.
    """
    size, side, component = (
        rows[name].to_numpy() for name in ("size", "side", "component")
    )
    bitmap = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint64).reshape(
        len(rows), 2, -1
    )
    numerator, denominator = similarity.ratio
    active = np.arange(len(rows))
    for offset in range(1, len(rows)):
        active = active[active + offset < len(rows)]
        active = active[tile[active] == tile[active + offset]]
        active = active[size[active] * denominator >= size[active + offset] * numerator]
        if not len(active):
            return
        left = active[
            (side[active] != side[active + offset])
            & (component[active] != component[active + offset])
        ]
        sketch_distance, parity_distance = (
            np.bitwise_count(bitmap[left] ^ bitmap[left + offset]).sum(axis=2).T
        )
        size_sums = size[left] + size[left + offset]
        is_short = size[left + offset] <= similarity.largest_short_set
        passes_sketch_filter = sketch_distance <= 2 * similarity.unshared_limit(
            size_sums
        )
        left = left[
            np.where(
                is_short,
                parity_distance <= similarity.difference_limit(size_sums),
                passes_sketch_filter,
            )
        ]
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            yield left[start : start + _PAIRS_PER_BATCH], left[
                start : start + _PAIRS_PER_BATCH
            ] + offset


def overlapping_rows(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tile: np.ndarray
) -> list:
    """Return the rows that have candidate matches in their tile, each with a digest of its candidates' IDs."""
    id_hashes = mix64(rows["doc_id"].to_numpy().view(np.uint64) + GOLDEN_RATIO_64)
    digest = np.zeros(len(rows), np.uint64)
    for left, right in _candidate_pairs(similarity, rows, tile):
        digest[left] += id_hashes[right]
        digest[right] += id_hashes[left]
    paired_rows = np.flatnonzero(digest)
    return [
        *rows.drop_columns(["size", "bitmap"]).take(paired_rows).columns,
        digest[paired_rows].view(np.int64),
    ]


def estimated_partners(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tile: np.ndarray
) -> list:
    """Return the rows of pairs that pass the union-sketch estimate; one row of each pair lists the other's ID.

    A pair co-occurs in every posting list the two documents share, but is only considered in the first `tries` lists.
    """
    size, value, tries, ids = (
        rows[name].to_numpy() for name in ("size", "value", "tries", "doc_id")
    )
    posted, others = (
        _pad_to_matrix(rows[name], similarity.sketch_size)
        for name in ("posted", "others")
    )

    # Checking the few preceding posting lists catches most duplicate pairs without merging their sketches.
    lookback_indices = (posted < value[:, None]).sum(axis=1)[:, None] - np.arange(
        1, _LOOK_BACK + 1
    )
    prev_values = np.where(
        lookback_indices >= 0,
        np.take_along_axis(posted, lookback_indices, axis=1),
        -1 - np.arange(len(rows))[:, None],
    )

    # Flag posted values in the lowest bit, which preserves the sort order.
    flagged = [
        np.where(part == _SENTINEL_VALUE, part, part << 1 | flag)
        for part, flag in ((posted, 1), (others, 0))
    ]
    sketch = np.sort(np.hstack(flagged), axis=1)[:, : similarity.sketch_size]

    left_chunks = [np.empty(0, np.int64)]
    right_chunks = [np.empty(0, np.int64)]
    for left, right in _candidate_pairs(similarity, rows, tile):
        within_try_limit = (
            prev_values[left][:, :, None] == prev_values[right][:, None, :]
        ).sum(axis=(1, 2)) < tries[left]
        left = left[within_try_limit]
        right = right[within_try_limit]
        merged = np.sort(np.hstack([sketch[left], sketch[right]]), axis=1)
        is_valid = merged != _SENTINEL_VALUE
        is_shared = is_valid[:, 1:] & (merged[:, 1:] >> 1 == merged[:, :-1] >> 1)
        union_rank = np.cumsum(is_valid[:, 1:] & ~is_shared, axis=1)
        union_size = np.minimum(union_rank[:, -1] + 1, similarity.sketch_size)
        shared_count = (is_shared & (union_rank < similarity.sketch_size)).sum(axis=1)
        prev_cooccurrences = (
            is_shared
            & (merged[:, :-1] & 1 == 1)
            & (merged[:, 1:] >> 1 < value[left][:, None])
        ).sum(axis=1)
        passed = (prev_cooccurrences < tries[left]) & (
            union_size - shared_count
            <= similarity.unshared_limit(size[left] + size[right])
        )
        left_chunks.append(left[passed])
        right_chunks.append(right[passed])
    left = np.concatenate(left_chunks)
    right = np.concatenate(right_chunks)
    paired_rows = np.union1d(left, right)
    partners = _lists(
        np.bincount(left, minlength=len(rows))[paired_rows],
        ids[right[np.argsort(left)]],
    )
    return [
        *rows.select([*TILE_KEYS, "doc_id", "component"]).take(paired_rows).columns,
        partners,
    ]


def verified_links(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tile: np.ndarray
) -> list:
    """Verify candidate pairs by exact Jaccard similarity and return spanning links between the matching components."""
    texts = rows["text"]
    sets = [
        shingles
        for block in block_slices(texts)
        for shingles in shingle_sets(texts[block], similarity.shingle_words)
    ]
    ids = rows["doc_id"].to_numpy()
    components = rows["component"].to_numpy()
    partners = rows["partners"].to_numpy(zero_copy_only=False)
    tile_offsets = counts_to_offsets(np.bincount(tile)).tolist()
    links = [
        link
        for tile_slice in map(slice, tile_offsets, tile_offsets[1:])
        for link in _spanning_links(
            similarity,
            sets[tile_slice],
            ids[tile_slice],
            components[tile_slice],
            partners[tile_slice],
        )
    ]
    return list(np.array(links, np.int64).reshape(-1, 2).T)


def _spanning_links(
    similarity: SimilarityConfig,
    sets: list[np.ndarray],
    ids: np.ndarray,
    components: np.ndarray,
    partners: np.ndarray,
) -> Iterator[tuple[int, int]]:
    sizes = np.array([len(shingles) for shingles in sets])
    offsets, (numerator, denominator) = counts_to_offsets(sizes), similarity.ratio
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    labels = components.copy()
    for row in range(len(sets)):
        if not len(partners[row]):
            continue
        candidates = np.flatnonzero(
            (ids[:, None] == partners[row]).any(axis=1)
            & (labels != labels[row])
            & (sizes > 0)
        )
        if not len(candidates):
            continue
        membership = np.zeros(len(vocabulary), np.int32)
        membership[codes[offsets[row] : offsets[row + 1]]] = 1
        overlap = np.add.reduceat(
            membership[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
            counts_to_offsets(sizes[candidates])[:-1],
        )
        overlap = overlap.astype(np.int64)
        for other in candidates[
            overlap * denominator
            >= (sizes[row] + sizes[candidates] - overlap) * numerator
        ].tolist():
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                yield components[row], components[other]
