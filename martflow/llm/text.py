"""Vectorized text utilities that process blocks of texts without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
BLOCK_BYTES = 1 << 19

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def alphabet(allowed_ascii: str) -> bytes:
    """Build a byte table that lowercases A-Z, keeps non-ASCII and `allowed_ascii`, and maps the rest to spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_ascii else SPACE for byte in lowered
    )


LETTERS = alphabet(string.ascii_lowercase)
LETTERS_AND_DIGITS = alphabet(string.ascii_lowercase + string.digits)
NON_WHITESPACE = alphabet(
    "".join(chr(byte) for byte in range(128) if chr(byte) not in string.whitespace)
)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `block_bytes` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 16
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // block_bytes)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and their offsets (each start, then the final end). Nulls are treated as empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(
        filled.buffers()[1], np.int64, len(filled) + 1, 8 * filled.offset
    )
    data = filled.buffers()[2] or pa.py_buffer(b"")
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values ^= values >> np.uint64(27)
    values *= _MIX_B
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of `data`, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        (chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            chunks[starts[span_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tails) + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(tail_counts)[:-1],
        )
    return hashes


def lists_by_row(rows: np.ndarray, row_count: int, values: pa.Array) -> pa.ListArray:
    """Group `values` into one list per row. Values must already be sorted by their row index in `rows`."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows, minlength=row_count)).astype(np.int32),
        values,
    )


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `table`, or -1 if it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


class HashSet:
    """A sorted set of 64-bit hashes with a Bloom-style prefilter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        prefix_bits = max(16, len(self.hashes).bit_length() + 3)
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[self.hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `values` and their corresponding indices in `hashes`."""
        candidates = np.flatnonzero(self._flags[(values >> self._shift).view(np.int64)])
        hash_idx = find_sorted(self.hashes, values[candidates])
        return candidates[hash_idx >= 0], hash_idx[hash_idx >= 0]


class Words:
    """Word boundaries for a block of texts, where a word is a run of characters kept by an `alphabet` table.

    `raw` holds the newline-terminated texts, and `data` the same bytes after translation. `starts` and `ends` are
    word byte offsets, `first` is the index of each text's first word, and `row` is each word's row index.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        terminated_texts = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", "\n"
        )
        self.raw, self.text_starts = utf8_bytes(terminated_texts)
        self.data = self.raw.translate(table)
        is_word_byte = np.frombuffer(b" " + self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def windows(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield n and the word n-gram hashes for n from 1 to `max_length`. N-grams may cross text boundaries."""
        word_hashes = ngram_hashes = self.hashes()
        for length in range(1, max_length + 1):
            yield length, ngram_hashes
            if length < max_length:
                ngram_hashes = (
                    ngram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length:]
                )

    def within_text(self, ngram_starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the n-grams of `length` words that do not cross a text boundary."""
        return ngram_starts + length <= self.first[self.row[ngram_starts] + 1]

    def code_points(
        self, rows: np.ndarray, *byte_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte offsets into `raw` to code point offsets relative to the start of each row's text."""
        continuations = np.flatnonzero(
            np.frombuffer(self.raw if len(rows) else b"", np.uint8) >> 6 == 2
        )
        row_starts = self.text_starts[rows]
        row_starts = row_starts - np.searchsorted(continuations, row_starts)
        return [
            offsets - np.searchsorted(continuations, offsets) - row_starts
            for offsets in byte_offsets
        ]
