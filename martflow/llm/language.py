"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored transposed, so that each
cell holds one bit per language, and the AND of an n-gram's cells is a bitmask of all languages that contain it.
Hits are counted per text and language and corrected for the filters' false positive rates, and the language with
the highest coverage is selected. The corpus is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    col,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from martflow.functions.names import column
from martflow.llm.tasks import (
    map_batches,
    prepare_workers,
    text_blocks,
    text_column,
    make_text_udf,
)
from martflow.llm.text import (
    GOLDEN_RATIO_64,
    LETTERS,
    LOW_BYTE_MASKS,
    SPACE,
    sliding_uint64,
    mix64,
    utf8_bytes,
)
from martflow.session import shuffle_partitions
from martflow.sources.storage import unique_name

UNDETERMINED = "und"

_NGRAM_ORDERS = (3, 5, 8)
_CELL_BITS, _PROBES = 21, 3
_POSITIONS_PER_BATCH = 1 << 16

# An n-gram is characteristic of a language if its relative frequency is at least _MIN_SHARE (bounds the number of
# n-grams) and it is at most _FOREIGN_RATIO times as frequent in any other language (excludes quoted foreign text).
_MIN_SHARE = 2e-6
_FOREIGN_RATIO = 8

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and n-gram hashes, after lowercasing and leaving one space around each word."""
    lowercased = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    raw, offsets = utf8_bytes(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    codes = np.frombuffer(raw.translate(LETTERS), np.uint8)
    keep = (codes != SPACE) | (np.roll(codes, 1) != SPACE)
    keep[offsets[:-1]] = True
    windows = sliding_uint64(codes[keep].tobytes())
    ends = np.cumsum(np.add.reduceat(keep, offsets[:-1], dtype=np.int32))
    for start in range(0, len(windows), _POSITIONS_PER_BATCH):
        chunk = windows[start : start + _POSITIONS_PER_BATCH].copy()
        lengths = np.diff(np.clip(ends - start, 0, len(chunk)), prepend=0)
        rows = np.repeat(np.arange(len(texts)), lengths)
        remaining_bytes = np.repeat(ends - start, lengths) - np.arange(len(chunk))
        for order in _NGRAM_ORDERS:
            if (in_bounds := remaining_bytes >= order).any():
                yield rows[in_bounds], mix64(
                    (chunk[in_bounds] & LOW_BYTE_MASKS[order]) + GOLDEN_RATIO_64
                )


def _bloom_indices(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes.view(np.int64) >> (_CELL_BITS * probe)) & ((1 << _CELL_BITS) - 1)
        for probe in range(_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters, most frequent language first. Each slice packs eight languages into a byte per cell."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language's filter."""
        hits = np.zeros((len(texts), 8 * len(self.slices)))
        totals = np.zeros(len(texts))
        for rows, hashes in _hash_ngrams(texts):
            cells, row_range, bins = (
                _bloom_indices(hashes),
                slice(rows[0], rows[-1] + 1),
                (rows - rows[0]) * 256,
            )
            for i, bits in enumerate(self.slices):
                masks = np.bitwise_and.reduce([bits.take(probe) for probe in cells])
                mask_counts = np.bincount(
                    bins + masks, minlength=bins[-1] + 256
                ).reshape(-1, 256)
                hits[row_range, 8 * i : 8 * i + 8] += np.einsum(
                    "tm,ml->tl", mask_counts, _BITS_OF_BYTE
                )
            totals[row_range] += np.diff(
                np.searchsorted(rows, np.arange(row_range.start, row_range.stop + 1))
            )
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-matching language and its coverage for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        coverage = self.coverage(texts)
        predictions = np.array(self.languages, object)[coverage.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            coverage.max(axis=1) * has_letter,
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in text_blocks(batches):
        for language in pc.unique(block["language"]).to_pylist():
            for _, hashes in _hash_ngrams(
                block["text"].filter(pc.equal(block["language"], language))
            ):
                ngrams, counts = np.unique(hashes, return_counts=True)
                yield np.full(len(ngrams), language), ngrams.view(np.int64), counts


def _build_bloom_words(ngrams: DataFrame) -> pa.Table:
    """Build the Bloom filter `bits` per `language` and 64-bit `word`, merging per-task results with a bitwise OR."""
    cells = (
        shiftright("gram", _CELL_BITS * probe).bitwiseAND((1 << _CELL_BITS) - 1)
        for probe in range(_PROBES)
    )
    probes = ngrams.select("language", explode(array(*cells)).alias("cell"))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("cell") % 64).cast("int")
    )
    return (
        probes.groupBy("language", shiftright("cell", 6).alias("word"))
        .agg(bit_or(bit).alias("bits"))
        .toArrow()
    )


def fit_language_filter(
    examples: DataFrame,
    *,
    label: str = "lang",
    text: str = "text",
    examples_per_language: int = 1000,
    most_languages: int = 512,
) -> LanguageFilter:
    """Fit a language filter on about `examples_per_language` full texts per language, sampled by text hash.

    Rows with a null label or text are ignored, and texts are deduplicated. Empty input gives a model with no languages.
    The filter is broadcast and takes 256 KB per language, so more than `most_languages` labels raise a ValueError.
    """
    spark = examples.sparkSession
    prepare_workers(spark)
    labelled = examples.select(
        column(label).cast("string").alias("label"), text_column(text).alias("text")
    ).dropna()
    # Duplicates share a hash and are sampled together, so base the sampling rate on the distinct text count.
    label_counts = labelled.groupBy("label").agg(
        count_distinct(xxhash64("text")).alias("count")
    )
    label_counts = (
        label_counts.orderBy(desc("count"), "label").limit(most_languages + 1).collect()
    )
    if len(label_counts) > most_languages:
        raise ValueError(
            f"{label} has more than {most_languages} values; raise most_languages if they are languages"
        )
    languages = tuple(row["label"] for row in label_counts)
    slices = np.zeros((-(-len(languages) // 8), 1 << _CELL_BITS), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    if not languages:
        return LanguageFilter(languages, slices, false_positive_rates)

    language_index = (array_position(lit(list(languages)), col("label")) - 1).cast(
        "int"
    )
    sampling_rate = get(
        lit([examples_per_language / row["count"] for row in label_counts]),
        language_index,
    )
    sample = labelled.filter(
        pmod(xxhash64("text"), lit(1 << 40)) < sampling_rate * (1 << 40)
    )
    sample = sample.select(language_index.alias("language"), "text").distinct()
    totals = dict(
        sample.groupBy("language").agg(F.sum(octet_length("text") + 2)).collect()
    )
    total = get(
        lit(
            [
                len(_NGRAM_ORDERS) * float(totals.get(i, 1))
                for i in range(len(label_counts))
            ]
        ),
        "language",
    )

    repartitioned = sample.repartitionByRange(
        shuffle_partitions(spark), "language", xxhash64("text")
    )
    counts = map_batches(
        repartitioned, _count_ngrams, "language int, gram long, count long"
    )
    frequencies = counts.groupBy("language", "gram").agg(
        (F.sum("count") / total).alias("share")
    )
    selected_ngrams = (
        frequencies.filter(col("share") >= _MIN_SHARE / _FOREIGN_RATIO)
        .withColumn("best", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= greatest(lit(_MIN_SHARE), col("best") / _FOREIGN_RATIO))
        .select("language", "gram")
    )
    words = _build_bloom_words(selected_ngrams)
    filters = np.zeros((len(languages), 1 << _CELL_BITS - 6), "<i8")
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    for i, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        slices[i // 8] |= bits << (i % 8)
        false_positive_rates[i] = bits.mean() ** _PROBES
    return LanguageFilter(languages, slices, false_positive_rates)


def identify_language(
    documents: DataFrame,
    model: LanguageFilter,
    *,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column `output` with the predicted `lang` of the full text and its n-gram coverage as `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language with more examples. Rows are classified independently, and empty input returns no rows.
    An existing `output` column is replaced and all other columns are preserved.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang string, score double",
    )
    return documents.withColumn(output, predict(text_column(text)))


def filter_by_language(
    documents: DataFrame,
    model: LanguageFilter,
    languages: Iterable[str] | None = None,
    *,
    least_score: float = 0.1,
    text: str = "text",
) -> DataFrame:
    """Return the rows classified as one of `languages` with a score of at least `least_score`, unchanged.

    `languages` defaults to all of the model's languages. Raises ValueError if it includes an unknown language
    or is empty, which would drop every row.
    """
    languages = list(model.languages if languages is None else languages)
    if not languages or not set(languages) <= set(model.languages):
        raise ValueError(
            f"Cannot keep the languages {languages} with a model that knows {list(model.languages)}"
        )
    prediction_col = f"_{unique_name()}"
    is_target_language = col(prediction_col)["lang"].isin(languages)
    classified = identify_language(documents, model, text=text, output=prediction_col)
    return classified.filter(
        is_target_language & (col(prediction_col)["score"] >= least_score)
    ).drop(prediction_col)
