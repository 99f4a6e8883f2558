"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence's score is a logistic function of its words and word stems. Scores are combined with a leaky noisy-OR:
a document is toxic if any sentence is, and a leak term covers labels that no sentence explains. Maximising the
likelihood of the document labels attributes toxicity to individual sentences, so the model also locates toxic spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from martflow.functions.names import column
from martflow.llm.tasks import map_batches, text_blocks, text_column, make_text_udf
from martflow.llm.text import (
    GOLDEN_RATIO_64,
    LETTERS_AND_DIGITS,
    LOW_BYTE_MASKS,
    HashSet,
    Words,
    sliding_uint64,
    lists_by_row,
    mix64,
)
from martflow.sources.storage import materialize

_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
_STEM_BYTES = (4, 6, 8)

# Thresholds on evidence, the log-likelihood ratio of a feature's association with the label. At the first, a feature
# is selected as a cue with an L1 penalty. At the second, it is significant even among a million words and unpenalized.
_LEAST_EVIDENCE, _CERTAIN_EVIDENCE = 4.0, 14.0
_REGULARIZATION_PENALTY = 0.3

# Log-odds of a sentence with no cues. Its hazard is subtracted so that length alone never makes a document toxic.
_BIAS = -6.0
_STEPS, _LEARNING_RATE = 200, 0.2


class _Sentences:
    """Sentence boundaries for a block of texts, with hashed words and stems as `features`."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, LETTERS_AND_DIGITS)
        sentence_ends = np.flatnonzero(
            np.frombuffer(words.raw.translate(_SENTENCE_ENDS), bool)
        )
        self.first = np.unique(
            np.append(np.searchsorted(words.starts, sentence_ends), 0)
        )
        self.row = words.row[self.first[:-1]]
        word_to_sentence = np.repeat(np.arange(len(self.row)), np.diff(self.first))
        prefixes = sliding_uint64(words.data)[words.starts]
        features = [words.hashes()]
        sentence_ids = [word_to_sentence]
        for stem_length in _STEM_BYTES:
            long_words = np.flatnonzero(words.ends - words.starts >= stem_length)
            features.append(
                mix64(
                    (prefixes[long_words] & LOW_BYTE_MASKS[stem_length])
                    * GOLDEN_RATIO_64
                )
            )
            sentence_ids.append(word_to_sentence[long_words])
        self.features = np.concatenate(features)
        self.of_feature = np.concatenate(sentence_ids)


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Compute log(1 + exp(logits)), which equals -log(1 - p) for an event with these log-odds."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logits))


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard, -log P(not toxic). Hazards are additive under a noisy-OR."""
    return _softplus(_BIAS + weight_sums) - _softplus(_BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Selected features (`cues`), their weights, and the log-odds of a toxic label no sentence explains (`leak`)."""

    cues: HashSet
    weights: np.ndarray
    leak: float

    def score(self, texts: pa.Array, threshold: float) -> tuple:
        """Return each text's toxicity score and the spans of its sentences that score at least `threshold`."""
        sentences = _Sentences(texts)
        feature_idx, cue_idx = self.cues.find(sentences.features)
        hazards = _hazards(
            np.bincount(
                sentences.of_feature[feature_idx],
                self.weights[cue_idx],
                len(sentences.row),
            )
        )
        doc_hazards = _softplus(self.leak) + np.bincount(
            sentences.row, hazards, len(texts)
        )
        scores = -np.expm1(-hazards)
        toxic_idx = np.flatnonzero(scores >= threshold)
        words = sentences.words
        rows = sentences.row[toxic_idx]
        byte_offsets = (
            words.starts[sentences.first[toxic_idx]],
            words.ends[sentences.first[toxic_idx + 1] - 1],
        )
        spans = [*words.code_points(rows, *byte_offsets), scores[toxic_idx]]
        spans_by_row = lists_by_row(
            rows,
            len(texts),
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
        )
        return -np.expm1(-doc_hazards), spans_by_row


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in text_blocks(batches, block_bytes=2 << 20):
        sentences = _Sentences(block["text"])
        features, codes = np.unique(sentences.features, return_inverse=True)
        feature_doc_keys = np.sort(
            codes * len(block) + sentences.row[sentences.of_feature]
        )
        feature_idx, rows = np.divmod(
            feature_doc_keys[np.diff(feature_doc_keys, prepend=-1) > 0], len(block)
        )
        toxic_counts = np.bincount(
            feature_idx[block["toxic"].to_numpy(zero_copy_only=False)[rows]],
            minlength=len(features),
        )
        yield features.view(np.int64), np.bincount(
            feature_idx, minlength=len(features)
        ), toxic_counts


def _select_cues(
    sample_df: DataFrame, base_rate: float, max_cues: int
) -> tuple[HashSet, np.ndarray]:
    """Return the features most strongly associated with the toxic label, and their log-likelihood ratios."""
    counts_df = map_batches(
        sample_df, _document_frequencies, "feature long, documents long, toxic long"
    )
    doc_count = col("documents")
    toxic_count = col("toxic")
    evidence = sum(
        when(observed > 0, observed * log(observed / (doc_count * rate))).otherwise(0)
        for observed, rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    top_features = (
        counts_df.groupBy("feature")
        .agg(F.sum(doc_count).alias("documents"), F.sum(toxic_count).alias("toxic"))
        .filter(
            (toxic_count >= 2)
            & (toxic_count > doc_count * base_rate)
            & (evidence >= _LEAST_EVIDENCE)
        )
        .select("feature", evidence.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    return HashSet(features), top_features["evidence"].to_numpy()[np.argsort(features)]


def _build_cue_bags(sample_df: DataFrame, cues: HashSet) -> DataFrame:
    """Convert each example to a labelled bag of cue occurrences, each with its `sentence` index."""

    def extract_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for block in text_blocks(batches):
            sentences = _Sentences(block["text"])
            feature_idx, cue_idx = cues.find(sentences.features)
            order = np.argsort(sentences.of_feature[feature_idx], kind="stable")
            sentence_idx = sentences.of_feature[feature_idx][order]
            rows, columns = sentences.row[sentence_idx], (sentence_idx, cue_idx[order])
            yield block["draw"], block["toxic"], *(
                lists_by_row(rows, len(block), values) for values in columns
            )

    return map_batches(
        sample_df,
        extract_cues,
        "draw long, toxic boolean, sentence array<int>, cue array<int>",
    )


def _maximise_likelihood(
    bags: pa.Table, cues: HashSet, evidence: np.ndarray
) -> ToxicityModel:
    """Fit non-negative cue weights and the leak term with the Adam optimizer."""
    is_toxic = bags["toxic"].to_numpy()
    cue_lists = bags["cue"].combine_chunks()
    cue_idx = cue_lists.flatten().to_numpy()
    bag_idx = cue_lists.value_parent_indices().to_numpy()
    local_sentence_idx = bags["sentence"].combine_chunks().flatten().to_numpy()
    is_new_sentence = (np.diff(bag_idx, prepend=-1) != 0) | (
        np.diff(local_sentence_idx, prepend=-1) != 0
    )
    sentence_idx = np.cumsum(is_new_sentence) - 1
    sentence_to_bag = bag_idx[is_new_sentence]
    penalties = _REGULARIZATION_PENALTY * (evidence < _CERTAIN_EVIDENCE)

    params = np.append(np.zeros(len(penalties)), _BIAS)
    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        weight_sums = np.bincount(sentence_idx, params[cue_idx], len(sentence_to_bag))
        leak = params[-1]
        doc_hazards = _softplus(leak) + np.bincount(
            sentence_to_bag, _hazards(weight_sums), len(is_toxic)
        )
        grad_hazards = np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        grad_sums = grad_hazards[sentence_to_bag] * _sigmoid(_BIAS + weight_sums)
        gradient = np.append(
            np.bincount(cue_idx, grad_sums[sentence_idx], len(penalties)) + penalties,
            grad_hazards.sum() * _sigmoid(leak),
        )
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.9 * exp_avg_sq + 0.1 * gradient**2
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / _STEPS))
        params -= (
            learning_rate * exp_avg / np.sqrt((1 - 0.9**step) * exp_avg_sq + 1e-30)
        )
        params[:-1] = np.clip(params[:-1], 0, -2 * _BIAS)
    return ToxicityModel(cues, params[:-1], float(params[-1]))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    max_cues: int = 2_000,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_examples` labelled documents, sampled by id hash.

    Spark selects up to `max_cues` words and stems and extracts their occurrences. Only those are collected to the
    driver for fitting, and examples are downsampled if needed to collect about `max_occurrences` at most.

    Null labels, null ids and labels with no matching document are ignored. Null text is treated as empty. Texts and
    labels are deduplicated, counting as toxic if any duplicate is. The model has no cues unless both classes occur.
    """
    labels_df = labels.select(
        column(id_column).alias("id"), column(label).cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels_df = materialize(
        labels_df.distinct().orderBy(xxhash64("id"), "id", "toxic").limit(max_examples)
    )
    texts_df = documents.select(
        column(id_column).alias("id"),
        coalesce(text_column(text), lit("")).alias("text"),
    )
    sample_df = materialize(
        texts_df.join(broadcast(sampled_labels_df), "id")
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"))
        .withColumn("draw", pmod(xxhash64("text"), lit(1 << 40)))
    )
    num_examples, num_toxic = sample_df.agg(count("*"), count_if("toxic")).first()
    if num_toxic in (0, num_examples):
        smoothed_odds = (num_toxic + 0.1) / (num_examples - num_toxic + 0.9)
        return ToxicityModel(
            HashSet(np.empty(0, np.uint64)), np.empty(0), float(np.log(smoothed_odds))
        )
    cues, evidence = _select_cues(sample_df, num_toxic / num_examples, max_cues)
    bags_df = materialize(_build_cue_bags(sample_df, cues))
    sample_fraction = max_occurrences / max(
        bags_df.agg(F.sum(size("cue"))).first()[0], 1
    )
    collected_bags = (
        bags_df.filter(col("draw") < sample_fraction * (1 << 40))
        .toArrow()
        .sort_by("draw")
    )
    return _maximise_likelihood(collected_bags, cues, evidence)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a struct column `output` with the document's `score` and the `sentences` that score at least `threshold`.

    Sentences end at `.`, `!`, `?` or a newline. Each has `start` and `end` character offsets (zero-based, end
    exclusive) and a `score`. Null or empty text has no sentences and gets the model's leak probability. Rows are scored
    independently, and empty input gives empty output. An existing `output` column is replaced; all others are kept.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    output_schema = (
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    score_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.score(texts, threshold),
        output_schema,
    )
    return documents.withColumn(output, score_udf(text_column(text)))
