"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized as Parquet
on shared storage and read back, so losing an executor only reruns tasks of the current stage. The stage's input and
intermediate tables are deleted as soon as its result is written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martflow.llm.decontamination import decontaminate
from martflow.llm.language import fit_language_filter, filter_by_language
from martflow.llm.near_duplicates import drop_near_duplicates
from martflow.llm.queries import packed_pieces
from martflow.llm.secret_scan import redact_secrets
from martflow.llm.sketches import SimilarityConfig
from martflow.queries.archive import read_table
from martflow.sources.storage import materialize_result

log = logging.getLogger(__name__)


def known_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
    least_score: float = 0.1,
) -> DataFrame:
    """Keep documents whose detected language is in `languages` (default: all learned from the labelled documents).

    Filtering uses the prediction, not the document's own label. Null texts and texts without letters are dropped;
    duplicates are kept. If no document is labelled, detection is impossible: all documents are kept with a warning,
    and passing `languages` raises an error.
    """
    model = fit_language_filter(docs)
    if languages is None and not model.languages:
        log.warning(
            "No document has both a text and a language label, so none is filtered by language"
        )
        return docs
    return filter_by_language(docs, model, languages, least_score=least_score)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (5-word shingles, 0.8 similarity), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents", window=10
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars`. Null texts and duplicates are kept."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk. Null text is treated as empty."""
    return packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
