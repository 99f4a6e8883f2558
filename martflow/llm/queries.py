"""Queries that run the corpus operators on a data directory and return results small enough to compare and store.

The directory contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from martflow.llm import (
    alignment,
    chat,
    decontamination,
    language,
    licences,
    packing,
    secret_scan,
    top_k,
    toxicity,
)
from martflow.llm.manifest import audit_rows, write_manifest
from martflow.llm.near_duplicates import near_duplicate_groups
from martflow.llm.sketches import SimilarityConfig
from martflow.llm.style_tree import extract_main_text
from martflow.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_reputation,
    is_symbol_spam,
    classify_urls,
)
from martflow.queries.archive import read_table

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _load_sql(name: str) -> str:
    return (resources.files("martflow.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


# Reference implementations of three of the queries in plain DuckDB SQL.
BENCHMARK_CONTAMINATION_SQL = _load_sql("benchmark_contamination")
NEAR_DUPLICATE_COMPONENTS_SQL = _load_sql("near_duplicate_components")
NEAREST_VECTORS_SQL = _load_sql("nearest_vectors")


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    tokenizer_file = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.pack_documents(documents, tokenizer_file).select(
        "*", inline("pieces")
    )
    token_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return pieces.select(
        *(
            "doc_id",
            "start",
            "length",
            crc32(token_ids).alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "tier", "step_id"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into full windows of 256, 512 and 1024 tokens, in steps balanced by attention cost."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's spam reputation."""
    pages = read_table(spark, data_dir, "pages")
    reputation = host_reputation(pages, is_symbol_spam(col("html")))
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).select(
        "page_id", "url_check.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(
        documents, benchmark, window=10, list_items=False
    )
    return contamination.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    model = language.fit_language_filter(documents.filter(~col("held_out")))
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and count its toxic sentences, with a fifth of the labels held out."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity(documents, labels.filter(~is_held_out))
    return toxicity.score_toxicity(documents, model).select(
        *("doc_id", is_held_out.alias("held_out"), "toxicity.score"),
        (col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        size("toxicity.sentences").cast("long").alias("n_offending"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8, marking each group's smallest id as kept."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence names and standard licence notices in every document."""
    scanned = licences.scan_licences(
        read_table(spark, data_dir, "documents"), licences.NAMES + licences.NOTICES
    )
    matches = col("licences.matches")
    name_matches = F.filter(
        matches, lambda match: match["template"] < len(licences.NAMES)
    )

    def format_labels(licence_matches: Column) -> Column:
        return _join_with_commas(sort_array(array_distinct(licence_matches["label"])))

    return scanned.select(
        *("doc_id", "licences.n_words"),
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text selected by the loss mask."""
    formatted = chat.format_conversations(turns)
    parsed = formatted.select(
        "conv_id",
        chat.parse_turns(col("formatted")).alias("turns"),
        array_join(
            chat.extract_loss_texts(col("formatted"), col("loss_spans")), ""
        ).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(col("embedding"), 256).alias("vector")
    )
    return top_k.top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in every document: known secret patterns, and high-entropy strings in sensitive contexts."""
    scanned = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        def to_sortable_span(finding: Column) -> Column:
            span = concat_ws(
                ":", finding["kind"], finding["match_start"], finding["end"]
            ).alias("span")
            return struct(
                finding["match_start"],
                array_position(lit(list(secret_scan.KINDS)), finding["kind"]),
                span,
            )

        return _join_with_commas(
            sort_array(transform(findings, to_sortable_span))["span"]
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SHAPES
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SHAPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def manifest_digests(documents: DataFrame, documents_to_audit: DataFrame) -> DataFrame:
    """Build the manifest of `documents`, audit `documents_to_audit` against it, and hash each Merkle proof."""
    siblings = transform(
        "proof", lambda step: concat_ws("", step["left"], step["right"])
    )
    return audit_rows(write_manifest(documents), documents_to_audit).select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(concat_ws("", siblings), 256).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate that repeats across pages of the same host."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the alignment links by corpus frequency."""
    tokenizer_files = (
        _tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    stats = alignment.compute_alignment_stats(
        read_table(spark, data_dir, "documents"), *tokenizer_files
    )
    return alignment.score_links(stats, alignment.link_counts(stats)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
