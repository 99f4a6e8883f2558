"""Each pipeline stage removes only the content it targets. The documents and the password are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

import corpus_pipeline
from martflow.sources.storage import materialize
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [
        " ".join(corpus.generate_words(rng, rng.randint(60, 700))) for _ in range(30)
    ]
    question = " ".join(corpus.generate_words(rng, 15))
    texts = dict(enumerate(clean_texts))
    texts |= {
        40: None,
        41: "",
        42: "1234 5678",
        50: clean_texts[0],
        51: f"{clean_texts[1]} baba",
    }
    texts |= {60: f"{clean_texts[2][:200]} {question}"}
    texts |= {
        70: f"{clean_texts[3][:200]} password=hunter2hunter2 end",
        80: " ".join(corpus.generate_words(rng, 80_000)),
    }
    rows = [
        (doc_id, text, None if doc_id == 5 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    documents_df = corpus.table(spark, [*rows, rows[9]], DOCUMENTS_SCHEMA)
    corpus.table(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    columns = documents_df.columns
    remaining_ids = sorted([*texts, 9])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([40, 41, 42], [9, 50, 51], [60], [])
    ):
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            documents_df.columns == columns
            and corpus.collect_by_doc_id(documents_df, "doc_id") == remaining_ids
        )
    texts[70] = texts[70].replace("hunter2hunter2", "[REDACTED]")
    assert corpus.collect_by_doc_id(documents_df, "text") == [
        texts[doc_id] for doc_id in remaining_ids
    ]
    assert corpus.collect_by_doc_id(documents_df, "n_chars") == [
        len(texts[doc_id]) for doc_id in remaining_ids
    ]
    assert {
        piece.doc_id
        for piece in corpus_pipeline.packed(
            spark, documents_df, str(tmp_path)
        ).collect()
    } == set(remaining_ids)


def test_empty_tables_return_empty_result(spark, tmp_path):
    corpus.table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus.table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[:2] == ["doc_id", "start"]


def test_language_stage_filters_languages_and_preserves_unlabelled_corpus(spark):
    rng = random.Random(4)
    syllables = {"aa": "ba de ki lo mu", "zz": "xy qw vz jh cf"}
    labels = enumerate([*syllables] * 9)
    rows = [
        (doc_id, " ".join(corpus.generate_words(rng, 50, syllables[lang])), lang, "", 0)
        for doc_id, lang in labels
    ]
    documents_df = corpus.table(spark, rows, DOCUMENTS_SCHEMA)
    assert corpus.collect_by_doc_id(
        corpus_pipeline.known_language(spark, documents_df, "", ["zz"]), "doc_id"
    ) == list(range(1, 18, 2))
    assert (
        corpus_pipeline.known_language(
            spark, documents_df.withColumn("lang", lit(None)), ""
        ).count()
        == 18
    )
