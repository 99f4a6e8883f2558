"""Language identification classifies held-out texts correctly. The languages are synthetic."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from martflow.llm import queries
from martflow.llm.language import (
    LanguageFilter,
    fit_language_filter,
    identify_language,
    filter_by_language,
)
from tests.llm import corpus

# Ten languages require two Bloom filter slices.
SYLLABLES = {
    f"l{i}": " ".join(
        random.Random(i).sample(
            [c + v for c in "bdfgklmnprstzжλ" for v in "aeiouéя"], 14
        )
    )
    for i in range(10)
}
LABELLED_SCHEMA = "lang string, text string"


def generate_sentence(seed: int, language: str, n_words: int = 40) -> str:
    return " ".join(
        corpus.generate_words(random.Random(seed), n_words, SYLLABLES[language])
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageFilter:
    rows = [
        (language, generate_sentence(seed, language))
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [
        (None, generate_sentence(0, "l1")),
        ("l2", None),
        *(("l3", text) for text in corpus.EDGE_CASE_TEXTS[:7]),
    ]
    return fit_language_filter(
        corpus.table(spark, rows, LABELLED_SCHEMA), examples_per_language=40
    )


def test_identifies_language_of_held_out_texts(spark, model):
    expected = [language for language in SYLLABLES for _ in range(10)]
    texts = [
        generate_sentence(1000 + seed, language, 12).upper()
        for seed, language in enumerate(expected)
    ]
    predictions = corpus.collect_by_doc_id(
        identify_language(corpus.create_documents_df(spark, texts), model), "language"
    )
    assert [prediction["lang"] for prediction in predictions] == expected


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [
        (language, generate_sentence(seed, language))
        for language in ("l0", "l1")
        for seed in range(60)
    ]
    baseline, with_duplicates = (
        fit_language_filter(
            corpus.table(spark, rows + duplicates, LABELLED_SCHEMA),
            examples_per_language=40,
        )
        for duplicates in ([], rows[:1] * 6000)
    )
    assert with_duplicates.languages == baseline.languages and np.array_equal(
        with_duplicates.slices, baseline.slices
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = (
        f"{generate_sentence(1, 'l0', 3000)} {generate_sentence(2, 'l9', 9000)}"
    )
    single = model.predict(pa.array([mixed_text]))
    batched = model.predict(pa.array(["a", mixed_text, None, "b"]))
    assert single[0][0] == batched[0][1] == "l9" and single[1][0] == batched[1][1]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = corpus.collect_by_doc_id(
        identify_language(
            corpus.create_documents_df(spark, corpus.EDGE_CASE_TEXTS), model
        ),
        "language",
    )
    for text, prediction in zip(corpus.EDGE_CASE_TEXTS, predictions):
        assert (
            prediction["lang"]
            in (SYLLABLES if any(map(str.isalpha, text or "")) else ["und"])
            and 0 <= prediction["score"] <= 1
        )


def test_coverage_corrects_for_false_positives_in_saturated_filter():
    bits = (np.random.default_rng(0).random(1 << 21) < 0.8).astype(np.uint8)
    noise_model = LanguageFilter(("noise",), bits[None, :], np.array([0.8**3]))
    assert (
        noise_model.coverage(pa.array([generate_sentence(5, "l0", 3000)]))[0, 0] < 0.1
    )


def test_filter_keeps_known_languages_and_preserves_duplicates(spark, model):
    documents_df = corpus.create_documents_df(
        spark,
        [
            generate_sentence(7, "l1"),
            generate_sentence(8, "l2"),
            "qqxw wxqq xxqw",
            None,
            "42",
        ],
    )
    assert corpus.collect_by_doc_id(
        filter_by_language(documents_df.union(documents_df), model), "doc_id"
    ) == [0, 0, 1, 1]
    assert corpus.collect_by_doc_id(
        filter_by_language(documents_df, model, ["l2"]), "doc_id"
    ) == [1]


def test_empty_training_set_or_documents(spark, model):
    empty_model = fit_language_filter(corpus.table(spark, [], LABELLED_SCHEMA))
    predictions = corpus.collect_by_doc_id(
        identify_language(corpus.create_documents_df(spark, ["word"]), empty_model),
        "language",
    )
    assert predictions == [{"lang": "und", "score": 0}]
    assert identify_language(corpus.create_documents_df(spark, []), model).isEmpty()


def test_coverage_matches_exact_ngram_sets(spark):
    def extract_ngrams(text: str) -> list[bytes]:
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        return [
            normalized[start : start + order]
            for order in (3, 5, 8)
            for start in range(len(normalized) - order + 1)
        ]

    examples = {"one": "abc abd, bad cab " * 3, "two": "xyz zyx yzzy ж"}
    model = fit_language_filter(
        corpus.table(spark, list(examples.items()), LABELLED_SCHEMA)
    )
    texts = ["abc xyz bad", "CAB abd!", "ж zyx qq", "abc xyz " * 30_000]
    ngram_sets = [
        set(extract_ngrams(examples[language])) for language in model.languages
    ]
    expected = [
        [
            np.mean([ngram in ngrams for ngram in extract_ngrams(text)])
            for ngrams in ngram_sets
        ]
        for text in texts
    ]
    assert model.coverage(pa.array(texts)) == pytest.approx(np.array(expected))
    assert model.predict(pa.array(["qqq"]))[0].tolist() == ["one"]


def test_memory_is_bounded_for_large_text(model):
    text = pa.array([generate_sentence(3, "l4", 1000) * 1500])
    tracemalloc.start()
    assert model.predict(text)[0][0] == "l4"
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.nbytes > 10e6 and peak_bytes < 12 * text.nbytes


def test_rejects_too_many_languages_unknown_language_and_empty_model(spark, model):
    labelled_df = corpus.table(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="most_languages"):
        fit_language_filter(labelled_df, most_languages=1)
    with pytest.raises(ValueError, match="Cannot keep"):
        filter_by_language(labelled_df, model, ["l1", "unheard of"])
    with pytest.raises(ValueError, match="Cannot keep"):
        filter_by_language(labelled_df, fit_language_filter(labelled_df.limit(0)))


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    ground_truth_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, sample_data)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )
