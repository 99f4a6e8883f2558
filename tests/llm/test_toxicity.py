"""Tests for detecting toxic sentences from document-level labels. All texts and insults are synthetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, lit

from martflow.llm import queries, toxicity
from martflow.llm.text import LETTERS_AND_DIGITS, HashSet, Words
from martflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm import corpus

INSULTS = ["grumblewart", "snarfling", "Zörk"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(corpus.generate_words(rng, rng.randint(3, 9))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(4), []
    for doc_id in range(400):
        sentences = generate_sentences(rng, rng.randint(1, 12))
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [labels[0], (None, 1), (400, 0), (401, 0), (402, None), (9999, 1)]
    return fit_toxicity(
        corpus.create_documents_df(spark, texts + corpus.EDGE_CASE_TEXTS),
        corpus.table(spark, labels, LABELS_SCHEMA),
    )


def test_scores_match_reference_noisy_or(spark):
    weights = {"bad": 7.0, "meh": 2.5}
    rng = random.Random(8)
    hashes = Words(pa.array(list(weights)), LETTERS_AND_DIGITS).hashes()
    model = ToxicityModel(
        HashSet(hashes), np.array(list(weights.values()))[np.argsort(hashes)], leak=-3.0
    )

    def sigmoid(logit: float) -> float:
        return 1 / (1 + math.exp(-logit))

    def noisy_or(text: str) -> float:
        logits = (
            sum(weights.get(word, 0) for word in corpus.split_words(sentence))
            for sentence in re.split(r"[.!?\n]", text)
        )
        return 1 - (1 - sigmoid(-3)) * math.prod(
            (1 - sigmoid(logit - 6)) / (1 - sigmoid(-6)) for logit in logits
        )

    texts = [
        " ".join(rng.choices(["BAD", "meh", "ok", "ok", "ok", ".", "!", "\n"], k=size))
        for size in range(60)
    ]
    documents_df = corpus.create_documents_df(spark, texts).withColumn(
        "toxicity", lit("replaced")
    )
    results = corpus.collect_by_doc_id(score_toxicity(documents_df, model), "toxicity")
    assert [result["score"] for result in results] == pytest.approx(
        list(map(noisy_or, texts))
    )


def test_locates_toxic_sentence_at_end_of_long_document(spark, model):
    rng = random.Random(5)
    clean_text = "Été 😀! " + ". ".join(generate_sentences(rng, 3000))
    texts = [
        clean_text,
        *(
            f"{clean_text}? ba {insult.upper() if insult.isascii() else insult} de\nki lo."
            for insult in INSULTS
        ),
    ]
    clean_result, *toxic_results = corpus.collect_by_doc_id(
        score_toxicity(corpus.create_documents_df(spark, texts), model), "toxicity"
    )
    assert clean_result["score"] < 0.5 and not clean_result["sentences"]
    for text, insult, result in zip(texts[1:], INSULTS, toxic_results):
        (sentence,) = result["sentences"]
        assert (
            text[sentence["start"] : sentence["end"]].lower()
            == f"ba {insult.lower()} de"
        )
        assert result["score"] >= sentence["score"] >= 0.5


def test_sentence_scores_combine_by_noisy_or(spark, model):
    documents_df = corpus.create_documents_df(
        spark, ["", "ba snarfling", "ba snarfling. ba snarfling"]
    )
    p_clean_empty, p_clean_once, p_clean_twice = (
        1 - result["score"]
        for result in corpus.collect_by_doc_id(
            score_toxicity(documents_df, model), "toxicity"
        )
    )
    assert p_clean_twice / p_clean_empty == pytest.approx(
        (p_clean_once / p_clean_empty) ** 2, rel=1e-6
    )


def test_scores_edge_case_texts_and_duplicates(spark, model):
    documents_df = corpus.create_documents_df(spark, corpus.EDGE_CASE_TEXTS)
    scores = [
        result["score"]
        for result in corpus.collect_by_doc_id(
            score_toxicity(documents_df.union(documents_df), model), "toxicity"
        )
    ]
    assert scores[::2] == scores[1::2] and all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 1)]])
def test_insufficient_labels_produce_model_without_features(spark, labels):
    documents_df = corpus.create_documents_df(spark, ["one text", None])
    model = fit_toxicity(documents_df, corpus.table(spark, labels, LABELS_SCHEMA))
    assert not len(model.weights)
    assert all(
        0 <= result["score"] <= 1
        for result in corpus.collect_by_doc_id(
            score_toxicity(documents_df, model), "toxicity"
        )
    )
    assert score_toxicity(corpus.create_documents_df(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, sample_data):
    data_dir = sample_data.replace("sf0.01", "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_fit_converges_to_stationary_point_of_reference_likelihood():
    rng = random.Random(4)
    feature_probs = [0.8, 0.4, 0, 0]
    bags = []
    for _ in range(400):
        bag = [
            rng.sample(range(4), rng.randint(1, 2)) for _ in range(rng.randint(0, 2))
        ]
        toxic_probs = [
            0.1,
            *(max(feature_probs[feature] for feature in sentence) for sentence in bag),
        ]
        bags.append((any(rng.random() < prob for prob in toxic_probs), bag))
    training_table = pa.table(
        {
            "toxic": [toxic for toxic, _ in bags],
            "sentence": [
                [
                    sentence_id
                    for sentence_id, features in enumerate(bag)
                    for _ in features
                ]
                for _, bag in bags
            ],
            "cue": [
                [feature for features in bag for feature in features] for _, bag in bags
            ],
        }
    )
    model = toxicity._maximise_likelihood(
        training_table, HashSet(np.arange(4, dtype=np.uint64)), np.full(4, math.inf)
    )

    def compute_loss(params: np.ndarray) -> float:
        def compute_clean_prob(features: list[int]) -> float:
            return (1 + math.exp(toxicity._BIAS)) / (
                1
                + math.exp(
                    toxicity._BIAS + sum(params[feature] for feature in features)
                )
            )

        clean_probs = [
            math.prod(map(compute_clean_prob, bag)) / (1 + math.exp(params[-1]))
            for _, bag in bags
        ]
        return -sum(
            math.log(1 - prob if toxic else prob)
            for (toxic, _), prob in zip(bags, clean_probs)
        ) / len(bags)

    fitted_params = np.append(model.weights, model.leak)
    assert min(fitted_params[:2]) > max(fitted_params[2:4])
    for value, step in zip(fitted_params, 1e-5 * np.eye(5)):
        gradient = (
            compute_loss(fitted_params + step) - compute_loss(fitted_params)
        ) / 1e-5
        assert gradient > -2e-3 and (value == 0 or gradient < 2e-3)
