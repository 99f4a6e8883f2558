"""Every occurrence of a licence name is detected, and notices match only when their key phrases are present."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from martflow.llm import queries
from martflow.llm.licences import NAMES, NOTICES, document_frequencies, scan_licences
from tests.llm import corpus


def plain_places(text: str | None) -> list[tuple[int, str]]:
    words = corpus.split_words(text)
    phrases = {name.label: corpus.split_words(name.wording) for name in NAMES}
    return [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    ]


def test_name_detection_matches_brute_force(spark):
    rng = random.Random(7)
    fragments = (
        "GNU general public|License|license|apache|CC|by|MIT|mİt|licenseé|x".split("|")
    )
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -\n_")
            for _ in range(rng.randint(0, 25))
        )
        for _ in range(300)
    ]
    texts += [*corpus.EDGE_CASE_TEXTS, "cc by " * 20_000, "license", "by"]
    results = corpus.collect_by_doc_id(
        scan_licences(corpus.create_documents_df(spark, texts), NAMES), "licences"
    )
    assert [result["n_words"] for result in results] == [
        len(corpus.split_words(text)) for text in texts
    ]
    actual_matches = [
        [(match["start"], match["label"]) for match in result["matches"]]
        for result in results
    ]
    assert actual_matches == list(map(plain_places, texts))


def test_notice_detection_tolerates_edits_but_requires_key_phrases(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    terms = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; "
    terms += "either version 3"
    texts = [
        f"# Copyright\n# {grant}",
        grant.replace("any person", "every single human"),
        grant.replace("free of charge", "for a fee"),
        terms.format(""),
        terms.format("Lesser "),
        " ".join(reversed(grant.split())),
    ]
    results = corpus.collect_by_doc_id(
        scan_licences(corpus.create_documents_df(spark, texts), NOTICES), "licences"
    )
    labels = [{match["label"] for match in result["matches"]} for result in results]
    assert labels == [{"mit"}, {"mit"}, set(), {"gpl-3.0"}, {"lgpl-3.0"}, set()]
    assert (
        results[0]["matches"][0]["score"] == 1 > results[1]["matches"][0]["score"] > 0.8
    )


def test_notice_detection_matches_brute_force(spark):
    rng = random.Random(9)
    notices = [notice for notice in NOTICES if notice.key_phrases]
    templates = [corpus.split_words(notice.wording) for notice in notices]
    frequencies = {word: rng.random() for template in templates for word in template}

    def find_reference_matches(words: list[str]) -> list[tuple[int, int]]:
        matches = []
        for template_index, (notice, template) in enumerate(zip(notices, templates)):
            rarest_offsets = sorted(
                range(len(template)), key=lambda i: frequencies[template[i]]
            )[:4]
            phrases = [
                f" {' '.join(corpus.split_words(phrase))} "
                for phrase in notice.key_phrases
            ]
            for start in range(-len(template), len(words)):
                n_matched = sum(
                    0 <= start + i < len(words) and words[start + i] == template[i]
                    for i in rarest_offsets
                )
                context = f" {' '.join(words[max(start - 8, 0) : start + len(template) + 8])} "
                if n_matched >= 2 and all(phrase in context for phrase in phrases):
                    matches.append((max(start, 0), template_index))
        return sorted(matches)

    def perturb_word(word: str) -> str:
        return rng.choices([word, "", "other", f"{word} more"], [30, 1, 1, 1])[0]

    texts = [
        " ".join(
            perturb_word(word)
            for template in rng.choices(templates, k=3)
            for word in template
        )
        for _ in range(80)
    ]
    documents_df = corpus.create_documents_df(spark, texts).withColumn(
        "licences", lit("replaced")
    )
    results = corpus.collect_by_doc_id(
        scan_licences(documents_df, notices, frequencies=frequencies), "licences"
    )
    actual_matches = [
        [(match["start"], match["template"]) for match in result["matches"]]
        for result in results
    ]
    assert (
        actual_matches == [find_reference_matches(text.split()) for text in texts]
        and sum(map(len, actual_matches)) > 80
    )


def test_document_frequencies_include_duplicate_rows(spark):
    documents_df = corpus.create_documents_df(spark, ["by by CC", "By", None])
    assert document_frequencies(documents_df.union(documents_df), NAMES) == {
        "by": 4,
        "cc": 2,
    }
    assert scan_licences(corpus.create_documents_df(spark, [])).isEmpty()


def test_query_reports_names_without_python_udfs_or_shuffle(spark, sample_data):
    texts = dict(
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.document_licences(spark, sample_data)
    for row in result_df.collect():
        expected_matches = plain_places(texts[row.doc_id])
        starts = [start for start, _ in expected_matches]
        labels = {label for _, label in expected_matches}
        assert row.n_base == len(expected_matches)
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
