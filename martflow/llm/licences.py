"""Licence notice detection with a positional index of rare words, using only native Spark expressions.

Template words are ranked by inverse document frequency in the corpus. Each template is indexed by its few rarest
words (anchors) and their offsets. When a text contains an anchor, the postings give candidate templates and start
positions. A candidate is reported if enough of the template's other anchors occur at their relative positions and
all its required key phrases are present. The index is embedded in the query plan, so matching needs no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    contains,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martflow.functions.names import column
from martflow.sources.storage import unique_name

_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_ANCHORS, _QUORUM = 4, 2
_SLACK = 8


def _split(text: str) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())


@dataclass(frozen=True)
class Template:
    """A licence notice template. Without `key_phrases`, the wording must match word for word.

    With `key_phrases`, other words may differ and a few may be inserted, as long as every key phrase is present.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Common names of licence families.
NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Distinctive sentences from the official text of standard licence notices.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("redistribution and use", "binary forms", "are permitted"),
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    *(
        Template(
            label,
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
            (name, f"version {version}"),
        )
        for label, name, version in (
            ("agpl-3.0", "GNU Affero General Public License", "3"),
            ("gpl-2.0", "GNU General Public License", "2"),
            ("gpl-3.0", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3.0", "GNU Lesser General Public License", "3"),
        )
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("permission to use", "with or without fee"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)


def _words(text: str) -> Column:
    """Tokenize into lowercase words, masking the Kelvin sign, the only non-ASCII character with an ASCII lowercase."""
    raw_text = coalesce(column(text).cast("string"), lit(""))
    sanitized = replace(
        raw_text, lit("\N{KELVIN SIGN}"), lit("\N{LATIN SMALL LETTER KRA}")
    )
    return regexp_extract_all(F.lower(sanitized), lit(_WORD), 0)


def _word_array(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def document_frequencies(
    documents: DataFrame, templates: Sequence[Template], text: str = "text"
) -> dict[str, int]:
    """Count the documents containing each template word. Words that never occur are omitted."""
    vocabulary = sorted(
        {word for template in templates for word in _split(template.wording)}
    )
    matched_word = explode(array_intersect(_words(text), _word_array(vocabulary)))
    return dict(
        documents.select(matched_word.alias("word")).groupBy("word").count().collect()
    )


def _build_template_index(
    templates: Sequence[Template], frequencies: Mapping[str, int]
) -> tuple[Column, dict[str, list]]:
    """Return the templates as an array of structs, and the (template index, offset) postings of each indexed word."""
    entries, postings = [], defaultdict(list)
    for template_id, template in enumerate(templates):
        words, is_exact = _split(template.wording), not template.key_phrases
        if not words:
            raise ValueError(f"The template for {template.label} has no words")
        anchors = sorted(
            range(len(words)),
            key=lambda pos: (frequencies.get(words[pos], 0), -len(words[pos]), pos),
        )
        anchors = anchors[:_ANCHORS]
        quorum = len(anchors) if is_exact else min(_QUORUM, len(anchors))
        # Prefix filtering: any set of `quorum` anchors includes one from this prefix, so only the prefix is indexed.
        for offset in anchors[: len(anchors) - quorum + 1]:
            postings[words[offset]].append((template_id, offset))
        phrases = [
            f" {' '.join(_split(phrase))} "
            for phrase in template.key_phrases or [template.wording]
        ]
        fields = {
            "label": template.label,
            "anchors": anchors,
            "quorum": quorum,
            "phrases": phrases,
        }
        fields["slack"] = 0 if is_exact else _SLACK
        entries.append(
            struct(
                _word_array(words).alias("words"),
                *(lit(v).alias(k) for k, v in fields.items()),
            )
        )
    return array(*entries), postings


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _match_templates(
    words: Column, templates: Sequence[Template], frequencies: Mapping[str, int]
) -> Column:
    template_array, postings = _build_template_index(templates, frequencies)
    n_templates = len(templates)

    # Encode each candidate as one integer, start * n_templates + template_id, to allow hash-based deduplication.
    deltas = map_from_arrays(
        _word_array(list(postings)),
        array(
            *(
                lit([i - offset * n_templates for i, offset in entries])
                for entries in postings.values()
            )
        ),
    )
    positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(list(postings)), pos))
    )
    candidate_ids = transform(
        positions,
        lambda pos: transform(
            deltas[words[pos]], lambda delta: pos.cast("long") * n_templates + delta
        ),
    )

    def verify_candidate(candidate: Column) -> Column:
        template_id = pmod(candidate, lit(n_templates)).cast("int")
        start = ((candidate - template_id) / n_templates).cast("int")
        template = template_array[template_id]
        hits = F.filter(
            template["anchors"],
            lambda pos: get(words, start + pos) == template["words"][pos],
        )
        lower = greatest(start - template["slack"], lit(0))
        upper = start + size(template["words"]) + template["slack"]

        def build_match(window: Column) -> Column:
            passage = concat(lit(" "), array_join(window, " "), lit(" "))
            score = size(array_intersect(template["words"], window)) / size(
                array_distinct(template["words"])
            )
            return when(
                forall(template["phrases"], lambda phrase: contains(passage, phrase)),
                struct(
                    greatest(start, lit(0)).cast("long").alias("start"),
                    template_id.alias("template"),
                    template["label"].alias("label"),
                    score.alias("score"),
                ),
            )

        return when(
            size(hits) >= template["quorum"],
            _let(F.slice(words, lower + 1, upper - lower), build_match),
        )

    candidates = when(
        arrays_overlap(words, _word_array(list(postings))),
        array_distinct(flatten(candidate_ids)),
    )
    return sort_array(
        array_compact(transform(coalesce(candidates, array()), verify_candidate))
    )


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    *,
    frequencies: Mapping[str, int] | None = None,
    text: str = "text",
    output: str = "licences",
) -> DataFrame:
    """Add a struct column `output` with `n_words` and the licence `matches`, sorted by `start` (0-based word offset).

    Each match also has its `template` index, `label` and `score`, the fraction of the template's words present.
    Words are case-insensitive runs of letters, digits and non-ASCII characters. Matches may overlap, and every
    occurrence of an exact-match template is reported. Pass precomputed `frequencies` to skip the counting pass.

    Null or empty text has no words and no matches. Rows are scanned independently, so duplicates are preserved
    and empty input returns no rows. An existing `output` column is replaced and all other columns are preserved.
    """
    if not templates:
        raise ValueError("At least one template is needed")
    if frequencies is None:
        frequencies = document_frequencies(documents, templates, text)

    def scan_words(words: Column) -> Column:
        matches = _match_templates(words, templates, frequencies)
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    # Wrap the scan in a generator (explode) so it runs once per row, regardless of downstream projections or filters.
    result_col = f"_{unique_name()}"
    scanned = documents.withColumn(
        result_col, explode(transform(array(_words(text)), scan_words))
    )
    return scanned.withColumn(output, col(result_col)).drop(result_col)
