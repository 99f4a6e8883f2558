"""Detect secrets in text, using regexes for known formats and a compression-based novelty score for the rest.

A candidate is a long token at or shortly after a sensitive keyword, or any password value of eight characters or more.
Zstandard, primed with a dictionary of the corpus's common identifiers, compresses the surrounding text with and
without the candidate. Identifiers and phrases reuse substrings from the dictionary or the surrounding code, so they
add few bytes. A random key adds nearly one byte per character and is reported. A secret may have several parts, such
as the lines of a private key or the segments of a signed token, so a token directly following a candidate is also a
candidate. Texts are scanned within their partitions and never shuffled.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from martflow.llm.tasks import (
    map_batches,
    replace_spans,
    text_blocks,
    text_column,
    make_text_udf,
)
from martflow.llm.text import utf8_bytes
from martflow.sources.storage import unique_name

# Known secret formats: a regex whose last group captures the secret, and that group's minimum length.
SHAPES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"
KINDS = (*SHAPES, NOVEL)

# Keywords indicating that a secret may follow.
_SENSITIVE_KEYWORDS = r"(?i:auth|bearer|credential|key|passphrase|passw|private|pwd|secret|signature|token)"

# Identifier parts that are common near credentials, for corpora with little code.
_CODE_WORDS = """access account admin application authentication authorization basic bearer cache callback client config
configuration connection context create credentials current data database default description development environment
example expiration expires factory field file from generate handler header here identifier index invalid key length
local manager management message method name number object options parameter password path placeholder private
production property provider public refresh replace request required response secret server service session settings
signature storage store string test token type update user username validation value variable with your"""

_SHAPE_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SHAPES.items()
}
_SENSITIVE_WORD = re.compile(_SENSITIVE_KEYWORDS, re.ASCII)
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_SENSITIVE_PREFIX = re.compile(rf"{_SENSITIVE_KEYWORDS}[A-Za-z]{{0,3}}[_-]", re.ASCII)

# A password in an assignment or a URL. It may be short and contain symbols, but not quotes or brackets.
_URL_USER = r"://[\w.%+-]+:"
_PASSWORD_NAME = (
    r"""(?i:api_?key|passphrase|passwd|password|pwd|secret|token)["']? *[:=] *["']?"""
)
_PASSWORD_CHARS = r"\w!#$%&*+=?^|~-"
_PASSWORD = re.compile(
    rf"{_PASSWORD_NAME}([.:/@{_PASSWORD_CHARS}]{{7,}}[/@{_PASSWORD_CHARS}])|{_URL_USER}([.:{_PASSWORD_CHARS}]{{8,}})@",
    re.A,
)
_PREFILTER_PATTERN = "|".join(
    [_SENSITIVE_KEYWORDS, _URL_USER, *(pattern for pattern, _ in SHAPES.values())]
)
_LETTERS_ONLY = bytes(
    byte if chr(byte) in string.ascii_letters else ord(" ") for byte in range(256)
)

# Separators between the parts of one secret, and segments or lines that are too short to score.
_TOKEN_SEPARATOR = re.compile(r"(?:\.[\w+/-]{1,15}={0,2}(?=\.))*+[.\s]*+", re.ASCII)
_SHORT_PART = re.compile(
    r"""\.([\w+/-]{1,15}={0,2})(?![\w+/-])|[ \t]*+[\r\n]\s*+([\w+/-]{1,15}={0,2}|==?)(?= *(?:[\r\n"']|$))""",
    re.ASCII,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]")
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z_-]+|[A-Z_-]+")

# The BEGIN line of an ASCII-armoured private key, and the body between it and the END line.
_PRIVATE_KEY_HEADER = re.compile(
    r"-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
)
_PRIVATE_KEY_BLOCK = re.compile(
    rf"{_PRIVATE_KEY_HEADER.pattern}\s*+((?:(?!-----(?:BEGIN|END) ).)*+)-----END ",
    re.DOTALL,
)

# Window sizes in characters: the keyword lookback before a candidate, and the context on each side of it.
_REACH, _CONTEXT = 40, 512
_MIN_NOVELTY = 0.7
_MAX_WORD_LENGTH = 20
_CANDIDATES = rf"{_SENSITIVE_KEYWORDS}(?s:.){{0,{_REACH}}}{_TOKEN.pattern}(?:[.\s]+{_TOKEN.pattern})*|{_PASSWORD.pattern}"

# To be reported, a word-like token must cost this many more bits per bigram than a uniformly random letter does.
_MIN_MISSPELLING_SCORE = 0.2

_Span = tuple[int, int]


def _count_identifiers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in text_blocks(batches, block_bytes=2 << 20):
        data, offsets = utf8_bytes(
            pc.replace_substring_regex(block["text"], _CANDIDATES, " ")
        )
        letters = pa.LargeStringArray.from_buffers(
            len(block),
            pa.py_buffer(offsets),
            pa.py_buffer(data.translate(_LETTERS_ONLY)),
        )
        counts = pc.value_counts(pc.ascii_split_whitespace(letters).flatten())
        counts = counts.filter(
            pc.match_substring_regex(
                counts.field("values"), f"^[A-Z]?[a-z]{{3,{_MAX_WORD_LENGTH}}}$"
            )
        )
        yield counts.field("values"), counts.field("counts")


def build_identifier_dictionary(
    documents: DataFrame, *, text: str = "text", size: int = 4096
) -> bytes:
    """Build a compression dictionary from the corpus's `size` most frequent words and identifier parts.

    Common code terms are appended. Only short lowercase or title-case runs of letters are counted. Candidates are
    excluded so that even a widely copied key cannot enter the dictionary and lower its own novelty score.
    """
    counts = map_batches(
        documents.select(text_column(text).alias("text")),
        _count_identifiers,
        "word string, n long",
    )
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "word")
        .limit(size)
        .collect()
    )
    code_words = _CODE_WORDS.split()
    case_variants = (
        "_".join(code_words),
        "_".join(code_words).upper(),
        "-".join(code_words),
        "".join(map(str.title, code_words)),
    )
    return " ".join(
        [*(row["word"] for row in reversed(top_words)), *case_variants]
    ).encode()


class _Scanner:
    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            16,
            source_size=4 * _CONTEXT,
            dict_size=len(dictionary),
            min_match=3,
            write_content_size=False,
        )
        self._compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        ).compress
        self._dictionary = dictionary

    @functools.cached_property
    def _pair_bits(self) -> np.ndarray:
        """Cost in bits of each letter bigram, estimated from the dictionary, relative to a uniformly random letter."""
        counts = np.zeros((26, 26))
        np.add.at(
            counts,
            _letter_bigrams(
                " ".join(set(_WORD.findall(self._dictionary.decode("latin-1").lower())))
            ),
            1,
        )
        # Smooth sparse counts with a prior that favours common letters and vowel/consonant alternation.
        is_vowel = np.array([letter in "aeiouy" for letter in string.ascii_lowercase])
        prior = (
            np.where(
                is_vowel[:, None] == is_vowel,
                counts[is_vowel[:, None] == is_vowel].sum(),
                counts.sum(),
            )
            + 1
        )
        prior = prior * (counts.sum(axis=0) + 2)
        counts += 40 * prior / prior.sum(axis=1, keepdims=True)
        return -np.log2(26 * counts / counts.sum(axis=1, keepdims=True))

    def is_novel(self, token: str, novelty: float) -> bool:
        """Return whether the token looks random enough to report.

        Rare words compress no better than random letters, so word-like tokens must also have unlikely bigrams.
        """
        if novelty < _novelty_threshold(token):
            return False
        if not _is_wordlike(token):
            return True
        bigram_costs = self._pair_bits[_letter_bigrams(token)]
        return bigram_costs.sum() > _MIN_MISSPELLING_SCORE * len(bigram_costs)

    def novelty(self, candidate: str, context: str) -> float:
        """Return the number of compressed bytes the candidate adds to its context, per character."""
        context_bytes = context.encode()
        return (
            len(self._compress(context_bytes + candidate.encode()))
            - len(self._compress(context_bytes))
        ) / len(candidate)

    def findings(self, text: str) -> list[tuple[str, int, int, float | None, int]]:
        results = [
            (kind, *match.span(1), None, match.start())
            for kind, (pattern, min_length) in _SHAPE_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end, *_ in results:
            covered[start:end] = True
        # Treat escaped line breaks, as in JSON, as real ones. The padding preserves character offsets.
        text = text.replace("\\n", " \n").replace("\\r", " \r")
        chains = _find_candidate_chains(text)
        key_bodies = _find_private_key_bodies(text)
        password_spans = [
            match.span(match.lastindex) for match in _PASSWORD.finditer(text)
        ]
        # Mask all candidates out of the context so that a repeated key cannot compress against its own copy.
        masked_chars = list(text) if chains or key_bodies or password_spans else []
        for start, end in itertools.chain(key_bodies, password_spans, *chains):
            masked_chars[start:end] = " " * (end - start)

        @functools.cache
        def score_span(start: int, end: int) -> float:
            context = "".join(
                masked_chars[end : end + _CONTEXT]
                + masked_chars[max(start - _CONTEXT, 0) : start]
            )
            return self.novelty(text[start:end], context)

        def is_secret(start: int, end: int) -> bool:
            return covered[start:end].all() or self.is_novel(
                text[start:end], score_span(start, end)
            )

        secret_spans = [
            body
            for body in key_bodies
            if any(is_secret(*line.span()) for line in _TOKEN.finditer(text, *body))
        ]
        secret_spans += [span for span in password_spans if is_secret(*span)]
        chain_spans = (
            span
            for chain in chains
            for span in _extract_secret_spans(text, chain, is_secret)
        )
        for start, end in _merge_overlapping_spans([*secret_spans, *chain_spans]):
            if not covered[start:end].all():
                results.append((NOVEL, start, end, score_span(start, end), start))
        return sorted(
            results, key=lambda finding: (finding[1], KINDS.index(finding[0]))
        )


def _find_candidate_chains(text: str) -> list[list[_Span]]:
    """Return chains of candidate spans that start in a sensitive context and are separated by dots or whitespace."""
    chains, prev_end = [], None
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        if prev_end is not None and _TOKEN_SEPARATOR.fullmatch(text, prev_end, start):
            chains[-1].append((start, end))
        elif _has_sensitive_context(text, start) or _SENSITIVE_PREFIX.search(
            text, start, min(start + _REACH, end)
        ):
            chains.append([(start, end)])
        else:
            end = None
        prev_end = end
    return chains


def _has_sensitive_context(text: str, start: int) -> bool:
    """Return whether a sensitive keyword or a private key's BEGIN line appears shortly before `start`.

    The BEGIN line gets a longer lookback because header fields may follow it.
    """
    keyword_match = _SENSITIVE_WORD.search(text, max(start - _REACH, 0), start)
    return bool(
        keyword_match
        or _PRIVATE_KEY_HEADER.search(text, max(start - _CONTEXT, 0), start)
    )


def _find_private_key_bodies(text: str) -> list[_Span]:
    """Return the body spans of ASCII-armoured private keys.

    A body must consist mostly of long tokens, which excludes prose that only mentions the BEGIN and END lines.
    """
    return [
        (block.start(1), block.start(1) + len(block[1].rstrip()))
        for block in _PRIVATE_KEY_BLOCK.finditer(text)
        if 2 * sum(map(len, _TOKEN.findall(block[1]))) > len("".join(block[1].split()))
    ]


def _extract_secret_spans(
    text: str, chain: list[_Span], is_secret: Callable[[int, int], bool]
) -> Iterator[_Span]:
    """If a chain contains a secret, yield its spans and any short segments or lines that follow them.

    Only word-like, non-secret spans are skipped, because part of a key (such as padding) may compress well.
    """
    secret_flags = [is_secret(*span) for span in chain]
    if not any(secret_flags):
        return
    for (start, end), is_flagged, next_span in itertools.zip_longest(
        chain, secret_flags, chain[1:]
    ):
        if is_flagged or not _is_wordlike(text[start:end]):
            yield start, end
            while match := _SHORT_PART.match(text, end):
                segment = match[match.lastindex]
                is_interior = next_span and match[1]
                if not is_interior and (
                    _PLAIN_WORD.fullmatch(segment)
                    or ("=" not in segment and _is_wordlike(segment))
                ):
                    break
                yield match.span(match.lastindex)
                if match[2]:
                    break
                end = match.end()


def _merge_overlapping_spans(spans: Iterable[_Span]) -> list[_Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _is_wordlike(token: str) -> bool:
    """Return whether the token looks like a sequence of words, each either title-case or short and single-case."""
    words = _WORD.findall(token)
    if any(len(word) > _MAX_WORD_LENGTH and not word.istitle() for word in words):
        return False
    return sum(map(len, words)) >= 4 * len(words)


def _letter_bigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet indices of the first and second letter of every within-word bigram."""
    indices = np.frombuffer(
        " ".join(_WORD.findall(text)).lower().encode(), np.uint8
    ).astype(int) - ord("a")
    within_word = (indices[:-1] >= 0) & (indices[1:] >= 0)
    return indices[:-1][within_word], indices[1:][within_word]


def _novelty_threshold(token: str) -> float:
    """Return the novelty threshold, scaled to the token's alphabet size.

    A long random string compresses to the entropy of its alphabet, which is only half a byte per hexadecimal digit.
    """
    return _MIN_NOVELTY * min(1.0, np.log2(max(len(set(token)), 16)) / 6)


def _scan(dictionary: bytes, texts: pa.Array) -> tuple:
    scanner = _Scanner(dictionary)
    findings = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        findings[row] = scanner.findings(texts[row].as_py())
    return (findings,)


def find_secrets(
    documents: DataFrame,
    dictionary: bytes | None = None,
    *,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an array column `output` of findings with fields `kind`, `start`, `end`, `novelty` and `match_start`.

    `novelty` is set only for `novel` findings. `start` is the offset of the secret itself. `match_start` is the offset
    of the full pattern match, which for `assign` begins at the keyword. Offsets are zero-based character positions and
    `end` is exclusive. Findings are sorted by start, then in `KINDS` order. Findings of the same kind do not overlap,
    and a token covered by known formats is not reported again as novel. The body of an ASCII-armoured private key is
    one finding; other multi-part secrets produce one per part. Pass a stored result of `build_identifier_dictionary`
    as `dictionary` to skip the pass that builds it.

    Null or empty text has no findings. Rows are scanned independently, so duplicates are preserved and empty input
    returns no rows. An existing `output` column is replaced and all other columns are preserved.
    """
    if dictionary is None:
        dictionary = build_identifier_dictionary(documents, text=text)
    schema = "findings array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"
    scan_udf = make_text_udf(
        documents.sparkSession, lambda texts: _scan(dictionary, texts), schema
    )
    return documents.withColumn(output, scan_udf(text_column(text))["findings"])


def _merge_finding_spans(findings: Column) -> Column:
    """Merge overlapping or adjacent findings into disjoint spans."""
    starts = sort_array(findings["start"])
    ends = sort_array(findings["end"])

    def merge_spans(bounds: Column) -> Column:
        sorted_starts, sorted_ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            sorted_starts,
            lambda start, i: coalesce(get(sorted_ends, i - 1) < start, lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda end, i: coalesce(end < get(sorted_starts, i + 1), lit(True)),
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return transform(array(array(starts, ends)), merge_spans)[0]


def redact_secrets(
    documents: DataFrame,
    dictionary: bytes | None = None,
    *,
    text: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with `placeholder`, keeping all rows. Null texts and texts without secrets are unchanged."""
    findings_col = f"_{unique_name()}"
    scanned = find_secrets(documents, dictionary, text=text, output=findings_col)
    return scanned.withColumn(
        text,
        replace_spans(
            text_column(text), _merge_finding_spans(col(findings_col)), placeholder
        ),
    ).drop(findings_col)
