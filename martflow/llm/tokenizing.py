"""Token ids of whole texts, for vocabularies of the `tokenizers` and `sentencepiece` packages."""

from __future__ import annotations

import functools
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, pre_tokenizers

from martflow.llm.text import SPACE, find_sorted, span_hashes, utf8_bytes

_WORD_CACHE_BYTES = 9 << 20
_ENCODE_BATCH_SIZE = 4096
_SPLIT_BYTES = frozenset(b" \n.,!?;:")
_IS_SPLIT_BYTE = bytes(byte in _SPLIT_BYTES for byte in range(256))
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Whether no token reaches from a visible character into white space, or from a letter into punctuation."""
    splitter = tokenizer.pre_tokenizer
    return (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _SPLIT_BYTES.intersection(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Where a blank follows a visible character, or punctuation a Latin letter. In case of doubt there is no cut."""
    codes = np.frombuffer(data, np.uint8)
    places = np.flatnonzero(np.frombuffer(data.translate(_IS_SPLIT_BYTE), bool)[2:]) + 2
    last = codes[places - 1]
    before_last = codes[places - 2]
    visible = ((last > SPACE) & (last < 0x7F)) | (
        (before_last >= 0xC3) & (before_last <= 0xDF)
    )
    # U+00C0 to U+00FF are letters, except for the signs of multiplication and division.
    letter = ((last | 0x20) - ord("a") < 26) | (
        (before_last == 0xC3) & (last | 0x20 != 0xB7)
    )
    return places[np.where(codes[places] <= SPACE, visible, letter)]


class _CachingWordTokenizer(ABC):
    """Cuts texts into words that no token crosses, encodes the new ones, and remembers a bounded number."""

    def __init__(self) -> None:
        # The remembered words in the order of their arrival, with their ids; and their sorted hashes, with the word.
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._hashes = np.empty(0, np.uint64)
        self._word_of_hash = np.empty(0, np.int32)

    @abstractmethod
    def _cuts(self, data: bytes) -> np.ndarray:
        """Ascending offsets at which the texts may be cut without changing their ids."""

    @abstractmethod
    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""

    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The bytes that each id stands for."""

    def _tokenize(self, words: pa.Array) -> Iterator[pa.Array]:
        for first in range(0, len(words), _ENCODE_BATCH_SIZE):
            yield pa.array(
                self._encode_words(
                    words[first : first + _ENCODE_BATCH_SIZE].to_pylist()
                ),
                self._ids.type,
            )

    def _forget(self) -> None:
        """Keep the words that came first, which are mostly the frequent ones."""
        while self._words.nbytes > _WORD_CACHE_BYTES:
            count = len(self._words) * 3 // 4
            self._words, self._ids, kept = (
                self._words[:count],
                self._ids[:count],
                self._word_of_hash < count,
            )
            self._hashes, self._word_of_hash = (
                self._hashes[kept],
                self._word_of_hash[kept],
            )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. A remembered word is found by its hash, and used only if it is really equal."""
        data, edges = utf8_bytes(words)
        hashes = span_hashes(data + b" ", edges[:-1], np.diff(edges))
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        found = find_sorted(self._hashes, hashes)
        known = np.flatnonzero(found >= 0)
        found[known] = self._word_of_hash[found[known]]
        differs = pc.not_equal(self._words.take(found[known]), words.take(known))
        found[known[differs.to_numpy(zero_copy_only=False)]] = -1

        new = np.flatnonzero(found < 0)
        found[new] = len(self._words) + np.arange(len(new))
        places = np.searchsorted(self._hashes, hashes[new])
        self._ids, self._words, self._hashes, self._word_of_hash = (
            pa.concat_arrays([self._ids, *self._tokenize(words.take(new))]),
            pa.concat_arrays([self._words, words.take(new)]),
            np.insert(self._hashes, places, hashes[new]),
            np.insert(self._word_of_hash, places, found[new]),
        )
        return self._ids.take(found[np.argsort(order)])

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. Null is empty."""
        data, text_edges = utf8_bytes(texts)
        cuts = self._cuts(data)
        edges = np.insert(cuts, np.searchsorted(cuts, text_edges), text_edges).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
        ).dictionary_encode()
        self._forget()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(edges, text_edges)), ids.values
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The `id_lists`, as one array for each text."""
        ids = self.id_lists(texts)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])


class BlockTokenizer(_CachingWordTokenizer):
    """Gives the ids that a JSON definition gives each whole text, without special tokens added.

    With `plain_specials`, the string of a special token inside a text is text like any other.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        super().__init__()
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._by_word = _splits_on_whitespace(self._tokenizer)

    def _cuts(self, data: bytes) -> np.ndarray:
        return _find_safe_split_points(data) if self._by_word else np.empty(0, np.int64)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [
            one.ids
            for one in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]

    def token_bytes(self) -> pa.Array:
        """A byte-level vocabulary spells visible bytes as themselves, and the others in order from U+0100."""
        if not isinstance(self._tokenizer.decoder, decoders.ByteLevel):
            raise ValueError(
                "Only a byte-level vocabulary says which bytes its tokens stand for"
            )
        visible = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        respelt = dict(
            enumerate((byte for byte in range(256) if byte not in visible), start=256)
        )
        added = self._tokenizer.get_added_tokens_decoder()
        tokenizer = self._tokenizer

        def decoded(number: int) -> bytes:
            entry = tokenizer.id_to_token(number) or ""
            return (
                entry.encode()
                if number in added
                else entry.translate(respelt).encode("latin-1")
            )

        return pa.array(map(decoded, range(tokenizer.get_vocab_size())), pa.binary())


class SentencePieceTokenizer(_CachingWordTokenizer):
    """Gives the ids of a SentencePiece model. That puts a space before every text, so texts are given here with it."""

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pieces = self._processor.id_to_piece(
            list(range(self._processor.vocab_size()))
        )
        self._by_word = not any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in self._pieces
        )

    def _cuts(self, data: bytes) -> np.ndarray:
        """Before single spaces, provided that no piece has a space after another character."""
        codes = np.frombuffer(data if self._by_word else b"", np.uint8)
        after_space = (codes[:-2] == SPACE) | (codes[:-2] == _PIECE_SPACE.encode()[-1])
        return (
            np.flatnonzero((codes[1:-1] == SPACE) & ~after_space & (codes[2:] != SPACE))
            + 1
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return self._processor.encode([word[1:] for word in words], num_threads=1)

    def token_bytes(self) -> pa.Array:
        def decoded(number: int, piece: str) -> bytes:
            is_byte = self._processor.is_byte(number)
            return (
                bytes.fromhex(piece[3:-1])
                if is_byte
                else piece.replace(_PIECE_SPACE, " ").encode()
            )

        return pa.array(
            [decoded(*entry) for entry in enumerate(self._pieces)], pa.binary()
        )


@functools.lru_cache(maxsize=1)
def load_tokenizer(definition: str, plain_specials: bool = False) -> BlockTokenizer:
    """The tokenizer of a JSON definition. A worker keeps it, with the words it remembers, between tasks."""
    return BlockTokenizer(definition, plain_specials)


@functools.lru_cache(maxsize=1)
def load_piece_tokenizer(model: bytes) -> SentencePieceTokenizer:
    """The tokenizer of a SentencePiece model, kept likewise."""
    return SentencePieceTokenizer(model)
