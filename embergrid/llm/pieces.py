"""Tokenize documents and split them into pieces that each fit into one training sequence."""

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from embergrid.llm.batches import (
    Words,
    map_slices,
    to_python_list,
    prefix_sums,
    sanitize_text,
)

SEQUENCE_TOKENS = 2048

# Size limit of each task's token id cache, in total characters of the cached words.
_MAX_CACHED_CHARS = 8_000_000
# Latin-1 lowercase letters and common trailing punctuation.
_LATIN1_LOWERCASE = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = '!"#$%&)*,.:;?'


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id`, and return `doc_id`, `piece`, `start`, `length`, `token_ids`.

    Only documents longer than `capacity` tokens are split, into full pieces and a remainder. A null or empty text
    yields just `eos_token_id`. Rows are processed independently, so a null or duplicate `doc_id` passes through
    unchanged. Other columns are dropped.

    `tokenizer_path` is a local file in the `tokenizers` library format. The tokenizer must discard whitespace,
    because each distinct word is encoded only once.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _WordEncoder(tokenizer_json).check()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _WordEncoder(tokenizer_json)
        for batch in batches:
            ids, ends = encoder.encode(Words.of(batch["text"]))
            ids, doc_lengths = (
                np.insert(ids, ends, eos_token_id),
                np.diff(ends, prepend=0) + 1,
            )
            piece_counts = -(-doc_lengths // capacity)
            row = np.repeat(np.arange(len(batch)), piece_counts)
            piece = np.arange(len(row)) - prefix_sums(piece_counts)[row]
            length = np.minimum(capacity, doc_lengths[row] - piece * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "token_ids": [
                        ids[start:end].tobytes()
                        for start, end in pairwise(prefix_sums(length))
                    ],
                }
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    return map_slices(
        texts,
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words made of Latin-1 letters and split off their trailing punctuation. Leave others unchanged."""
    is_latin1_word = pc.match_substring_regex(
        words, f"^[A-ZÀ-ÖØ-Þ{_LATIN1_LOWERCASE}]+[{_PUNCTUATION}]*$"
    )
    lowered = pc.utf8_lower(words)
    letters = pc.ascii_rtrim(lowered, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(lowered, _LATIN1_LOWERCASE)
    return pc.if_else(
        is_latin1_word,
        pc.binary_join_element_wise(letters, punctuation, pa.scalar(" ", words.type)),
        words,
    )


class _WordEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word.

    If the tokenizer lowercases and splits off punctuation, words are normalized that way first for more cache hits.
    Words of only Latin-1 letters then need no further preprocessing and go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, pre_tokenize = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer.pre_tokenize_str,
        )
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN1_LOWERCASE
        }
        fast_path_ids = [
            *self._plain_ids("abé"),
            *self._ids(","),
            *self._plain_ids(_LATIN1_LOWERCASE),
            *self._ids(_PUNCTUATION),
        ]
        self._reads_plainly = (
            self._ids(f"ABÉ, {_LATIN1_LOWERCASE}{_PUNCTUATION}") == fast_path_ids
        )
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def check(self) -> None:
        words = ["One", "word,", "and", "another"]
        if self._ids(" ".join(words) + "\n") != sum(map(self._ids, words), []):
            raise ValueError(
                "The tokenizer must encode each word by itself and drop the white space between words"
            )

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        parts = Words.of(
            _normalize_words(words.vocabulary)
            if self._reads_plainly
            else words.vocabulary
        )
        ids_by_word = pc.binary_join(
            pa.LargeListArray.from_arrays(parts.bounds, self._look_up(parts)), b""
        )
        _, offsets, data = ids_by_word.cast(pa.large_binary()).take(words.ids).buffers()
        ends = np.frombuffer(offsets, np.int64)[words.bounds[1:]] // 4
        return np.frombuffer(data, "<u4", ends[-1]), ends

    def _look_up(self, words: Words) -> pa.Array:
        if self._known_chars > _MAX_CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        get_cached = self._known.get
        ids = [
            get_cached(word) or self._learn(word)
            for word in to_python_list(words.vocabulary)
        ]
        return pa.array(ids, pa.binary()).take(words.ids)

    def _learn(self, word: str) -> bytes:
        use_fast_path = (
            self._reads_plainly and word and not word.strip(_LATIN1_LOWERCASE)
        )
        ids = self._plain_ids(word) if use_fast_path else self._ids(word)
        self._known[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._known_chars += len(word)
        return packed

    def _plain_ids(self, word: str) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                word if word.isascii() else word.translate(self._spelling)
            )
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
