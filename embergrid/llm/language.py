"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984, escape method C).

Each language has a tree of byte contexts and the bytes observed after them. A byte is encoded in the longest context
in which it was observed; each longer context costs an escape and excludes the bytes it could have encoded. Counts
are frozen during scoring, and the language with the shortest code length is predicted.

Tree nodes are packed into integers: a leading 1 bit, then the context bytes, then the predicted byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm.batches import (
    with_arrow_columns,
    places,
    to_python_list,
    prefix_sums,
    count_keys_per_partition,
    sanitize_text,
)
from embergrid.llm.steps import filter_top_by_weight, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
_MAX_ORDER = 5
_NGRAM_BITS = 8 * (_MAX_ORDER + 1)

# Map ASCII digits and punctuation to spaces, since they carry little signal about the language.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class ContextTree:
    """Frozen counts for one language. Every node requires the node for its next shorter context to be present."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(nodes)
        self._nodes = nodes[sort_indices]
        self._counts = np.append(counts[sort_indices], 0)
        self._contexts, context_ids = np.unique(self._nodes >> 8, return_inverse=True)
        lengths = np.searchsorted(
            256 ** np.arange(1, _MAX_ORDER + 2), self._nodes, side="right"
        )
        lower_order_counts = self._counts[
            places(self._nodes, _node(self._nodes, lengths - 1))
        ]
        # Like the counts, each array ends with a sentinel 0 for unseen entries.
        self._totals, self._kinds, self._ruled_out = (
            np.bincount(context_ids, weights, len(self._contexts) + 1)
            for weights in (self._counts[:-1], None, lower_order_counts)
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_symbols = np.zeros(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = _node(ngrams[pending], length)
            context_ids = places(self._contexts, nodes >> 8)
            count = self._counts[places(self._nodes, nodes)]
            total = self._totals[context_ids] - excluded_total
            n_symbols = self._kinds[context_ids] - excluded_symbols
            is_escape = count == 0
            # Escaping from a context with no remaining symbols costs zero bits.
            probs[pending] *= np.where(
                n_symbols > 0,
                np.where(is_escape, n_symbols, count)
                / np.maximum(total + n_symbols, 1),
                1,
            )
            pending = pending[is_escape]
            context_ids = context_ids[is_escape]
            excluded_total = self._ruled_out[context_ids]
            excluded_symbols = self._kinds[context_ids]
        probs[pending] /= 256 - excluded_symbols
        return -np.log2(probs)


class LanguageModel(NamedTuple):
    """A context tree for each language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length in bits per language (row) and text (column), and each text's length in bytes."""
        ngrams, byte_lengths = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        offsets = prefix_sums(byte_lengths)[:-1]
        bits = [
            np.add.reduceat(
                tree.code_lengths(unique_ngrams, self.order)[ngram_ids], offsets
            )
            for tree in self.trees.values()
        ]
        return np.array(bits), byte_lengths


def train_languages(
    documents: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in the full `text` of every row with a `lang`.

    Rows with no language or no letters are skipped, and duplicate rows are each counted. The model is shipped to
    every task, so the trees are pruned to at most `max_nodes` nodes by within-language frequency; a byte whose node
    was pruned backs off to a shorter context.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")
    labeled_docs = documents.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text()
    )
    doc_counts = dict(
        sorted(labeled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return LanguageModel({}, order)
    languages = pa.array(list(doc_counts))

    def encode_labeled_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        batch = batch.filter(_has_letter(batch["text"]))
        ngrams, byte_lengths = _extract_ngrams(batch["text"], order)
        return ngrams | np.repeat(
            pc.index_in(batch["lang"], languages).to_numpy().astype(np.int64)
            << _NGRAM_BITS,
            byte_lengths,
        )

    suffixes = [
        F.col("key") % 256**length + 256**length for length in range(1, order + 2)
    ]
    count_per_doc = (
        F.col("n") / F.lit(list(doc_counts.values()))[F.col("language").cast("int")]
    )
    node_counts, _ = materialize(
        count_keys_per_partition(labeled_docs, encode_labeled_ngrams)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .select(
            F.shiftright("key", _NGRAM_BITS).alias("language"),
            F.explode(F.array(suffixes)).alias("node"),
            "n",
        )
        .groupBy("language", "node")
        .agg(F.sum("n").alias("n"))
    )
    top_nodes = filter_top_by_weight(node_counts, count_per_doc, max_nodes).toArrow()
    lang_ids, nodes, counts = (column.to_numpy() for column in top_nodes.columns)
    trees = {
        languages[i].as_py(): ContextTree(nodes[lang_ids == i], counts[lang_ids == i])
        for i in np.unique(lang_ids)
    }
    return LanguageModel(trees, order)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` and its `bits_per_byte` over the full `text`.

    If the text is null or has no letters, or the model has no languages, the result is `und` with score 0 and null
    `bits_per_byte`. Ties are broken alphabetically. No other column is read, so duplicate texts get the same
    prediction. Empty input produces empty output.
    """
    languages = np.array(list(model.trees), object)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            is_scorable = _has_letter(texts) & bool(model.trees)
            lang_pred, (score, bits_per_byte) = np.full(
                len(texts), UNDETERMINED, object
            ), np.zeros((2, len(texts)))
            if is_scorable.any():
                bits, byte_lengths = model.code_lengths(texts.filter(is_scorable))
                min_bits = bits.min(axis=0)
                lang_pred[is_scorable], bits_per_byte[is_scorable] = (
                    languages[bits.argmin(axis=0)],
                    min_bits / byte_lengths,
                )
                score[is_scorable] = 1 / np.exp2(min_bits - bits).sum(axis=0)
            yield [lang_pred, score, pa.array(bits_per_byte, mask=~is_scorable)]

    return with_arrow_columns(
        documents,
        sanitize_text(),
        "lang_pred string, score double, bits_per_byte double",
        predict_batches,
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _node(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Encode the last `length` bytes of each n-gram as a tree node."""
    return ngrams & (256**length - 1) | 256**length


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams (each byte plus the preceding `order` bytes) and each text's length in bytes.

    Texts are lowercased, normalized so that each word ends in a single space, and left-padded with spaces.
    """
    lowercased = to_python_list(pc.utf8_lower(texts).cast(pa.large_binary()))
    normalized = [
        b" ".join(text.translate(_LETTERS_ONLY).split()) + b" " for text in lowercased
    ]
    byte_lengths = np.fromiter(map(len, normalized), np.int64, len(normalized))
    padding = b" " * 7
    data = padding + padding.join(normalized)
    windows = np.ndarray(len(data) - len(padding), ">i8", data, strides=(1,))
    window_indices = np.arange(byte_lengths.sum()) + np.repeat(
        np.arange(len(byte_lengths)) * len(padding), byte_lengths
    )
    return (windows & (256 ** (order + 1) - 1))[window_indices], byte_lengths
