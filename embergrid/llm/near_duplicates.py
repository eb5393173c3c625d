"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures (Norouzi et al. 2012).

A signature stores 12 bits of each MinHash value, five values per chunk. If two signatures of m chunks differ in
fewer than 2m values then, by the pigeonhole principle, one chunk differs in at most one. Each chunk is indexed
once per value with that value masked out, so all pairs within that distance are guaranteed to share a bucket.
Candidate pairs are then verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.llm.batches import Words, with_arrow_columns, mix64, sanitize_text
from embergrid.llm.similarity import (
    FINGERPRINT_COLUMNS,
    SimilarityScheme,
    fingerprint,
    cluster_similar_texts,
    assign_item_ids,
)
from embergrid.llm.steps import get_fixed_partition_count, materialize
from embergrid.runtime import broadcast_if_small

VALUE_BITS = 12
CHUNK_VALUES = 5

_VALUE_MASK = 2**VALUE_BITS - 1
_SHIFTS = range(0, VALUE_BITS * CHUNK_VALUES, VALUE_BITS)
_TOP_BITS = sum(2 ** (VALUE_BITS - 1) << shift for shift in _SHIFTS)
_LOWER_BITS = sum(_VALUE_MASK // 2 << shift for shift in _SHIFTS)


@dataclass(frozen=True)
class HammingIndex(SimilarityScheme):
    """Matches documents whose `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    With 28 `chunks`, a pair that is exactly 75% similar exceeds the maximum distance of 55 with probability 1 in
    15,000; at 80%, less than 1 in ten million. A lower `percent` needs more chunks, and must be above 60.
    """

    shingle_words: int = 5
    percent: int = 75
    chunks: int = 28
    # The signature distance check already filters out most non-matching pairs.
    few_strays = 256

    def __post_init__(self):
        if not 60 < self.percent <= 100:
            raise ValueError(
                "Signatures may differ in two fifths of their values, so percent must be above 60"
            )

    @property
    def max_distance(self) -> int:
        return 2 * self.chunks - 1

    def sign(self, documents: DataFrame) -> DataFrame:
        """Add `n_shingles` and the MinHash `signature`, an array with one integer per chunk."""
        multipliers = (
            mix64(np.arange(1, self.chunks * CHUNK_VALUES + 1, dtype=np.uint64)) | 1
        )

        def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[list]:
            for texts in batches:
                hashes, bounds = self._shingle_sets(texts)
                non_empty = np.diff(bounds) > 0
                permuted = np.empty_like(hashes)
                starts = bounds[:-1][non_empty]
                min_hashes = np.zeros((len(texts), len(multipliers)), np.uint64)
                for i, multiplier in enumerate(multipliers):
                    min_hashes[non_empty, i] = np.minimum.reduceat(
                        np.multiply(hashes, multiplier, out=permuted), starts
                    )
                values = (
                    (mix64(min_hashes) & _VALUE_MASK)
                    .astype(np.int64)
                    .reshape(-1, CHUNK_VALUES)
                )
                chunks = (values << np.array(_SHIFTS)).sum(axis=1)
                yield [
                    np.diff(bounds),
                    pa.ListArray.from_arrays(
                        np.arange(len(texts) + 1) * self.chunks, chunks
                    ),
                ]

        return with_arrow_columns(
            documents,
            sanitize_text(),
            "n_shingles bigint, signature array<bigint>",
            compute_signatures,
        )

    def buckets(self, items: DataFrame) -> DataFrame:
        repartitioned = items.repartition(get_fixed_partition_count(items), "item")
        chunks = repartitioned.select(
            "item", F.posexplode("signature").alias("position", "chunk")
        )
        bucket_keys = [
            F.xxhash64("position", F.lit(s), F.col("chunk").bitwiseOR(_VALUE_MASK << s))
            for s in _SHIFTS
        ]
        return chunks.select("item", F.explode(F.array(bucket_keys)).alias("bucket"))

    def are_close(self, left: Column, right: Column) -> Column:
        def count_differing_values(bits: Column) -> Column:
            # The addition carries into the top bit of each value that has any lower bit set.
            return F.bit_count(
                (bits.bitwiseAND(_LOWER_BITS) + _LOWER_BITS)
                .bitwiseOR(bits)
                .bitwiseAND(_TOP_BITS)
            )

        return (
            sum(
                count_differing_values(left[i].bitwiseXOR(right[i]))
                for i in range(self.chunks)
            )
            <= self.max_distance
        )

    def with_content(self, texts: DataFrame) -> DataFrame:
        def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[list]:
            for hashes, bounds in map(self._shingle_sets, batches):
                yield [pa.ListArray.from_arrays(bounds, hashes.view(np.int64))]

        return with_arrow_columns(
            texts, sanitize_text(), "content array<bigint>", compute_shingle_sets
        )

    def shingles(self, content: Column) -> Column:
        return content

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the offsets that delimit the texts."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, starts = words.windows(self.shingle_words, words.vocabulary_hashes())
        # Dictionary codes are assigned in order of appearance, so a first occurrence exceeds all earlier codes.
        codes = (
            pa.array(hashes + words.owners()[starts].astype(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        return hashes[is_first], np.searchsorted(starts[is_first], words.bounds)


def find_near_duplicates(
    documents: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the lowest id in the row's connected component; `kept` is true if that is the row's own id.

    The full `text` is split on ASCII whitespace, with A to Z lowercased. A text with too few words forms a single
    shingle; a null or empty text has none and matches nothing. The threshold is inclusive. Matching uses only the
    text, so duplicate rows get the same result and a shared id does not make a match. Null ids sort last. Other
    columns are not read.
    """
    return _assign_components(documents, index).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return the full rows that `find_near_duplicates` keeps, with one arbitrary row per id and text."""
    key_counts = (
        _assign_components(documents, index)
        .groupBy(F.struct("doc_id", *FINGERPRINT_COLUMNS).alias("key"), "kept")
        .count()
    )
    duplicate_keys, counts = materialize(
        key_counts.filter("count > 1 OR NOT kept"), repeated=F.count_if("kept")
    )
    keyed = documents.select(
        F.struct("doc_id", *fingerprint(sanitize_text())).alias("key"),
        F.struct("*").alias("row"),
    )
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys, counts["rows"]), "key", "left_anti"
    )
    if counts["repeated"]:
        exact_duplicates = keyed.join(
            broadcast_if_small(duplicate_keys.filter("kept"), counts["repeated"]),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_components(documents: DataFrame, index: HammingIndex) -> DataFrame:
    texts = documents.select("doc_id", sanitize_text()).select(
        "*", *fingerprint("text")
    )
    signatures, counts = materialize(index.sign(texts).drop("text"))
    distinct = (
        signatures.filter("n_shingles > 0")
        .groupBy(*FINGERPRINT_COLUMNS, "signature")
        .agg(F.count("*").alias("copies"))
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", *FINGERPRINT_COLUMNS
    ).alias("place")
    items, _ = materialize(assign_item_ids(distinct))
    clusters = cluster_similar_texts(texts.select("text", sort_key), items, index)
    min_doc_ids = clusters.selectExpr(
        "place.hash", "place.checksum", "first.doc_id AS lowest"
    ).distinct()
    return (
        signatures.join(
            broadcast_if_small(min_doc_ids, counts["rows"]), FINGERPRINT_COLUMNS, "left"
        )
        .withColumn("component_id", F.coalesce("lowest", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
