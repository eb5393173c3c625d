"""Corpus-wide removal of exact and near-duplicate lines. Runs entirely in the JVM.

Each line gets a MinHash signature over its character shingles. Candidate pairs that match on an LSH band are verified
by the Jaccard similarity of their full shingle sets. Verified pairs are merged into connected components, and the
first line of each component is kept.
"""

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.llm.similarity import (
    FINGERPRINT_COLUMNS,
    SimilarityScheme,
    fingerprint,
    cluster_similar_texts,
    assign_item_ids,
)
from embergrid.llm.steps import materialize
from embergrid.runtime import broadcast_if_small

# Lines are shingled as UTF-32, whose fixed width allows constant-time character indexing.
_CHAR_BYTES = 4
_RANKS = 2**32
# Sampling this many shingles per MinHash bin leaves about 95% of the bins non-empty.
_SIEVED = 3


@dataclass(frozen=True)
class LineLSHConfig(SimilarityScheme):
    """MinHash LSH scheme matching lines with at least `percent` Jaccard similarity over `shingle_chars`-char shingles.

    A pair with similarity s matches on at least one band with probability 1 - (1 - s^band_values)^bands: by default
    0.993 at 80% and 0.9999 at 90%. For very large corpora, increase `band_values` and `bands` together to reduce
    false-positive candidates.
    """

    shingle_chars: int = 10
    percent: int = 80
    bands: int = 7
    band_values: int = 3

    def sign(self, documents: DataFrame) -> DataFrame:
        """Materialize the distinct lines as items, each with a `signature` of one hash per band.

        Only low-ranked shingles can become minima, so a rank threshold filters out the rest. The threshold depends
        on line length and leaves too few shingles for repetitive lines; those few lines are recomputed unfiltered.
        """
        items, metrics = materialize(
            assign_item_ids(self._minima(_explode_lines(documents), _SIEVED)),
            sparse=F.count_if("is_sparse"),
        )
        if not metrics["sparse"]:
            return items
        sparse_items = broadcast_if_small(
            items.filter("is_sparse").drop("signature"), metrics["sparse"]
        )
        source_docs = documents.select("doc_id", "text", _text_hash()).join(
            sparse_items, "text_hash", "left_semi"
        )
        signatures = self._minima(
            _explode_lines(source_docs).join(
                sparse_items, [*FINGERPRINT_COLUMNS, "text_hash"], "left_semi"
            ),
            _RANKS,
        )
        recomputed_items, _ = materialize(
            signatures.select(*FINGERPRINT_COLUMNS, "signature").join(
                sparse_items, FINGERPRINT_COLUMNS
            )
        )
        return items.filter("NOT is_sparse").unionByName(recomputed_items)

    def buckets(self, items: DataFrame) -> DataFrame:
        return items.select("item", F.explode("signature").alias("bucket"))

    def are_close(self, left: Column, right: Column) -> Column:
        return reduce(or_, (left[band] == right[band] for band in range(self.bands)))

    def with_content(self, texts: DataFrame) -> DataFrame:
        return texts.withColumn("content", F.col("text"))

    def shingles(self, content: Column) -> Column:
        def hash_shingles(chars: Column) -> Column:
            return F.transform(
                self._starts(chars), lambda start: self._shingle(chars, start)
            )

        # Bind the line to a lambda argument so it is encoded once; as a column it would be copied for every shingle.
        return F.transform(F.array(F.encode(content, "UTF-32")), hash_shingles)[0]

    def _minima(self, lines: DataFrame, shingles_per_bin: int) -> DataFrame:
        """Compute each distinct line's signature from about `shingles_per_bin` sampled shingles per MinHash bin.

        Lines left with too few shingles are flagged `is_sparse`. A shingle's hash determines its rank and bin. Each
        bin takes the minimum rank of its shingles; an empty bin is filled from the other shingles using its own
        permutation (after Dahlgaard et al. 2017). Shingles are exploded into rows and never shuffled, as codegen
        aggregates rows several times faster than array functions do.
        """
        n_bins = self.bands * self.band_values
        chars = F.col("chars")
        shingle = F.col("shingle")
        rank_threshold = F.least(
            float(_RANKS * n_bins * shingles_per_bin * _CHAR_BYTES) / F.length(chars),
            F.lit(_RANKS),
        )
        shingles = (
            lines.withColumn("chars", F.encode("text", "UTF-32"))
            .withColumn("sieve", rank_threshold.cast("bigint"))
            .withColumn("start", F.explode(self._starts(chars)))
            .withColumn("shingle", self._shingle(chars, F.col("start")))
            .withColumn("rank", shingle.bitwiseAND(_RANKS - 1))
            .filter("rank < sieve OR start = 1")
            .withColumn(
                "owner", F.shiftright(F.shiftrightunsigned(shingle, 32) * n_bins, 32)
            )
        )
        minhashes = [
            F.expr(
                f"min(if(owner = {bin_id}, rank, ((shingle ^ {mask}) << {2 * bin_id % 44} >>> 1) | {_RANKS}))"
            )
            for bin_id, mask in enumerate(random.Random(0).sample(range(2**62), n_bins))
        ]
        n_empty_bins = sum((minhash >= _RANKS).cast("int") for minhash in minhashes)
        band_hashes = [
            F.xxhash64(F.lit(band), *minhashes[band :: self.bands])
            for band in range(self.bands)
        ]
        return shingles.groupBy(FINGERPRINT_COLUMNS).agg(
            F.count_if(F.col("start") == 1).alias("copies"),
            F.array(band_hashes).alias("signature"),
            F.min("text_hash").alias("text_hash"),
            ((F.min("sieve") < _RANKS) & (4 * n_empty_bins > n_bins)).alias(
                "is_sparse"
            ),
        )

    def _starts(self, chars: Column) -> Column:
        last_start = F.length(chars) - (self.shingle_chars * _CHAR_BYTES - 1)
        return F.sequence(
            F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(_CHAR_BYTES)
        )

    def _shingle(self, chars: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(chars, start, self.shingle_chars * _CHAR_BYTES))


def find_duplicate_lines(
    documents: DataFrame, config: LineLSHConfig = LineLSHConfig()
) -> DataFrame:
    """Return the location of each duplicate line (`place`) and of the line kept for its component (`first`).

    A location holds the `doc_id`, the document's `text_hash` and the zero-based `line` number.
    """
    return cluster_similar_texts(
        _explode_lines(documents), config.sign(documents), config
    ).filter("place <> first")


def remove_duplicate_lines(
    documents: DataFrame, config: LineLSHConfig = LineLSHConfig()
) -> DataFrame:
    """Remove duplicate lines from each full `text` and add their count as `n_removed_lines`.

    Lines are split on line feeds and trimmed of spaces for comparison; lines shorter than a shingle only match
    exactly. The earliest occurrence in the lowest `doc_id` is kept, with null IDs sorted last and ties broken by
    text hash. Blank lines, null and empty texts, and all other columns are unchanged. Rows with the same ID and text
    are treated as one document and get the same result. Empty input produces empty output.
    """
    duplicates_by_doc = find_duplicate_lines(documents, config).groupBy(
        F.struct("place.doc_id", "place.text_hash").alias("key")
    )
    removals, metrics = materialize(
        duplicates_by_doc.agg(F.collect_set("place.line").alias("removed"))
    )
    keyed_docs = documents.select(
        F.struct("doc_id", _text_hash()).alias("key"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(
        broadcast_if_small(removals, metrics["rows"]), "key", "left"
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    deduplicated_text = F.transform(
        F.array(F.split("row.text", "\n")), join_remaining_lines
    )[0]
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(deduplicated_text)
    n_removed = F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint")
    updated_row = (
        F.col("row").withField("text", text).withField("n_removed_lines", n_removed)
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `place`, `text`, fingerprint and the document's `text_hash`."""
    split_docs = documents.select(
        "doc_id", _text_hash(), F.split("text", "\n").alias("lines")
    )
    lines = split_docs.select(
        "doc_id", "text_hash", F.posexplode_outer("lines").alias("line", "text")
    )
    location = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "line"
    ).alias("place")
    non_blank_lines = lines.filter(
        (F.ascii("text") > ord(" ")) | F.col("text").rlike(r"\S")
    )
    return non_blank_lines.select(
        location, "text_hash", F.trim("text").alias("text")
    ).select("*", *fingerprint("text"))


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")
