"""Byte-level BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning it re-encodes to
the same two tokens (Berglund and van der Merwe 2023). Exactly one of the tokens ending a prefix is therefore
compatible with the last token of the preceding prefix. A table of these last tokens gives the encoding of every
prefix, and appending bytes never changes existing entries.
"""

import base64
import math
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm.batches import (
    with_arrow_columns,
    to_python_list,
    prefix_sums,
    sanitize_text,
)

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task cache limits: total bytes of pieces already encoded, and number of token pairs checked for compatibility.
_MAX_CACHED_BYTES = 6_000_000
_MAX_CACHED_PAIRS = 500_000


def read_ranks(path: str) -> list[bytes]:
    """Read tokens from a local rank file, indexed by id. Each line holds a base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))) or any(
        len(tokens.get(rank, b"")) != 1 for rank in range(256)
    ):
        raise ValueError(
            f"The ranks in {path} must have no gaps and begin with the 256 single bytes"
        )
    return [tokens[rank] for rank in range(len(tokens))]


class MergeTable:
    """BPE merge rules, reconstructed from token ranks by finding the lower-ranked pair that forms each token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: rank for rank, token in enumerate(tokens[:256])}
        self.longest = max(map(len, tokens))
        self.longest_ending_in: dict[bytes, int] = {}
        # Tokens that are unreachable through merges are used only when they match an entire piece.
        self.unmerged: dict[bytes, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(tokens[256:], 256):
            splits = (
                (self.ids.get(token[:i]), self.ids.get(token[i:]))
                for i in range(1, len(token))
            )
            merge_pair = next(
                (
                    pair
                    for pair in splits
                    if None not in pair and self.stay_apart(*pair)
                ),
                None,
            )
            if merge_pair is None:
                self.unmerged[token] = rank
            else:
                self.ids[token], self._halves[rank], self._merged[merge_pair] = (
                    rank,
                    merge_pair,
                    rank,
                )
                self.longest_ending_in[token[-3:]] = max(
                    len(token), self.longest_ending_in.get(token[-3:], 0)
                )

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, meaning their concatenated bytes encode to the same pair.

        Undo their merges in reverse order, checking at each step that no merge across the token boundary would
        have taken priority. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixTable:
    """Dynamic programming table that stores the last token of each prefix of a piece of text."""

    def __init__(self, merges: MergeTable):
        self._merges = merges
        self._fits: dict[int, bool] = {}
        self._last: list[int] = []
        self.data = b""

    def ids(self) -> list[int]:
        """Return the token ids for the entire piece."""
        tokens = self._merges.tokens
        last_tokens = self._last
        end = len(self.data)
        ids = []
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def append(self, suffix: bytes) -> None:
        self.data += suffix
        self._fill(len(self.data))

    def become(self, data: bytes) -> None:
        """Replace the current piece with `data`, reusing the entries for their common prefix."""
        common_prefix_len = 0
        for old_byte, new_byte in zip(self.data, data):
            if old_byte != new_byte:
                break
            common_prefix_len += 1
        del self._last[common_prefix_len:]
        self.data = data
        self._fill(len(data))

    def edit(self, start: int, end: int, replacement: bytes) -> int:
        """Replace the bytes from `start` to `end` and return the number of recomputed entries.

        Stop early once the new entries match the old ones for the maximum token length, as all later ones will too.
        """
        old_entries = self._last[end:]
        step = self._merges.longest
        self.data = self.data[:start] + replacement + self.data[end:]
        del self._last[start:]
        offset = 0
        while len(self._last) < len(self.data):
            offset += step
            self._fill(min(start + len(replacement) + offset, len(self.data)))
            if self._last[-step:] == old_entries[offset - step : offset]:
                break
        num_recomputed = len(self._last) - start
        self._last += old_entries[offset:]
        return num_recomputed

    def _fill(self, size: int) -> None:
        data = self.data
        last_tokens = self._last
        pair_cache = self._fits
        get_token_id = self._merges.ids.get
        get_max_token_len = self._merges.longest_ending_in.get
        for end in range(len(last_tokens) + 1, size + 1):
            min_start = end - get_max_token_len(data[end - 3 : end], 2)
            for start in range(min_start if min_start > 0 else 0, end):
                if (token := get_token_id(data[start:end])) is None:
                    continue
                if start == 0:
                    break
                if (
                    is_compatible := pair_cache.get(
                        pair_key := last_tokens[start - 1] << 32 | token
                    )
                ) is None:
                    if len(pair_cache) > _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._merges.stay_apart(
                        last_tokens[start - 1], token
                    )
                if is_compatible:
                    break
            last_tokens.append(token)


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `token_ids` for the full `text`, encoding each match of `pattern` separately and without special tokens.

    Null or empty text produces no tokens. Encoding takes linear time, even for a single very long word. Only `text`
    is read, duplicate rows get identical ids, and empty input produces empty output.
    """
    merges = MergeTable(read_ranks(ranks_path))

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[list]:
        pretokenize = regex.compile(pattern).findall
        prefix_table = PrefixTable(merges)
        cache, cached_bytes = {}, 0
        for texts in slices:
            if cached_bytes > _MAX_CACHED_BYTES:
                cache, cached_bytes = {}, 0
            pieces_per_text = [pretokenize(text) for text in to_python_list(texts)]
            # Sort the pieces so each one reuses most of the previous piece's prefix table.
            for piece in sorted(set().union(*pieces_per_text).difference(cache)):
                prefix_table.become(data := piece.encode())
                ids = (
                    [merges.unmerged[data]]
                    if data in merges.unmerged
                    else prefix_table.ids()
                )
                cache[piece] = struct.pack(f"<{len(ids)}I", *ids)
                cached_bytes += len(data)
            yield [
                [b"".join(map(cache.__getitem__, pieces)) for pieces in pieces_per_text]
            ]

    return with_arrow_columns(docs, sanitize_text(), "token_ids binary", encode_slices)


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null decodes to empty bytes; unknown ids raise an error."""
    tokens = pa.array(read_ranks(ranks_path), pa.binary())

    def decode_slices(slices: Iterator[pa.Array]) -> Iterator[list]:
        for encoded in slices:
            ids = np.frombuffer(b"".join(to_python_list(encoded)), "<u4")
            offsets = prefix_sums(pc.binary_length(encoded).to_numpy()) // 4
            yield [
                pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, tokens.take(ids)), b""
                )
            ]

    return with_arrow_columns(
        df, F.coalesce("token_ids", F.lit(b"")), "decoded binary", decode_slices
    )
