import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import byte_bpe, queries
from embergrid.llm.byte_bpe import MergeTable, PrefixTable
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    odd_documents,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import create_df


def make_tiktoken_encoder(
    tokens: list[bytes], pattern: str = r"(?s).+"
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return queries.get_tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def merges(ranks_path) -> MergeTable:
    return MergeTable(byte_bpe.read_ranks(ranks_path))


@pytest.fixture(scope="module")
def unsplit(merges) -> tiktoken.Encoding:
    return make_tiktoken_encoder(merges.tokens)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text(max_size=8) | st.text("aeinrst=-0 ", max_size=40), max_size=6))
def test_incremental_append_matches_full_encoding(merges, unsplit, parts):
    table = PrefixTable(merges)
    for count, part in enumerate(parts, 1):
        table.append(part.encode())
        assert table.ids() == unsplit.encode_ordinary("".join(parts[:count]))


def test_edit_recomputes_only_nearby_positions(merges, unsplit):
    rng, table = random.Random(0), PrefixTable(merges)
    table.append(prose(0, 3000).encode())
    for seed in range(40):
        start = rng.choice([0, len(table.data), rng.randrange(len(table.data))])
        n_recomputed = table.edit(
            start, start + rng.randrange(20), prose(seed, seed % 3).encode()
        )
        assert table.ids() == unsplit.encode_ordinary(table.data.decode())
        assert n_recomputed <= 3 * merges.longest


def test_edit_propagates_through_long_run_of_repeated_bytes(merges, unsplit):
    table = PrefixTable(merges)
    table.append(b"a" * 2000)
    table.edit(0, 1, b"")
    assert table.ids() == unsplit.encode_ordinary("a" * 1999)


def test_token_unreachable_by_merges_is_not_used_inside_a_pretoken():
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"cd", b"abcd"]
    table = PrefixTable(merges := MergeTable(tokens))
    table.append(b"abcde")
    assert merges.unmerged == {b"abcd": 259} and table.ids() == make_tiktoken_encoder(
        tokens
    ).encode_ordinary("abcde")


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    path = queries.get_tokenizer_path(name)
    documents = odd_documents()
    reference_encoder = make_tiktoken_encoder(
        byte_bpe.read_ranks(path), byte_bpe.SPLIT_PATTERN
    )
    rows = byte_bpe.decode_ids(
        byte_bpe.encode_texts(
            create_df_with_conflicting_columns(spark, documents), path
        ),
        path,
    ).collect()
    assert [row[:2] for row in rows] == documents
    for row in rows:
        assert np.frombuffer(
            row.token_ids, "<u4"
        ).tolist() == reference_encoder.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_empty_table_and_null_token_ids_return_empty_output(spark, ranks_path):
    assert (
        byte_bpe.encode_texts(
            create_df(spark, [], DOCUMENT_SCHEMA), ranks_path
        ).collect()
        == []
    )
    assert (
        byte_bpe.decode_ids(create_df(spark, [(None,)], "token_ids binary"), ranks_path)
        .first()
        .decoded
        == b""
    )


def test_sample_corpus_digests_match_reference(spark, small_dir, merges):
    reference_encoder = make_tiktoken_encoder(merges.tokens, byte_bpe.SPLIT_PATTERN)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    for row in documents.join(
        queries.token_round_trip(spark, small_dir), "doc_id", "left"
    ).collect():
        ids = np.array(reference_encoder.encode_ordinary(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
