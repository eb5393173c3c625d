import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from embergrid.llm import queries
from embergrid.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from embergrid.llm.pieces import tokenize_into_pieces
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    odd_documents,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER)


def reference_chunks(
    documents: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([5, 7, 6, 3, 4, 5, 1], 10) == (
        [0, 1, 2, 1, 2, 0, 6],
        [0, 0, 0, 7, 6, 5, 0],
    )


def test_edge_case_documents_round_trip_through_chunking_packing_and_assembly(
    spark, tokenizer_path
):
    documents = [*odd_documents(), (20, "a " * 63), (21, "a " * 64)]
    expected = reference_chunks(documents, tokenizer_path, 64)
    packed = pack_pieces(
        tokenize_into_pieces(
            create_df_with_conflicting_columns(spark, documents), tokenizer_path, 64
        ),
        64,
    )
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    sequences = assemble_sequences(packed).collect()
    assert len(sequences) == count_valid_sequences(packed.collect(), 64)
    unpacked = [
        (
            chunk.doc_id,
            row.token_ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for row in sequences
        for chunk in row.pieces
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


@pytest.mark.parametrize("longest, slack", [(3, 1.35), (400, 1.03)])
def test_merges_underfilled_bins_across_groups(spark, longest, slack):
    lengths = random.Random(0).choices(range(1, longest + 1), k=3000)
    chunks = create_df_with_conflicting_columns(
        spark, [(length,) for length in lengths], "length int"
    )
    rows = pack_pieces(chunks, 1000, group_items=100).collect()
    assert sorted(row.length for row in rows) == sorted(lengths) and {
        row.item for row in rows
    } == {"mine"}
    assert count_valid_sequences(rows, 1000) <= slack * math.ceil(sum(lengths) / 1000)


def test_handles_invalid_chunk_lengths_and_empty_input(spark, tokenizer_path):
    packed = pack_pieces(
        create_df(spark, [(None,), (0,), (11,), (10,)], "length bigint"), 10
    )
    assert_same_rows(
        packed.select("length", "offset"),
        [(None, None), (0, None), (11, None), (10, 0)],
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(create_df(spark, [], DOCUMENT_SCHEMA), tokenizer_path)
        ).collect()
        == []
    )
    assert tokenize_into_pieces(
        create_df(spark, [(1, None)], DOCUMENT_SCHEMA), tokenizer_path
    ).first().token_ids == bytes(4)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            create_df(spark, [], DOCUMENT_SCHEMA),
            queries.get_tokenizer_path("byte_bpe_50k.json"),
        )


def test_packs_sample_corpus_with_minimal_padding(spark, data_dir, tokenizer_path):
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(documents, tokenizer_path, 2048)
    ]
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert count_valid_sequences(rows, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
