"""Check corpus queries against their DuckDB reference SQL, where available, on sample and edge-case documents."""

import pytest
from pyarrow import parquet

from embergrid.llm import queries
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    odd_documents,
    prose,
)
from tests.support import arrow_table, assert_matches_statement


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd_documents")
    variants = [
        (100 + seed, replace_random_words(prose(1, 40), seed, seed % 3))
        for seed in range(9)
    ]
    repetitive = [
        (200, f"{prose(3, 30)}\n" * 3),
        (201, f"{prose(4, 60)} {prose(4, 8)}"),
    ]
    parquet.write_table(
        arrow_table(odd_documents() + variants + repetitive, DOCUMENT_SCHEMA),
        directory / "documents.parquet",
    )
    return str(directory)


@pytest.mark.parametrize(
    "query", [queries.document_quality, queries.near_duplicate_groups]
)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_query_matches_sql(request, spark, tables, query):
    directory = request.getfixturevalue(tables)
    assert_matches_statement(
        query(spark, directory), directory, queries.load_expected_sql(query.__name__)
    )
