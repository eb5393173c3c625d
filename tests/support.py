"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embergrid.operators.cleaning import FEED_FIELDS
from embergrid.queries import catalog
from embergrid.queries.statements import expected_sql
from embergrid.sources.tables import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "hotspots": "pull_id bigint, landed_at timestamp_ntz, source_api string, "
    + ", ".join(f"{name} string" for name in FEED_FIELDS),
    "study_grids": "study_id bigint, cell_id bigint, min_lon double, min_lat double, max_lon double, max_lat double",
}


def make_hotspot(
    longitude=-120.0, latitude=40.0, acq_date="2024-10-01", acq_time="1200", **overrides
) -> dict:
    """Build a raw hotspot feed row with valid defaults."""
    row = {
        "pull_id": 1,
        "landed_at": datetime(2024, 10, 1, 18),
        "source_api": "THERM_K1_NRT",
        "longitude": longitude,
        "latitude": latitude,
        "acq_date": acq_date,
        "acq_time": acq_time,
        "frp": 10,
        "bright_ti4": 300,
        "confidence": "l",
        **overrides,
    }
    return {
        name: str(value) if name in FEED_FIELDS and value is not None else value
        for name, value in row.items()
    }


def lookup(
    lookup_id=1, longitude=-120.0, latitude=40.0, url="site-a", **overrides
) -> dict:
    """Build a row for a successful point lookup."""
    body = json.dumps(
        {"properties": {"forecastHourly": url, "gridId": "ABC", "gridX": 3, "gridY": 4}}
    )
    location = {"lookup_id": lookup_id, "longitude": longitude, "latitude": latitude}
    return {
        **location,
        "fetched_at": datetime(2024, 9, 28),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def period(
    start="2024-10-02T12:00:00-06:00",
    temperature=70,
    wind="10 mph",
    direction="N",
    humidity=30,
) -> dict:
    """Build one hourly forecast period."""
    weather = {
        "temperature": temperature,
        "windSpeed": wind,
        "windDirection": direction,
    }
    return {"startTime": start, **weather, "relativeHumidity": {"value": humidity}}


def make_response(
    fetch_id=1, periods=(), url="site-a", fetched_at=datetime(2024, 10, 1), **overrides
) -> dict:
    """Build a row for a successful forecast response."""
    body = json.dumps({"properties": {"periods": list(periods)}})
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def reference_connected_components(nodes: Iterable, get_neighbors: Callable) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    nodes, labels = set(nodes), {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node in nodes and node not in labels:
                labels[node] = start
                stack.extend(get_neighbors(node))
    return labels


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or a landing table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame that Spark must evaluate at runtime rather than constant-fold."""
    return spark.createDataFrame(
        arrow_table(rows, schema), TABLE_SCHEMAS.get(schema, schema)
    ).coalesce(2)


def write_landing_tables(folder: Path, **tables: Iterable) -> str:
    """Write all landing tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def expected_rows(data_dir: str, name: str) -> list[dict]:
    """Run the DuckDB reference query `name` and return its rows."""
    return run_sql(data_dir, expected_sql(name)).to_pylist()


def assert_matches_sql(
    spark: SparkSession, data_dir: str, name: str, result: DataFrame | None = None
) -> None:
    """Assert that query `name` (or `result`, if given) has the same columns and rows as its DuckDB reference."""
    result = catalog()[name](spark, data_dir) if result is None else result
    assert_matches_statement(result, data_dir, expected_sql(name))


def assert_matches_statement(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, zip(*expected.to_pydict().values()))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
