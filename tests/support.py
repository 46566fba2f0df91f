"""Test helpers for writing input tables and comparing results."""

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scorebook.definitions import build_sql_definition
from scorebook.sources.folders import Location
from scorebook.sources.schemas import STORED_KEYS, TABLE_SCHEMAS
from scorebook.sources.written import WrittenTable, open_table

NOON = datetime(2019, 10, 1, 12, tzinfo=timezone.utc)

_STAT_LIST_TYPE = "array<struct<stat_id string, value string>>"
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "stat_list": pa.list_(pa.struct({"stat_id": pa.string(), "value": pa.string()})),
}
_COLUMN_DEFAULTS = {
    "pull_id": 1,
    "pulled_at": NOON,
    "fetched_at": NOON,
    "bye_week": False,
}


def append_tables(data_dir, **tables) -> str:
    """Append a Parquet file to each given table in `data_dir`; create other missing tables empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if table_dir.exists() and name not in tables:
            continue
        fields = (
            field.split()
            for field in ddl.replace(_STAT_LIST_TYPE, "stat_list").split(",")
        )
        schema = pa.schema(
            {column: _ARROW_TYPES[type_name] for column, type_name in fields}
        )
        table = pa.Table.from_pylist(
            [_COLUMN_DEFAULTS | row for row in tables.get(name, [])], schema
        )
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        final_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(table, table_dir / ".unfinished")
        (table_dir / ".unfinished").rename(final_path)
    return str(data_dir)


def read_stored_rows(data_dir, name) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_latest_rows(data_dir, name) -> list[dict]:
    """Read a stored table and deduplicate it by key, keeping the row from the latest pull."""
    sorted_rows = sorted(
        read_stored_rows(data_dir, name), key=lambda row: row["pull_id"]
    )
    return list(
        {tuple(map(row.get, STORED_KEYS[name])): row for row in sorted_rows}.values()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(name, data_dir) -> pa.Table:
    """Run the SQL definition `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            conn.register(table, pq.read_table(Path(data_dir) / f"{table}.parquet"))
        return pa.table(conn.sql(build_sql_definition(name)))


def written(spark, table_dir) -> WrittenTable:
    """Open the table that a job wrote to `table_dir`."""
    return open_table(Location(spark, table_dir))


def as_dicts(rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or list of rows to a list of dictionaries."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def as_tuples(rows, *columns) -> list[tuple]:
    """Return the selected columns of each row as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns) for row in as_dicts(rows)), key=_sort_key
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows and duplicate counts match in any order, with floats within `tolerance`."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    if actual and expected:
        assert set(actual[0]) == set(expected[0])
    columns = list(expected[0]) if expected else []
    actual_counts, expected_counts = (
        Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    unmatched = (actual_counts - expected_counts).elements(), (
        expected_counts - actual_counts
    ).elements()
    for actual_row, expected_row in zip(
        *(sorted(rows, key=_sort_key) for rows in unmatched)
    ):
        if not _is_close(actual_row, expected_row, tolerance):
            assert dict(zip(columns, actual_row)) == dict(zip(columns, expected_row))
    assert len(actual) == len(expected)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _sort_key(value):
    if value is None:
        return ()
    if isinstance(value, (tuple, list)):
        return (tuple(map(_sort_key, value)),)
    return (float(f"{value:.7g}") if isinstance(value, float) else value,)


def _is_close(actual, expected, tolerance) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return both_floats and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
