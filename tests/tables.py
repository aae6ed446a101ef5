"""Helpers for writing small input tables and comparing results with their reference SQL."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, Row

from daybook.definitions import render_definition
from daybook.functions.rules import RESIDENCY_YEARS
from daybook.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Each residency year's id equals its year number.
OCCUPATIONS = [
    {"region": "eu", "id": id_, "name": name, "label": name.upper()}
    for id_, name in enumerate(["student", *RESIDENCY_YEARS, "specialist"])
]


def day(text: str) -> date:
    return date.fromisoformat(text)


def inclusive_date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def get_value_changes(daily_rows: list[Row], column: str) -> list[tuple[str, object]]:
    """Return (date, value) for each day on which a column takes a new value in one user's rows."""
    runs = groupby(
        sorted(daily_rows, key=lambda row: row.date), lambda row: row[column]
    )
    return [(str(next(rows).date), value) for value, rows in runs]


def version(number=1, updated="2020-01-01", created="2020-01-01", **overrides) -> dict:
    """Build a profile version row, by default for an EU student with user id 1."""
    return {
        "region": "eu",
        "user_id": 1,
        "version": number,
        "created_at": created and datetime.fromisoformat(created),
        "updated_at": updated and datetime.fromisoformat(updated),
        "profession": "student",
        **overrides,
    }


def make_delivery(delivery_id: int, *args, **overrides) -> dict:
    metadata = {"delivery_id": delivery_id, "received_at": datetime(2022, 1, 15)}
    return {**metadata, **version(*args, **overrides)}


def add_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    types = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in SCHEMAS[table_name].columns.items()
    }
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. They default to empty, except that every user gets an account."""
    users = {
        (row["region"], row["user_id"]) for row in tables.get("profile_versions", [])
    }
    tables.setdefault(
        "user_accounts", [{"region": region, "id": id_} for region, id_ in users]
    )
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def query(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df: DataFrame) -> Counter:
    return Counter(as_tuples(df.toArrow()))


def assert_matches_reference_sql(
    result_df: DataFrame, folder: str, name: str, after_feed: bool = False
) -> int:
    """Compare column names, types and rows, including duplicates. Return the row count."""
    actual, expected = result_df.toArrow(), query(
        folder, render_definition(name, after_feed)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    sort_keys = [(column, "ascending") for column in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.select(exact_cols).columns != expected.select(exact_cols).columns:
        actual_rows, expected_rows = (
            Counter(as_tuples(table.select(exact_cols))) for table in (actual, expected)
        )
        pytest.fail(
            f"{name}: extra {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"
        )
    for column in set(actual.schema.names) - set(exact_cols):
        assert actual[column].is_null() == expected[column].is_null()
        assert_allclose(
            actual[column].drop_null(), expected[column].drop_null(), rtol=1e-9
        )
    return actual.num_rows


def find_files_with_user(output: str, region: str, user_id: int) -> list[str]:
    """Return the output files containing rows for the user, excluding the erased_users table."""
    files = f"read_parquet('{output}/**/*.parquet', union_by_name=true, hive_partitioning=false)"
    sql = f"""SELECT DISTINCT filename FROM {files}
              WHERE if(source = 'user_accounts', id, user_id) = {user_id}
              AND (region = '{region}' OR filename LIKE '%/region={region}/%')
              AND NOT starts_with(filename, '{output}/erased_users/')"""
    return [name for (name,) in duckdb.connect().sql(sql).fetchall()]
