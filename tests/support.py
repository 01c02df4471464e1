"""Test helpers for building input tables and comparing results."""

import math
import uuid
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from highseason.definitions import load_sql_definition
from highseason.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "decimal(20,8)": pa.decimal128(20, 8),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder, **tables) -> str:
    """Write all input tables from row tuples. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        add_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_rows(folder, table_name, rows) -> None:
    """Append a Parquet file to an input table atomically, so a running stream never reads a partial file."""
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_path / "_incoming")
    (table_path / "_incoming").rename(table_path / f"{uuid.uuid4().hex}.parquet")


def query(folder, sql) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def query_expected_rows(folder, job) -> list[dict]:
    return query(folder, load_sql_definition(job))


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps as naive UTC datetimes."""
    table = df.toArrow()
    return table.cast(pa.schema(map(_strip_timezone, table.schema))).to_pylist()


def collect_by_key(df, *key_cols) -> dict:
    """Collect a DataFrame's rows into a dict keyed by `key_cols`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[col] for col in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, ignoring order. Doubles use a 1e-9 tolerance; other values must match exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n{actual_row} instead of\n{expected_row}"


def month_keys(first_month: int, count: int) -> list[int]:
    start = first_month // 100 * 12 + first_month % 100 - 1
    return [month // 12 * 100 + month % 12 + 1 for month in range(start, start + count)]


def make_series_rows(
    region_key: int, first_month: int, nights, market_key: int = 1
) -> list[tuple]:
    """Build hotel rows for consecutive months, with one traveller per row."""
    return [
        (key, region_key, market_key, 1, value)
        for key, value in zip(month_keys(first_month, len(nights)), nights)
    ]


def list_data_files(folder) -> set[Path]:
    return {path for path in Path(folder).rglob("part-*") if path.is_file()}


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _strip_timezone(field: pa.Field) -> pa.Field:
    return (
        field.with_type(pa.timestamp("us"))
        if pa.types.is_timestamp(field.type)
        else field
    )


def _order(row: dict):
    values = [
        value.normalize() if isinstance(value, Decimal) else value
        for value in row.values()
    ]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        round(value, 4) for value in values if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, dict):
        return list(found) == list(wanted) and all(
            map(_values_match, found.values(), wanted.values())
        )
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return (
        math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(found, float)
        else found == wanted
    )
