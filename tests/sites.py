"""Helpers for writing small site datasets from Python rows and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from binledger.plain_sql import plain_sql
from binledger.schema import (
    JOURNALS,
    LINK_TYPES,
    NESTED_COLUMN_NAMES,
    NESTED_COMPANIES,
    TABLES,
    Field,
)

_DERIVED_TABLES = {
    *NESTED_COLUMN_NAMES,
    *LINK_TYPES,
    *(journal.name for journal in JOURNALS.values()),
}
EXPORTED_TABLES = {
    name: table for name, table in TABLES.items() if name not in _DERIVED_TABLES
}
EXPORTED_TABLES["companies"] = NESTED_COMPANIES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(7,2)": pa.decimal128(7, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def write_site(site_dir: Path, **tables: list) -> str:
    """Write every table in the export layout, leaving unspecified tables empty."""
    assert set(tables) <= set(EXPORTED_TABLES)
    for table_name in EXPORTED_TABLES:
        write_rows(
            site_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(site_dir)


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write dicts or tuples of leading columns to Parquet. Dates and decimals may be strings."""
    table = EXPORTED_TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    assert all(set(row) <= set(table.columns) for row in records)
    typed_records = [
        {f.name: _coerce_value(f, row.get(f.name)) for f in table.fields}
        for row in records
    ]
    schema = pa.schema([(field.name, _get_arrow_type(field)) for field in table.fields])
    pq.write_table(pa.Table.from_pylist(typed_records, schema), path)


def read_rows(site_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{site_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(site_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each site table."""
    connection = duckdb.connect()
    for table_name in EXPORTED_TABLES:
        path = Path(site_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, with decimals, dates and timestamps as strings for concise assertions."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(str(v) if isinstance(v, Decimal | date) else v for v in row)
        for row in rows
    ]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, with floats rounded and nested values made hashable."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_reference_sql(query: Callable, site_dir: str | Path) -> Counter:
    return to_multiset(connect_duckdb(site_dir).sql(plain_sql(query)).fetchall())


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def _get_arrow_type(field: Field) -> pa.DataType:
    if field.members:
        return pa.struct(
            [(member.name, _get_arrow_type(member)) for member in field.members]
        )
    return _ARROW_TYPES[field.stored_type]


def _coerce_value(field: Field, value):
    if field.members and value is not None:
        return {
            member.name: _coerce_value(member, value.get(member.name))
            for member in field.members
        }
    parser = _TEXT_PARSERS.get(field.stored_type.partition("(")[0])
    return parser(value) if parser and isinstance(value, str) else value
