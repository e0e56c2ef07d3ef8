"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storefront import schema
from storefront.definitions import build_standalone_sql
from storefront.schema import Table
from storefront.sources.shop import table_path

ALL_TABLES = (*schema.SHOP_TABLES, schema.ORDER_REVISIONS, schema.CSV_LINES)

# Disable automatic broadcast joins and partition coalescing to get the plans used for large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

EXPORTED_QUERIES = {
    "result_funnel": "funnel",
    "result_cart_abandonment": "cart_abandonment",
    "result_funnel_device": "funnel_by_device",
    "result_revenue_summary": "revenue_summary",
    "result_mau": "monthly_active_users",
    "result_dau_mau": "stickiness",
    "result_arpu": "monthly_arpu",
    "result_cohort_wide": "cohort_retention_wide",
    "result_cohort_long": "cohort_retention_long",
    "result_channels": "channel_performance",
    "result_channel_revenue": "channel_revenue_share",
    "result_categories": "category_performance",
    "result_top_10_products": "top_products",
    "result_buyer_segments": "buyer_segments",
    "result_weekly_trend": "weekly_revenue",
}

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    schema.MONEY: (pa.decimal128(10, 2), Decimal),
}

_DEFAULT_VALUES = {
    "string": "x",
    "int": 1,
    "bigint": 1,
    "boolean": False,
    "date": "2024-01-01",
    "timestamp_ntz": "2024-01-01",
    schema.MONEY: "10.00",
}

parse_timestamp = datetime.fromisoformat
parse_date = date.fromisoformat


def create_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build a typed Arrow table, parsing strings and filling omitted key or required columns."""
    columns = {}
    for field in table.fields + table.undeclared:
        arrow_type, parse = _TYPES[field.type]
        default = _DEFAULT_VALUES[field.type] if field.required else None
        values = [
            row.get(
                field.name, f"{row_number:04d}" if field.name == table.key else default
            )
            for row_number, row in enumerate(rows, 1)
        ]
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[field.name] = pa.array(parsed, arrow_type)
    return pa.table(columns)


def write_tables(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


class DataFrameFactory:
    """``make.events("user_id event_type", ("u1", "visit"))`` and likewise for every table."""

    def __init__(self, spark) -> None:
        self.spark = spark

    def of(self, table: Table, rows: list[dict]):
        return self.spark.createDataFrame(
            create_arrow_table(table, rows), table.stored_ddl
        )

    def plain(self, **columns: list):
        return self.spark.createDataFrame(pa.table(columns))

    def __getattr__(self, name: str):
        for table in ALL_TABLES:
            if table.name == name:
                return lambda column_names, *rows: self.of(
                    table,
                    [dict(zip(column_names.split(), row, strict=True)) for row in rows],
                )
        raise AttributeError(name)


def rows(frame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the tables in ``data_dir`` and the shared views."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.stored_as)
    return duckdb.from_arrow(
        connection.sql(build_standalone_sql(query)).to_arrow_table()
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [value for value in row if isinstance(value, float)]

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    actual = actual if isinstance(actual, list) else rows(actual)
    assert sorted(actual, key=sort_key) == [
        with_float_tolerance(row) for row in sorted(expected, key=sort_key)
    ]


def list_files(directory: str) -> set[str]:
    return {str(path) for path in Path(directory).rglob("*") if path.is_file()}


def assert_close_counts(estimates_df, exact_rows: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    estimated_rows = rows(estimates_df)
    assert len(estimated_rows) == len(exact_rows) > 0
    expected = {row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact_rows}
    assert {row[:-1]: row[-1] for row in estimated_rows} == expected
