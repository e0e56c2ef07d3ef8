"""Helpers to remove carriage returns left in label columns by Windows line endings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, trim, when

from storefront.schema import Table

CARRIAGE_RETURN = "\r"


def has_carriage_return(name: str) -> Column:
    return col(name).contains(CARRIAGE_RETURN)


def clean_label(name: str) -> Column:
    """Remove carriage returns, then trim spaces. Values without a carriage return are unchanged."""
    cleaned = trim(replace(name, lit(CARRIAGE_RETURN)))
    return when(has_carriage_return(name), cleaned).otherwise(col(name))


def clean_labels(rows: DataFrame, table: Table) -> DataFrame:
    """Clean the table's label columns that are present in ``rows``."""
    columns = set(rows.columns)
    return rows.withColumns(
        {name: clean_label(name) for name in table.labels if name in columns}
    )
