"""Parse the shop's CSV lines into typed records.

Spark's CSV reader tolerates malformed quoting, accepts values like ``1e3`` or ``2024-1-5``, and
can't distinguish an omitted field from an explicit null. A load must detect all of these, so the
format is defined here as regular expressions, which Spark applies to every line in the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    when,
)

from storefront.operators.constraints import (
    BAD_VALUE,
    MALFORMED,
    check_column_constraints,
)
from storefront.schema import MONEY, Field, Table

NULL_TEXT = r"\N"

# Options that make Spark's CSV writer produce this format.
WRITER_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_TEXT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'

# Accepted format for each type. The cast then rejects invalid dates and overflows.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "int": r"-?[0-9]+",
    MONEY: r"-?[0-9]+(?:\.[0-9]+)?",
}


def is_header() -> Column:
    return col("line_no") == 1


def is_blank() -> Column:
    return col("line_text").isin("", "\r")


def parse_records(lines_df: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and a row-level validation ``outcome`` to each line.

    An empty field takes its column's default, while ``\\N`` stays null.
    """
    fields = table.file_fields
    raw_cols = {field: f"_text_{field.name}" for field in fields}
    cells = col("_cells")
    has_parse_error = reduce(
        or_,
        (
            col(field.name).isNull() & ~col(raw_col).isin("", NULL_TEXT)
            for field, raw_col in raw_cols.items()
        ),
    )
    outcome = (
        when(cells.isNull() | (size(cells) != len(fields)), MALFORMED)
        .when(has_parse_error, BAD_VALUE)
        .otherwise(check_column_constraints(table.file_fields))
    )
    return (
        lines_df.withColumn("_record", _strip_line_ending(col("line_text")))
        .withColumn("_cells", _split_record(col("_record")))
        .withColumns(
            {
                raw_col: _unquote(get(cells, i))
                for i, raw_col in enumerate(raw_cols.values())
            }
        )
        .withColumns(
            {
                field.name: _parse_value(col(raw_col), field)
                for field, raw_col in raw_cols.items()
            }
        )
        .withColumn("outcome", outcome)
        .drop("_record", "_cells", *raw_cols.values())
    )


def _strip_line_ending(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _split_record(record: Column) -> Column:
    """Split a record into cells, keeping their quotes; return null if the quoting is malformed."""
    has_valid_quoting = record.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),)*+(?:{_FIELD_PATTERN})\z"
    )
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        has_valid_quoting, cells
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _parse_value(text: Column, field: Field) -> Column:
    parsed = when(text != NULL_TEXT, text)
    if field.type != "string":
        parsed = when(
            text.rlike(rf"\A{_TYPE_PATTERNS[field.type]}\z"), text.try_cast(field.type)
        )
    return when(text == "", lit(field.default).cast(field.type)).otherwise(parsed)
