"""Row-level validation of a table's declared constraints.

Each checked row has an ``outcome``: the first constraint it violates, or null if none so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from storefront.operators.skew import all_not_null, get_first_per_key, lookup_join
from storefront.schema import Field, Table

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING = "missing"
TOO_LONG = "too_long"
ORPHAN = "orphan"
DUPLICATE = "duplicate"


def is_too_long(fields: Sequence[Field]) -> Column:
    bounded_fields = [field for field in fields if field.max_length]
    return reduce(
        or_, (length(field.name) > field.max_length for field in bounded_fields)
    )


def check_column_constraints(fields: Sequence[Field]) -> Column:
    """Return the outcome of the not-null and maximum length checks."""
    required_cols = [field.name for field in fields if field.required]
    return when(~all_not_null(*required_cols), MISSING).when(
        is_too_long(fields), TOO_LONG
    )


def flag_orphans(
    checked_rows: DataFrame, table: Table, parents: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Flag rows whose foreign key isn't in ``parents``, keeping any earlier outcome.

    Only the distinct keys are anti-joined with ``parents``; unmatched keys are then joined back.
    """
    foreign_key = table.parent.key
    orphan_keys = (
        checked_rows.select(foreign_key)
        .distinct()
        .join(parents, foreign_key, "left_anti")
        .withColumn("_orphan", lit(ORPHAN))
    )
    return (
        lookup_join(checked_rows, orphan_keys, [foreign_key], salt_cols)
        .withColumn("outcome", coalesce("outcome", "_orphan"))
        .select(*checked_rows.columns)
    )


def accepted_rows(
    checked_rows: DataFrame, table: Table, position_cols: Sequence[str]
) -> DataFrame:
    """Return valid rows deduplicated by key, keeping the first in ``position_cols`` order."""
    valid_rows = checked_rows.where(col("outcome").isNull()).drop("outcome")
    return get_first_per_key(valid_rows, [table.key], position_cols)


def rejected_rows(
    checked_rows: DataFrame, accepted: DataFrame, position_cols: Sequence[str]
) -> DataFrame:
    """Return rows not in ``accepted``. The join has no hot key, as ``position_cols`` is unique."""
    return checked_rows.join(
        accepted.select(*position_cols), list(position_cols), "left_anti"
    ).fillna(DUPLICATE, ["outcome"])
