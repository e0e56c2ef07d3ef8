"""Skew-resistant joins and window computations.

Typical hot keys are the shared guest account, a crawler's session or a wholesale order. A plain
join or window sends all rows for a key to one task. These helpers split hot keys across tasks
while producing exactly the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    first,
    floor,
    greatest,
    lead,
    least,
    lit,
    log1p,
    octet_length,
    pmod,
    sequence,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from storefront.functions.calendar import time_bucket
from storefront.functions.numbers import total
from storefront.session import checkpoint_to_table

MAX_HOT_KEYS = 10_000
MIN_SLICE_ROWS = 1_000
BLOCK_SECONDS = 900

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` with few rows per key, salting the hot keys.

    Supports inner, left, semi and anti joins. A key with more than ``1 / MAX_HOT_KEYS`` of the
    facts is split into salt buckets of that size by hashing ``salt_cols``. Only hot keys have their
    lookup rows replicated, once per salt. Fewer than ``MAX_HOT_KEYS`` keys can be that large, which
    bounds the broadcast size. Identical fact rows can be salted by their input partition using
    ``spark_partition_id()``.

    Key counts come from ``reference_df`` if given, since a stream cannot be counted in advance.
    """
    keys = list(keys)
    count_source = facts if reference_df is None else reference_df
    key_counts = count_source.where(all_not_null(*keys)).groupBy(*keys).count()
    rows_per_salt = key_counts.agg(
        greatest(F.sum("count") / MAX_HOT_KEYS, lit(MIN_SLICE_ROWS))
    )
    hot_keys = broadcast(
        key_counts.select(
            *keys, ceil(col("count") / rows_per_salt.scalar()).alias("_slices")
        ).where(col("_slices") > 1)
    )
    num_salts = coalesce("_slices", lit(1))
    row_hash = xxhash64(*salt_cols)
    # Null join keys never match, so they can go to any partition.
    salt = when(all_not_null(*keys), pmod(row_hash, num_salts)).otherwise(row_hash)
    salted_facts = (
        facts.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_slices")
    )
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_slices")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
) -> DataFrame:
    """Left join to a lookup that is usually small, such as a list of exceptions.

    The lookup is materialized and measured eagerly. If it fits in ``MAX_BROADCAST_BYTES``, it is
    broadcast to avoid shuffling the facts. Otherwise, this falls back to `salted_join`.
    """
    lookup = checkpoint_to_table(lookup)
    if (
        lookup.agg(estimate_broadcast_bytes(lookup.columns)).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return facts.join(broadcast(lookup), list(keys), "left")
    return salted_join(facts, lookup, keys, salt_cols, "left")


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the in-memory broadcast size of ``columns``."""
    return total(estimate_row_bytes(columns))


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate one row's contribution to `estimate_broadcast_bytes`."""
    text = concat_ws("", *(col(name).cast("string") for name in columns))
    return octet_length(text) + _BYTES_PER_ROW


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(rows) if fits_broadcast(size_bytes) else rows


def all_not_null(*columns: str) -> Column:
    """Build a predicate that all columns are non-null, in a form that supports Parquet pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def time_block(timestamp_col: str) -> Column:
    """Return the time bucket used to partition a user's or session's history."""
    return time_bucket(timestamp_col, BLOCK_SECONDS)


def value_bucket(name: str) -> Column:
    """Return a log-scale histogram bucket, spanning about 0.1% of the value's magnitude."""
    value = col(name).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * 1000)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that starts at 0."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b, lit(0)))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
    only: Column | None = None,
) -> DataFrame:
    """Add ``measures`` aggregated over each key's preceding rows, excluding the current row.

    ``block`` splits a key's rows into buckets and must be non-null and non-decreasing in ``order``.
    Each bucket is aggregated independently, subtotals are accumulated across the buckets' last
    rows, and each bucket then merges in the result of the preceding buckets. A task therefore sees
    one bucket of a key, or one row per bucket, but never the whole key. If ``block`` is None, rows
    are range-partitioned into equal-sized buckets, which costs an extra shuffle but also splits
    bursts of rows with the same timestamp.

    ``order`` must have no ties, so that a retried task selects the same last rows.
    If ``only`` is given, only matching rows are returned and the rest are filtered out early.
    """
    output_filter = lit(True) if only is None else only
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    preceding_rows = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = _cross_bucket_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_bucket = Window.partitionBy(*keys, "_block")

    partial_aggs, carry_aggs, merged_aggs = {}, {}, {}
    for name, measure in measures.items():
        carry_col = f"_carry_{name}"
        subtotal = measure.merge(col(name), measure.value)
        partial_aggs[name] = measure.aggregate(measure.value).over(preceding_rows)
        carry_aggs[carry_col] = when(
            _is_last_in_bucket(), measure.aggregate(subtotal).over(preceding_buckets)
        )
        merged_aggs[name] = measure.merge(col(name), F.max(carry_col).over(full_bucket))
    return (
        _partition_by_bucket(rows, keys, block, order)
        .withColumn("_lane", lead("_block").over(bucket_window))
        .withColumn("_needs_carry", bool_or(output_filter).over(bucket_window))
        .withColumns(partial_aggs)
        .where(output_filter | _is_last_in_bucket())
        .withColumns(carry_aggs)
        .where("_needs_carry")
        .withColumns(merged_aggs)
        .where(output_filter)
        .drop("_block", "_lane", "_needs_carry", *carry_aggs)
    )


def with_next_value(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the next row's ``value`` per key as ``name``, bucketed like `with_running_aggregates`."""
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    next_bucket_value = lead("_opening").over(_cross_bucket_window(keys))
    return (
        _partition_by_bucket(rows, keys, block, order)
        .withColumns(
            {
                name: lead(value).over(bucket_window),
                "_opening": first(value).over(bucket_window),
                "_lane": lead("_block").over(bucket_window),
            }
        )
        .withColumn(
            name, when(_is_last_in_bucket(), next_bucket_value).otherwise(col(name))
        )
        .drop("_block", "_lane", "_opening")
    )


def _partition_by_bucket(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[Column | str],
) -> DataFrame:
    if block is None:
        rows = rows.repartitionByRange(*keys, *order)
        block = spark_partition_id()
    # Repartition explicitly, or Spark would reuse an existing partitioning by key alone and leave
    # each hot key in a single task.
    return rows.withColumn("_block", block).repartition(*keys, "_block")


def _is_last_in_bucket() -> Column:
    return col("_lane").isNull()


def _cross_bucket_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the last rows of a key's buckets. Other rows stay grouped by bucket."""
    return Window.partitionBy(*keys, "_lane").orderBy("_block")
