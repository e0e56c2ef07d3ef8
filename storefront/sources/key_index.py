"""Key lookups against a large history table, at a cost that scales with the delivery size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, broadcast, call_function, col, desc, lit

from storefront.operators.key_filter import KeyBloomFilter
from storefront.operators.sizing import sort_in_chunks
from storefront.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    estimate_row_bytes,
    union_all,
)
from storefront.session import checkpoint_to_table
from storefront.sources.store import StoredTable

MAX_KEY_RANGES = 64

# Keys differing only in their last N bytes share a range; the smallest N within the limit is used.
_SUFFIX_LENGTHS = (3, 5, 7, 2**30)
_RANGES_PER_GROUP = 8

# Per-range statistics and the aggregate function that merges each one.
_RANGE_AGGREGATES = {"low": "min", "high": "max", "size": "sum", "keys": "sum"}


def rows_with_keys(stored_df: DataFrame, delivery_df: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose string ``key`` occurs in the delivery.

    The delivery's keys are summarized as a few narrow ranges, so Parquet min/max statistics can
    skip other data; an old key among new ones only adds one more range. The remaining rows are
    semi-joined with the keys, without a shuffle unless the keys are too large to broadcast. In that
    case a `KeyBloomFilter` drops most non-matching stored rows before the shuffle.
    """
    keys = delivery_df.select(key).dropna()
    range_predicate, size_bytes, _ = _key_ranges(keys, key)
    candidates_df = stored_df.where(range_predicate)
    if not fits_broadcast(size_bytes):
        candidates_df = KeyBloomFilter.of(keys, key).pick(candidates_df)
    lookup_keys_df = broadcast_if_small(keys.distinct(), size_bytes)
    return candidates_df.join(lookup_keys_df, key, "left_semi").select(
        stored_df.columns
    )


def _key_ranges(keys: DataFrame, key: str) -> tuple[Column, int, int]:
    """Compute a range predicate covering all keys, their broadcast size and count in one pass."""
    range_stats = (
        _ranges_per_batch(keys, key)
        .groupBy("suffix", "prefix")
        .agg(
            *(
                call_function(agg_func, col(name)).alias(name)
                for name, agg_func in _RANGE_AGGREGATES.items()
            )
        )
        .orderBy(desc("suffix"))
        .take(len(_SUFFIX_LENGTHS) * MAX_KEY_RANGES + 1)
    )
    # Rows are sorted coarsest first, so each granularity is complete until one has too many ranges.
    ranges = []
    for suffix_length in reversed(_SUFFIX_LENGTHS):
        finer_ranges = [row for row in range_stats if row.suffix == suffix_length]
        if len(finer_ranges) > MAX_KEY_RANGES:
            break
        ranges = finer_ranges
    range_predicate = _in_ranges(
        col(key), sorted((row.low, row.high) for row in ranges)
    )
    return (
        range_predicate,
        sum(row.size for row in ranges),
        sum(row.keys for row in ranges),
    )


def _ranges_per_batch(keys: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate key ranges per Arrow batch, as Spark uses a sort aggregate for a string min.

    If a granularity has too many ranges, only enough are returned to show it exceeds the limit.
    """
    suffix_lengths = _SUFFIX_LENGTHS
    aggregations = list(_RANGE_AGGREGATES.items())
    range_limit = MAX_KEY_RANGES + 1

    def aggregate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = batch.columns
            key_bytes = values.cast(pa.string()).cast(pa.binary())
            counts = pa.repeat(1, len(batch))
            ranges = pa.table(
                dict(prefix=key_bytes, low=values, high=values, size=sizes, keys=counts)
            )
            for trimmed_length, suffix_length in pairwise((0, *suffix_lengths)):
                prefix = pc.binary_slice(
                    ranges["prefix"], 0, trimmed_length - suffix_length
                )
                finer_ranges = ranges.set_column(0, "prefix", prefix)
                merged = finer_ranges.group_by("prefix", use_threads=False).aggregate(
                    aggregations
                )
                stats = {
                    name: merged[f"{name}_{agg_func}"]
                    for name, agg_func in aggregations
                }
                ranges = pa.table({"prefix": merged["prefix"], **stats})
                capped = ranges.slice(0, range_limit)
                yield from capped.append_column(
                    "suffix", pa.repeat(suffix_length, len(capped))
                ).to_batches()

    key_type = keys.schema[key].dataType.simpleString()
    schema = f"prefix binary, low {key_type}, high {key_type}, size bigint, keys bigint, suffix bigint"
    return keys.select(key, estimate_row_bytes([key]).alias("_size")).mapInArrow(
        aggregate_ranges, schema
    )


def _in_ranges(key: Column, ranges: list[tuple[str, str]]) -> Column:
    """Build a predicate for the sorted ranges, grouping them to limit comparisons per row."""
    if len(ranges) <= _RANGES_PER_GROUP:
        return reduce(or_, (key.between(low, high) for low, high in ranges), lit(False))
    group = ranges[:_RANGES_PER_GROUP]
    remaining = ranges[_RANGES_PER_GROUP:]
    upper_bound = max(high for _, high in group)
    return ((key <= upper_bound) & _in_ranges(key, group)) | _in_ranges(key, remaining)


class DeduplicationIndex(StoredTable):
    """An index of the distinct rows delivered so far, stored in runs sorted by the first column.

    It acts as streaming state that never expires, but uses no memory and needs no watermark.
    """

    @property
    def key(self) -> str:
        return self.schema.names[0]

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the indexed rows whose key occurs in ``rows``."""
        return rows_with_keys(self.read(), rows, self.key)

    def compare(
        self, rows: DataFrame, keys: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the distinct rows not yet indexed and the `matching` rows, in one eager lookup.

        ``keys`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to read.
        """
        columns = self.schema.names
        is_new = col("_is_new")
        combined_df = rows.select(*columns, lit(True).alias("_is_new"))
        if self.batches():
            existing_df = self.matching(rows if keys is None else keys)
            combined_df = union_all(
                [combined_df, existing_df.withColumn("_is_new", lit(False))]
            )
        flagged_df = checkpoint_to_table(
            combined_df.groupBy(*columns).agg(bool_and(is_new).alias("_is_new"))
        )
        return flagged_df.where(is_new).select(columns), flagged_df.where(
            ~is_new
        ).select(columns)

    def repeats(self, rows: DataFrame) -> KeyBloomFilter:
        """Build a Bloom filter of the keys that are duplicated in ``rows`` or already indexed."""
        keys = rows.select(self.key).dropna()
        key_count = None
        if self.batches():
            range_predicate, size_bytes, key_count = _key_ranges(keys, self.key)
            stored_keys_df = self.read().where(range_predicate).select(self.key)
            if fits_broadcast(size_bytes):
                stored_keys_df = stored_keys_df.join(
                    broadcast(keys), self.key, "left_semi"
                )
            else:
                key_count += stored_keys_df.count()
            keys = stored_keys_df.union(keys)
        return KeyBloomFilter.of_repeats(keys, self.key, key_count)

    def add(
        self,
        rows: DataFrame,
        label: str,
        unique_df: DataFrame | None = None,
        compared: bool = False,
    ) -> DataFrame:
        """Index the rows, and return those that were new when this label was first added.

        ``unique_df`` holds extra rows that didn't match the `repeats` filter, so need no
        deduplication. ``compared`` means ``rows`` are the new rows from `compare`. They skip the
        lookup and are returned without ``unique_df``, unless the label was already added.
        """
        if batch := self.batch(label):
            return self.read([batch])
        self.compact_if_due(lambda df: df.orderBy(self.key))
        new_df = rows.select(self.schema.names)
        if compared:
            sorted_runs_df = sort_in_chunks(new_df, self.key)
        else:
            new_df = new_df.distinct()
            if self.batches():
                new_df = new_df.subtract(self.matching(rows))
            sorted_runs_df = new_df.sortWithinPartitions(self.key)
        if unique_df is not None:
            sorted_runs_df = sorted_runs_df.union(
                sort_in_chunks(unique_df.select(self.schema.names), self.key)
            )
        batch = self.append(sorted_runs_df, label)
        return new_df if compared else self.read([batch])
