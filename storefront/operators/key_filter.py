"""Bloom filtering that isolates rows with candidate keys so the rest can skip the shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from storefront.operators.sizing import estimate_num_partitions
from storefront.session import checkpoint_to_table

# Maximum number of rows in a filter's broadcast table, regardless of the number of keys.
FILTER_WORDS = 2**19

_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on the column ``key``, stored as a small table of 64-bit ``words``.

    It matches every row whose key is in the filter or is null. False positives are possible, so an
    exact check must follow. Rows with the same key always get the same result, and a saturated
    filter only produces more false positives.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyBloomFilter:
        """Eagerly build a filter from all keys in ``rows``."""
        return cls._of_hashes(rows.select(xxhash64(key).alias("hash")), key)

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, key: str, row_count: int | None = None
    ) -> KeyBloomFilter:
        """Eagerly build a filter from the duplicate keys in ``rows``, shuffling only key hashes.

        The rows are counted to size the partitions unless an approximate ``row_count`` is given.
        """
        num_partitions = estimate_num_partitions(
            rows.sparkSession, rows.count() if row_count is None else row_count
        )
        hashes = _cap_duplicates_per_batch(rows.select(xxhash64(key).alias("hash")))
        hash_counts = hashes.repartition(num_partitions, "hash").groupBy("hash").count()
        return cls._of_hashes(hash_counts.where(col("count") > 1), key)

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key: str) -> KeyBloomFilter:
        words = hashes.groupBy(_word(col("hash")).alias("_word"))
        return cls(
            key,
            checkpoint_to_table(words.agg(bit_or(_bits(col("hash"))).alias("_bits"))),
        )

    def split(
        self, rows: DataFrame, also: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(matched, unmatched)`` rows; any that satisfy ``also`` count as matched."""
        key_hash = xxhash64(self.key)
        might_contain = col("_bits").bitwiseOR(_bits(key_hash)) == col("_bits")
        is_candidate = might_contain | col(self.key).isNull()
        is_match = (is_candidate if also is None else is_candidate | also).eqNullSafe(
            True
        )
        joined = rows.join(
            broadcast(self.words), _word(key_hash) == col("_word"), "left"
        )
        return joined.where(is_match).select(rows.columns), joined.where(
            ~is_match
        ).select(rows.columns)

    def pick(self, rows: DataFrame) -> DataFrame:
        return self.split(rows)[0]


def _cap_duplicates_per_batch(hashes: DataFrame) -> DataFrame:
    """Keep at most two occurrences of each hash per Arrow batch, enough to detect duplicates.

    This reduces hot-key skew like a partial aggregation, but without building a hash table of all
    the keys in the partition.
    """

    def cap_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            yield pa.record_batch(
                {"hash": np.concatenate([values, values[counts > 1]])}
            )

    return hashes.mapInArrow(cap_duplicates, hashes.schema)


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS


def _bits(key_hash: Column) -> Column:
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
