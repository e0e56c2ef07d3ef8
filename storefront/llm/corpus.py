"""Helpers for reading corpus tables, deterministic sampling, and excluding documents by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from storefront.operators.skew import lookup_join

_UNIFORM_BITS = 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in the open interval (0, 1), reproducible across runs."""
    return (
        shiftrightunsigned(xxhash64(*cols), 64 - _UNIFORM_BITS) + 0.5
    ) / 2.0**_UNIFORM_BITS


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_ids``, keeping all columns.

    Rows with the same ``doc_id`` are kept or dropped together. Rows with a null ``doc_id`` are
    dropped because they cannot be checked against the exclusion list. Document text is not
    shuffled unless the list is too large to broadcast.
    """
    exclusion_flags = excluded_ids.select(
        "doc_id", lit(True).alias("listed")
    ).distinct()
    keyed_docs = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    joined = lookup_join(
        keyed_docs, exclusion_flags, ["doc_id"], [spark_partition_id()]
    )
    return joined.where(col("listed").isNull()).select("row.*")
