"""Partition sizing helpers that limit the rows each task holds in memory.

Spark sizes tasks by compressed bytes. Events compress so well that a task can receive millions of
rows, causing sorts and hash tables to spill to disk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from storefront.session import checkpoint_to_table

ROWS_PER_TASK = 250_000

_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_BYPASS_MERGE_THRESHOLD = "spark.shuffle.sort.bypassMergeThreshold"


def estimate_num_partitions(spark: SparkSession, count: int) -> int:
    """Estimate the partitions needed for ``count`` rows, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK + 1)


def is_shuffle_buffered(spark: SparkSession, count: int) -> bool:
    """Return whether scan tasks buffer all their rows when `clustered` shuffles ``count`` rows.

    Spark writes shuffle output directly to disk only if the partition count is within the bypass
    merge threshold.
    """
    threshold = spark.sparkContext.getConf().get(_BYPASS_MERGE_THRESHOLD, "200")
    return estimate_num_partitions(spark, count) > int(threshold)


@contextmanager
def scans_sized_for(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily raise the minimum number of file scan partitions to fit ``count`` rows.

    The target comes from `estimate_num_partitions`, but row groups limit how far files can be
    split. The setting is session-wide, so it also affects concurrent jobs.
    """
    previous = spark.conf.get(_MIN_SCAN_TASKS, None)
    spark.conf.set(
        _MIN_SCAN_TASKS, max(estimate_num_partitions(spark, count), int(previous or 0))
    )
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_MIN_SCAN_TASKS)
        else:
            spark.conf.set(_MIN_SCAN_TASKS, previous)


def clustered(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition rows for a write partitioned on the ``by`` columns.

    Output partitions are counted eagerly and packed into tasks sequentially. A partition of up to
    ``ROWS_PER_TASK`` rows produces one file; larger ones are split into chunks of about that size.
    """
    partition_hash = xxhash64(*by).alias("_partition")
    sizes = checkpoint_to_table(
        rows.groupBy(partition_hash).agg(F.count("*").alias("_rows"))
    )
    total_rows = sizes.agg(F.sum("_rows")).first()[0] or 0
    if total_rows <= ROWS_PER_TASK:
        return rows.hint("rebalance", *by)
    num_tasks = estimate_num_partitions(rows.sparkSession, total_rows)
    size = col("_rows")
    offsets = sizes.withColumn(
        "_start", F.sum(size).over(Window.orderBy("_partition")) - size
    )
    num_splits = ceil(size / ROWS_PER_TASK)
    # Include the input partition ID so that exact duplicates can be spread across tasks.
    salt = xxhash64(*rows.columns, spark_partition_id())
    split_offset = when(
        num_splits > 1, pmod(salt, num_splits) * size / num_splits
    ).otherwise(0)
    midpoint = col("_start") + split_offset + size / num_splits / 2
    return (
        rows.select("*", partition_hash)
        .join(broadcast(offsets), "_partition", "left")
        .withColumn("_task", (midpoint * num_tasks / total_rows).cast("int"))
        .select(*rows.columns, "_task")
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def sort_in_chunks(rows: DataFrame, key: str) -> DataFrame:
    """Sort each chunk of about ``ROWS_PER_TASK`` consecutive rows, without a shuffle."""
    chunk_size = ROWS_PER_TASK

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            num_rows = first_batch.num_rows
            while num_rows < chunk_size and (batch := next(batches, None)) is not None:
                chunk.append(batch)
                num_rows += batch.num_rows
            yield from pa.Table.from_batches(chunk).combine_chunks().sort_by(
                key
            ).to_batches()

    return rows.mapInArrow(sort_batches, rows.schema)
