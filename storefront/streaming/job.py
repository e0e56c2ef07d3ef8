"""Base classes for streaming jobs, covering file sources, checkpointing and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from storefront.operators.skew import union_all
from storefront.schema import EVENTS, Table
from storefront.session import (
    cached,
    run_concurrently,
    is_single_machine,
    new_scratch_dir,
)
from storefront.sources.deliveries import INBOX_OPTIONS, stage_delivery, replay_table
from storefront.sources.folders import Folder
from storefront.sources.shop import read_table
from storefront.sources.store import KeyedTable

# RocksDB keeps state on disk, so it can exceed executor memory. Checkpoints upload only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A micro-batch is cached only during its write, too briefly to benefit from compression.
BATCH_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class StreamJob(ABC):
    """A streaming job that reads files from ``inbox/<table name>`` and writes to ``output_dir``.

    Spark's checkpoint records each micro-batch's input files, and every write is labeled with the
    batch ID. Retries are therefore idempotent and perform only the uncommitted writes.
    """

    sources: ClassVar[tuple[Table, ...]] = (EVENTS,)
    # Static lookup tables, passed to the constructor in this order after the directory arguments.
    lookups: ClassVar[tuple[Table, ...]] = ()
    # Maximum input size per micro-batch. A file above this limit gets its own batch.
    batch_bytes: int = 8 * 2**30

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.output_dir = output_dir

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stream of new and updated rows to pass to `write`."""

    @abstractmethod
    def write(self, changes: DataFrame, label: str) -> None:
        """Write one micro-batch of `changes` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return a snapshot of the job's stored output."""

    def inbox_of(self, table: Table) -> str:
        return f"{self.inbox}/{table.name}"

    def arrivals(self, table: Table) -> DataFrame:
        Folder(self.spark, self.inbox_of(table)).create()
        reader = self.spark.readStream.schema(table.stored_ddl).options(**INBOX_OPTIONS)
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.inbox_of(table)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like '1 minute', or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {**STATE_SETTINGS, **BATCH_SETTINGS}
        if is_single_machine(self.spark):
            # Each shuffle partition has its own state store, and Spark never coalesces them.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with _default_settings(self.spark, settings):
            return (
                self.changes()
                .writeStream.outputMode("update")
                .foreachBatch(self._on_batch)
                .option("checkpointLocation", f"{self.output_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start().awaitTermination()

    @classmethod
    def backfill(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> DataFrame:
        """Replay the stored tables as a series of deliveries, running the job after each."""
        output_dir = output_dir or new_scratch_dir(spark, "stream")
        lookups = (read_table(spark, data_dir, table) for table in cls.lookups)
        job = cls(spark, f"{output_dir}/inbox", output_dir, *lookups)
        callbacks_per_source = [
            job._prepare_replay(data_dir, table) for table in cls.sources
        ]
        for callbacks in zip(*callbacks_per_source):
            for publish_delivery in callbacks:
                publish_delivery()
            job.catch_up()
        return job.result()

    def _prepare_replay(self, data_dir: str, table: Table) -> list[Callable[[], None]]:
        """Stage the deliveries concurrently, since each may span only a few source files."""
        inbox = self.inbox_of(table)
        deliveries = replay_table(self.spark, data_dir, table).items()
        return run_concurrently(
            self.spark, lambda item: stage_delivery(inbox, *item), deliveries
        )

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            # Spark commits state only when the batch is evaluated, which a retry might skip.
            changes.count()
            self.write(changes, f"batch-{batch_id}")


class UpsertJob(StreamJob):
    """A streaming job that maintains one keyed table. By default, changes are upserted as is."""

    name: ClassVar[str]
    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    # Columns stored for internal use and excluded from the result.
    internal: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.table = KeyedTable(
            spark, f"{output_dir}/{self.name}", self.schema, self.keys
        )

    def write(self, changes: DataFrame, label: str) -> None:
        self.table.upsert(changes, label)

    def result(self) -> DataFrame:
        return self.table.current().drop(*self.internal)

    def merged_with_stored(
        self, increments: DataFrame, *agg_exprs: Column, among: Column | None = None
    ) -> DataFrame:
        """Aggregate ``increments`` with the stored rows, returning only keys in ``increments``.

        ``among`` is an optional filter on the stored rows.
        """
        stored = (
            self.table.current() if among is None else self.table.current().where(among)
        )
        return (
            union_all([stored, increments.withColumn("is_added", lit(True))])
            .groupBy(*self.keys)
            .agg(*agg_exprs, bool_or("is_added").alias("is_added"))
            .where("is_added")
        )


def time_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate and return it as a literal.

    Comparing a date column with the literal lets scans skip older row groups. Spark can't push
    down filters on ``timestamp_ntz`` columns, so the stored tables also include a date column.
    """
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("timestamp_ntz")


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, for a query started in the block."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
