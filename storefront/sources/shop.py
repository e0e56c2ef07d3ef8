"""Readers for the shop's tables as stored, without deduplication or label normalization."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storefront import schema
from storefront.functions.calendar import Period, to_date
from storefront.functions.text import clean_labels
from storefront.operators.skew import salted_join
from storefront.schema import Table
from storefront.sources.folders import Folder
from storefront.sources.store import StoredTable


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.stored_as}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, without schema inference.

    The source is either a plain Parquet file or directory, or a `StoredTable` written by a job.
    """
    return _read_table_for_period(
        partial(_read_with_partition_column, spark, data_dir), Period(), table
    )


@dataclass(frozen=True)
class Shop:
    """The six shop tables, loaded by ``read`` from a directory, a warehouse or a catalog.

    When filtered to a period, ``before`` holds the earlier data, used to identify new users.
    """

    read: Callable[[Table], DataFrame]
    before: Shop | None = None

    @property
    def users(self) -> DataFrame:
        return self.read(schema.USERS)

    @property
    def sessions(self) -> DataFrame:
        return self.read(schema.SESSIONS)

    @property
    def events(self) -> DataFrame:
        return self.read(schema.EVENTS)

    @property
    def earlier_events(self) -> DataFrame | None:
        return self.before.events if self.before else None

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.read(schema.ORDER_ITEMS)

    @property
    def ad_spend(self) -> DataFrame:
        return self.read(schema.AD_SPEND)

    def create_views(self) -> None:
        """Register the tables as temp views (``users``, ``events``, etc.) with cleaned labels."""
        for table in schema.SHOP_TABLES:
            clean_labels(self.read(table), table).createOrReplaceTempView(table.name)


def open_shop(
    spark: SparkSession, data_dir: str | Shop, period: Period = Period()
) -> Shop:
    """Return a `Shop` for the tables in ``data_dir``, optionally filtered to a period.

    ``data_dir`` may itself be a `Shop`, so any ``run_`` report also accepts an existing instance.
    """
    if isinstance(data_dir, Shop):
        return (
            data_dir
            if period == Period()
            else filter_shop_by_period(data_dir.read, period)
        )
    return filter_shop_by_period(
        partial(_read_with_partition_column, spark, data_dir), period
    )


def filter_shop_by_period(read: Callable[[Table], DataFrame], period: Period) -> Shop:
    """Return a `Shop` with the rows dated in the period, the items of its orders, and all users.

    If ``read`` returns a table's partition column, partitions outside the period are pruned.
    """
    history = None
    if period.first and period.first > date.min:
        history = filter_shop_by_period(read, Period(last=period.first - timedelta(1)))
    return Shop(partial(_read_table_for_period, read, period), history)


def _read_table_for_period(
    read: Callable[[Table], DataFrame], period: Period, table: Table
) -> DataFrame:
    df = read(table)
    if table.filed_under and table.filed_under in df.columns:
        return df.where(period.holds(df[table.filed_under])).drop(table.filed_under)
    if period == Period() or table is schema.USERS:
        return df
    if table.dated_by:
        return df.where(period.holds(to_date(table.dated_by)))
    parent_keys_df = (
        _read_table_for_period(read, period, table.parent)
        .select(table.parent.key)
        .distinct()
    )
    matched_df = salted_join(
        df, parent_keys_df, parent_keys_df.columns, [table.key], "left_semi"
    )
    return matched_df.select(df.columns)


def _read_with_partition_column(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read the declared columns, plus the partition column if the table is partitioned by date."""
    stored_table = StoredTable(spark, f"{data_dir}/{table.name}", table.stored_ddl)
    if not stored_table.exists():
        return spark.read.schema(stored_table.schema).parquet(
            table_path(data_dir, table)
        )
    batch_folders = (
        Folder(spark, f"{stored_table.path}/{batch.folder}")
        for batch in stored_table.batches()
    )
    first_entry = next(
        (name for folder in batch_folders for name in folder.names()), ""
    )
    if first_entry.startswith(f"{table.filed_under}="):
        stored_table = StoredTable(
            spark, stored_table.path, f"{table.stored_ddl}, {table.filed_under} date"
        )
    return stored_table.read()
