"""Dashboard exports for a reporting period, built from date-partitioned tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from storefront.functions.calendar import Period, to_date, period_start
from storefront.functions.numbers import total
from storefront.functions.stages import VISIT
from storefront.operators.facts import user_events
from storefront.operators.sizing import is_shuffle_buffered, scans_sized_for
from storefront.operators.skew import salted_join, union_all
from storefront.plans.export import (
    CELLS_DDL,
    EXPORTED_TABLES,
    read_exported_cells,
    write_analyses,
)
from storefront.schema import AD_SPEND, EVENTS, ORDER_ITEMS, ORDERS, Table
from storefront.session import run_concurrently, new_scratch_dir
from storefront.sources.exports import ExportStore
from storefront.sources.shop import Shop, open_shop, filter_shop_by_period
from storefront.sources.store import StoredTable


class PeriodDashboard:
    """Maintains date-partitioned copies of the tables and one export directory per period.

    Order items are partitioned by their order's date. Each user's first visit is stored separately,
    so that even cohort reports don't scan event partitions outside the period.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._first_visits = StoredTable(
            spark, f"{output_dir}/first_visits", EVENTS.ddl
        )
        self._read = cache(lambda table: self._stored(table).read())

    def store(self, shop: Shop) -> None:
        """Write date-partitioned copies of the tables, unless the input files are unchanged.

        A table large enough for a buffered shuffle is written on its own, using small scan tasks.
        """
        fingerprint, row_counts = _fingerprint_inputs(shop)
        visits_by_user = user_events(shop.events, VISIT).groupBy(
            "user_id", "event_type"
        )
        first_visits_df = visits_by_user.agg(F.min("event_ts").alias("event_ts"))
        write_jobs = [
            (self._first_visits, union_all([first_visits_df, shop.events.limit(0)]))
        ]

        def write_if_stale(write_job: tuple[StoredTable, DataFrame]) -> None:
            stored_table, df = write_job
            if [batch.label for batch in stored_table.batches()] != [fingerprint]:
                stored_table.replace(df, label=fingerprint)

        for table, row_count in zip(EXPORTED_TABLES, row_counts):
            write_job = (self._stored(table), _with_partition_date(shop, table))
            if is_shuffle_buffered(self.spark, row_count):
                with scans_sized_for(self.spark, row_count):
                    write_if_stale(write_job)
            else:
                write_jobs.append(write_job)
        run_concurrently(self.spark, write_if_stale, write_jobs)
        self._read.cache_clear()

    def quarters(self) -> list[Period]:
        """Return the calendar quarters that contain data."""
        date_dfs = (
            self._read(table).select(
                col(table.filed_under or table.dated_by).alias("day")
            )
            for table in (EVENTS, ORDERS, AD_SPEND)
        )
        starts_df = (
            union_all(date_dfs)
            .select(period_start("day", "quarter"))
            .dropna()
            .distinct()
        )
        return [
            Period.quarter_of(start_date)
            for (start_date,) in sorted(starts_df.collect())
        ]

    def shop(self, period: Period) -> Shop:
        history = filter_shop_by_period(
            lambda _: self._first_visits.read(), period
        ).before
        return Shop(filter_shop_by_period(self._read, period).read, history)

    def publish(self, periods: list[Period]) -> DataFrame:
        """Export each period to a directory named after it, and return the cells read back."""
        if not periods:
            return self.spark.createDataFrame([], f"quarter string, {CELLS_DDL}")
        stores = [
            ExportStore(self.spark, f"{self.output_dir}/exports/{period.name}")
            for period in periods
        ]
        for period, store in zip(periods, stores):
            schemas = write_analyses(self.shop(period), store)
        return read_exported_cells(stores, schemas).withColumnRenamed(
            "folder", "quarter"
        )

    def _stored(self, table: Table) -> StoredTable:
        partition_cols = [table.filed_under] if table.filed_under else []
        schema = ", ".join(
            [table.stored_ddl, *(f"{column} date" for column in partition_cols)]
        )
        return StoredTable(
            self.spark, f"{self.output_dir}/tables/{table.name}", schema, partition_cols
        )


def _with_partition_date(shop: Shop, table: Table) -> DataFrame:
    df = shop.read(table)
    if table is ORDER_ITEMS:
        order_dates_df = (
            _with_partition_date(shop, ORDERS)
            .select(ORDERS.key, ORDERS.filed_under)
            .distinct()
        )
        return salted_join(df, order_dates_df, [ORDERS.key], [table.key], "left")
    if table.filed_under:
        return df.withColumn(table.filed_under, to_date(table.dated_by))
    return df


def _fingerprint_inputs(shop: Shop) -> tuple[str, list[int]]:
    """Return a fingerprint of the input files and the row count of each exported table.

    The fingerprint changes whenever an input file does. No data columns are read.
    """
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes_df = union_all(
        shop.read(table).select(
            lit(index).alias("table"), xxhash64(*metadata_cols).alias("file")
        )
        for index, table in enumerate(EXPORTED_TABLES)
    )
    rows_per_file_df = file_hashes_df.groupBy("table", "file").count()
    row_count_exprs = (
        total(when(col("table") == index, col("count")))
        for index in range(len(EXPORTED_TABLES))
    )
    digest, *row_counts = rows_per_file_df.agg(
        F.hex(bit_xor("file")), *row_count_exprs
    ).first()
    return f"files-{digest}", row_counts


def run_period_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Write the dashboard exports for every calendar quarter, or for the given period."""
    dashboard = PeriodDashboard(spark, output_dir or new_scratch_dir(spark, "periods"))
    dashboard.store(open_shop(spark, data_dir))
    return dashboard.publish(dashboard.quarters() if period is None else [period])
