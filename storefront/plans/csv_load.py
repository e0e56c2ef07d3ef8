"""Load CSV lines into typed tables. Every record is either loaded or quarantined.

Lines are loaded in deliveries: ``line_id`` ranges that are recorded before processing starts.
This makes retries deterministic and lets later runs read only new lines. Orphan records stay
pending and are revalidated with every delivery, so the result does not depend on how the lines
were split into deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from storefront.functions.calendar import to_date
from storefront.functions.text import clean_labels
from storefront.operators.constraints import (
    MALFORMED,
    ORPHAN,
    accepted_rows,
    flag_orphans,
    rejected_rows,
)
from storefront.operators.skew import running_sum, union_all, with_running_aggregates
from storefront.plans.journal import Journal
from storefront.schema import (
    AD_SPEND,
    CSV_LINES,
    EVENTS,
    LOAD_ORDER,
    ORDERS,
    SHOP_TABLES,
    Table,
)
from storefront.session import cached, run_concurrently, new_scratch_dir
from storefront.sources.csv_files import read_delivered_lines
from storefront.sources.csv_format import is_blank, is_header, parse_records
from storefront.sources.deliveries import Deliveries
from storefront.sources.key_index import rows_with_keys
from storefront.sources.shop import Shop, read_table
from storefront.sources.store import StoredTable

LOADED = "loaded"

_QUARANTINE_DDL = f"{CSV_LINES.ddl}, outcome string"
_NUMBERING_BUCKET_BITS = 16


def line_deliveries(lines: DataFrame, output_dir: str) -> Deliveries:
    """Return the deliveries recorded by earlier runs, and record one more for any new lines.

    ``lines`` may omit completed deliveries, but must still include an interrupted one.
    """
    journal = Journal(lines.sparkSession, f"{output_dir}/deliveries")
    end_ids = sorted(map(int, journal.steps()))
    max_line_id = lines.agg(F.max("line_id")).first()[0]
    if max_line_id is not None and all(max_line_id > end_id for end_id in end_ids):
        journal.record(str(max_line_id))
        end_ids.append(max_line_id)

    line_id = col("line_id")
    return {
        f"lines-to-{end_id}": lines.where(
            line_id <= end_id
            if prev_end_id is None
            else line_id.between(prev_end_id + 1, end_id)
        )
        for prev_end_id, end_id in pairwise([None, *end_ids])
    }


@dataclass(frozen=True)
class TableLoader:
    """Loader for a single table. ``finish`` transforms accepted rows before they are written.

    A table with ``parents`` also keeps pending lines in ``waiting``: orphan records, and loaded
    lines that would become duplicates if an earlier orphan with the same key were accepted.
    """

    table: Table
    rows: StoredTable
    quarantine: StoredTable
    parents: StoredTable | None = None
    waiting: StoredTable | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None

    def load(self, lines: DataFrame, delivery: str) -> None:
        """Load this table's lines from a delivery, skipping it if already loaded."""
        if (self.waiting or self.quarantine).has(delivery):
            return
        records = lines.where((col("target_table") == self.table.name) & ~is_header())
        if self.waiting:
            records = union_all([records, self.waiting.read().drop("outcome")])
        with cached(parse_records(records, self.table)) as checked_df:
            if self.parents:
                checked_df = flag_orphans(
                    checked_df, self.table, self.parents.read(), ["line_id"]
                )
            if not self.rows.has(delivery):
                self._store(checked_df, delivery)
            loaded_df = self._loaded(checked_df, delivery)
            rejected_df = rejected_rows(checked_df, loaded_df, ["line_id"])
            self.quarantine.append(
                rejected_df.where(col("outcome") != ORPHAN), delivery
            )
            if self.waiting:
                self.waiting.replace(
                    self._undecided(checked_df, loaded_df), label=delivery
                )

    def _store(self, checked_df: DataFrame, delivery: str) -> None:
        key = self.table.key
        valid_df = checked_df.where(col("outcome").isNull())
        if self.table.generated_key:
            self.rows.append(self._finished(self._numbered(valid_df)), delivery)
            return
        df = accepted_rows(checked_df, self.table, ["line_id"])
        if not self.rows.batches():
            self.rows.append(self._finished(df), delivery)
            return
        existing_keys = self.rows.read().select(key, col("line_id").alias("holder"))
        df = df.join(rows_with_keys(existing_keys, valid_df, key), key, "left")
        is_earlier = col("line_id") < col("holder")
        upserts = self._finished(df.where(col("holder").isNull() | is_earlier))
        self.rows.append_displacing(upserts, delivery, df.where(is_earlier).select(key))

    def _finished(self, df: DataFrame) -> DataFrame:
        if self.rows.partition_by:
            df = df.withColumn(self.table.filed_under, to_date(self.table.dated_by))
        return self.finish(df) if self.finish else df

    def _loaded(self, checked_df: DataFrame, delivery: str) -> DataFrame:
        """Return a superset of the stored rows that were loaded from these lines."""
        if self.waiting and self.waiting.batches():
            valid_df = checked_df.where(col("outcome").isNull())
            return rows_with_keys(self.rows.read(), valid_df, self.table.key)
        return self.rows.read([self.rows.batch(delivery)])

    def _undecided(self, checked_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
        key = self.table.key
        orphans = checked_df.where(col("outcome") == ORPHAN)
        first_orphans = orphans.groupBy(key).agg(F.min("line_id").alias("claimant"))
        conflicts = loaded_df.join(first_orphans, key).where(
            col("claimant") < col("line_id")
        )
        conflicting_lines = checked_df.join(
            conflicts.select("line_id"), "line_id", "left_semi"
        )
        return union_all(
            [orphans, conflicting_lines.withColumn("outcome", lit(LOADED))]
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Assign consecutive surrogate keys in line order, starting after the max stored key."""
        key = self.table.key
        max_key = self.rows.read().agg(coalesce(F.max(key), lit(0))).scalar()
        bucket = shiftright("line_id", _NUMBERING_BUCKET_BITS)
        indexed_df = with_running_aggregates(
            df, [], bucket, ["line_id"], {"before": running_sum(lit(1))}
        )
        return indexed_df.withColumn(key, max_key + col("before") + 1)


class Warehouse:
    """The six tables and their quarantine tables in one directory. Rows keep their ``line_id``.

    If ``clean`` is set, carriage returns are removed from labels after validation, before writing.
    """

    def __init__(self, spark: SparkSession, path: str, clean: bool = False) -> None:
        self.spark = spark
        self.path = path
        self.clean = clean
        self._unknown = self.quarantine("unknown")

    def table(self, table: Table) -> StoredTable:
        """Return a stored table. The events table, by far the largest, is partitioned by date."""
        path = f"{self.path}/tables/{table.name}"
        schema = f"{table.ddl}, line_id bigint"
        if table is EVENTS:
            return StoredTable(
                self.spark, path, f"{schema}, event_date date", ["event_date"]
            )
        return StoredTable(self.spark, path, schema)

    def quarantine(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/quarantine/{name}", _QUARANTINE_DDL
        )

    def waiting(self, table: Table) -> StoredTable | None:
        """Return the pending lines that a late-arriving parent may affect; see `TableLoader`."""
        return self.quarantine(f"{table.name}_waiting") if table.parent else None

    def shop(self) -> Shop:
        """Return a `Shop` that snapshots each table on first read."""
        return Shop(cache(lambda table: self.table(table).read()))

    def create_tables(self) -> None:
        for table in SHOP_TABLES:
            self.table(table).create()

    def load(self, lines: DataFrame) -> list[str]:
        """Load new lines, parent tables first, and return the names of all deliveries."""
        self.create_tables()
        deliveries = line_deliveries(lines, self.path)
        for name, delivery_df in deliveries.items():
            if not self._unknown.has(name):
                self._load_delivery(delivery_df.where(~is_header() & ~is_blank()), name)
        return list(deliveries)

    def outcomes(self) -> DataFrame:
        """Read every record's ``line_id``, ``target_table`` and ``outcome`` from the tables."""
        loaded_dfs = [
            self.table(table)
            .read()
            .withColumns({"target_table": lit(table.name), "outcome": lit(LOADED)})
            for table in SHOP_TABLES
        ]
        rejected_dfs = [self.quarantine(table.name).read() for table in SHOP_TABLES]
        pending_df = union_all(
            self.waiting(table).read() for table in SHOP_TABLES if table.parent
        )
        orphans = pending_df.where(col("outcome") == ORPHAN)
        return union_all(
            df.select("line_id", "target_table", "outcome")
            for df in (*loaded_dfs, *rejected_dfs, orphans, self._unknown.read())
        )

    def _load_delivery(self, records: DataFrame, delivery: str) -> None:
        def load_table(table: Table) -> None:
            parents = self.table(table.parent) if table.parent else None
            target = self.table(table)
            quarantine = self.quarantine(table.name)
            transform = partial(clean_labels, table=table) if self.clean else None
            loader = TableLoader(
                table, target, quarantine, parents, self.waiting(table), transform
            )
            loader.load(records, delivery)

        for tables in LOAD_ORDER:
            run_concurrently(self.spark, load_table, tables)
        unmatched_df = records.where(
            ~col("target_table").isin([table.name for table in SHOP_TABLES])
        )
        # Written last, so it also serves as the commit marker for the whole delivery.
        self._unknown.append(
            unmatched_df.withColumn("outcome", lit(MALFORMED)), delivery
        )


def _load_single_table(
    loader: TableLoader, lines: DataFrame, output_dir: str
) -> DataFrame:
    for name, delivery_df in line_deliveries(lines, output_dir).items():
        loader.load(delivery_df, name)
    return loader.rows.read()


def load_events(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load cleaned event lines into a date-partitioned table. Skips the user foreign key check."""
    warehouse = Warehouse(lines.sparkSession, output_dir)
    transform = partial(clean_labels, table=EVENTS)
    loader = TableLoader(
        EVENTS,
        warehouse.table(EVENTS),
        warehouse.quarantine(EVENTS.name),
        finish=transform,
    )
    return _load_single_table(loader, lines, output_dir)


def load_orders(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load order lines with cleaned channels. Skips the user foreign key check."""
    warehouse = Warehouse(lines.sparkSession, output_dir)
    transform = partial(clean_labels, table=ORDERS)
    loader = TableLoader(
        ORDERS,
        warehouse.table(ORDERS),
        warehouse.quarantine(ORDERS.name),
        finish=transform,
    )
    return _load_single_table(loader, lines, output_dir)


def append_ad_spend(
    ad_spend: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Append spend lines to a stored copy of ``ad_spend``. Existing rows get a null ``line_id``."""
    warehouse = Warehouse(lines.sparkSession, output_dir)
    loader = TableLoader(
        AD_SPEND, warehouse.table(AD_SPEND), warehouse.quarantine(AD_SPEND.name)
    )
    loader.rows.append(ad_spend.withColumn("line_id", lit(None)), "opening-rows")
    return _load_single_table(loader, lines, output_dir)


def run_csv_load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all six tables from CSV, enforcing their constraints, and return each line's outcome."""
    output_dir = output_dir or new_scratch_dir(spark, "warehouse")
    warehouse = Warehouse(spark, output_dir)
    warehouse.load(read_delivered_lines(spark, data_dir, f"{output_dir}/intake"))
    return warehouse.outcomes()


def run_csv_load_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the event files into a cleaned table partitioned by date."""
    output_dir = output_dir or new_scratch_dir(spark, "events")
    return load_events(
        read_delivered_lines(spark, data_dir, f"{output_dir}/intake"), output_dir
    )


def run_csv_load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order files into a table with exact amounts and column defaults."""
    output_dir = output_dir or new_scratch_dir(spark, "orders")
    return load_orders(
        read_delivered_lines(spark, data_dir, f"{output_dir}/intake"), output_dir
    )


def run_ad_spend_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the spend files to the ad spend table, assigning surrogate keys to the new rows."""
    output_dir = output_dir or new_scratch_dir(spark, "ad-spend")
    lines = read_delivered_lines(spark, data_dir, f"{output_dir}/intake")
    return append_ad_spend(read_table(spark, data_dir, AD_SPEND), lines, output_dir)
