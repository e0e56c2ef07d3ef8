"""Upsert order revisions (updates, inserts and cancellations) into the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from storefront.functions.text import clean_labels
from storefront.operators.skew import get_first_per_key, lookup_join
from storefront.schema import ORDER_REVISIONS, ORDERS
from storefront.session import new_scratch_dir
from storefront.sources.deliveries import table_deliveries
from storefront.sources.key_index import rows_with_keys
from storefront.sources.shop import read_table
from storefront.sources.store import StoredTable


class VersionedOrderTable:
    """A merge-on-read order table that accepts out-of-order revisions.

    Applying a batch atomically writes only that batch's orders; reads resolve each order to its
    latest version. A cancelled order is kept as a tombstone, so that an older revision can't
    restore it.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.versions = StoredTable(spark, f"{output_dir}/orders", ORDER_REVISIONS.ddl)

    def open_with(self, orders: DataFrame, label: str = "original-orders") -> None:
        """Load original orders idempotently. Revisions take precedence, even if applied first."""
        base_versions = orders.withColumns(
            {
                "revision_id": lit(None).cast("bigint"),
                "revised_ts": lit(None).cast("timestamp_ntz"),
                "cancelled": lit(False),
            }
        )
        self.apply(base_versions, label)

    def apply(self, revisions: DataFrame, label: str) -> None:
        """Apply one batch of revisions to update, insert and cancel orders."""
        self.versions.compact_if_due(_get_latest_versions)
        self.versions.append(
            _get_latest_versions(clean_labels(revisions, ORDERS)), label
        )

    def compact(self) -> None:
        """Rewrite the whole table with one version per order. This is optional maintenance."""
        if len(self.versions.batches()) > 1:
            self.versions.replace(_get_latest_versions(self.versions.read()))

    def orders(self) -> DataFrame:
        """Return the active orders. ``revision_id`` is null for orders that were never revised.

        The first batch holds most orders, so only its rows with a later version are shuffled.
        """
        batches = self.versions.batches()
        base_df = self.versions.read(batches[:1])
        changes = self.versions.read(batches[1:])
        if len(batches) <= 1:
            return _filter_active_orders(base_df)
        changed_keys = changes.select(ORDERS.key, lit(True).alias("touched")).distinct()
        flagged_df = lookup_join(base_df, changed_keys, [ORDERS.key], [ORDERS.key])
        merged_df = _get_latest_versions(
            flagged_df.where("touched").drop("touched").unionByName(changes)
        )
        return _filter_active_orders(flagged_df.where(col("touched").isNull())).union(
            _filter_active_orders(merged_df)
        )

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the active versions of the latest batch's orders, before and after that batch."""
        *previous_batches, latest_batch = self.versions.batches()
        changes = self.versions.read([latest_batch])
        before_df = rows_with_keys(
            self.versions.read(previous_batches), changes, ORDERS.key
        )
        return _filter_active_orders(
            _get_latest_versions(before_df)
        ), _filter_active_orders(_get_latest_versions(before_df.unionByName(changes)))


def _filter_active_orders(versions: DataFrame) -> DataFrame:
    return versions.where(~col("cancelled")).select(*ORDERS.columns, "revision_id")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [desc_nulls_last("revised_ts"), desc("revision_id")]
    return get_first_per_key(versions, [ORDERS.key], newest_first)


def run_orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the revisions batch by batch and return the active orders."""
    order_table = VersionedOrderTable(
        spark, output_dir or new_scratch_dir(spark, "order-book")
    )
    order_table.open_with(read_table(spark, data_dir, ORDERS))
    for name, batch_df in table_deliveries(spark, data_dir, ORDER_REVISIONS).items():
        order_table.apply(batch_df, name)
    return order_table.orders()
