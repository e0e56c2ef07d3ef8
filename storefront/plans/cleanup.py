"""One-off cleanup that removes carriage returns from stored labels."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from storefront.functions.numbers import total
from storefront.functions.text import clean_label, clean_labels, has_carriage_return
from storefront.operators.skew import union_all
from storefront.schema import SHOP_TABLES, Table
from storefront.session import run_concurrently, new_scratch_dir
from storefront.sources.shop import Shop, open_shop
from storefront.sources.store import StoredTable

LABELLED_TABLES = tuple(table for table in SHOP_TABLES if table.labels)


def repair_labels(target: StoredTable, table: Table) -> None:
    """Rewrite the table starting at the first batch with a carriage return, then validate it.

    Existing rows remain visible until the rewrite completes. Does nothing if the table is clean.
    """
    is_dirty = reduce(or_, map(has_carriage_return, table.labels))
    first_dirty_batch = target.first_batch_with(is_dirty)
    if first_dirty_batch is None:
        return
    affected_rows = target.read(
        [batch for batch in target.batches() if batch >= first_dirty_batch]
    )
    repaired_batch = target.replace(
        clean_labels(affected_rows, table), since=first_dirty_batch
    )
    if not target.read([repaired_batch]).where(is_dirty).isEmpty():
        raise RuntimeError(f"Carriage returns are left in the labels of {target.path}.")


def label_changes(df: DataFrame, table: Table) -> DataFrame:
    """Count total rows and rows changed by cleaning, per label column and cleaned value."""
    changed_count = when(has_carriage_return("stored"), col("count"))
    return (
        df.groupBy(*table.labels)
        .count()
        .unpivot("count", table.labels, "column_name", "stored")
        .groupBy(
            lit(table.name).alias("table_name"),
            "column_name",
            clean_label("stored").alias("value"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            total(changed_count).alias("changed_rows"),
        )
    )


def open_table_copy(spark: SparkSession, output_dir: str, table: Table) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/{table.name}", table.stored_ddl)


def copy_and_clean_tables(
    spark: SparkSession, shop: Shop, output_dir: str
) -> DataFrame:
    """Copy each table with label columns once, clean the copies, and report this run's changes."""

    def copy_and_clean(table: Table) -> DataFrame:
        target = open_table_copy(spark, output_dir, table)
        target.append(shop.read(table), "copy")
        original_rows = target.read()
        repair_labels(target, table)
        return label_changes(original_rows, table)

    return union_all(run_concurrently(spark, copy_and_clean, LABELLED_TABLES))


def run_carriage_return_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove carriage returns from labels in copies of the tables and count the changes."""
    output_dir = output_dir or new_scratch_dir(spark, "clean")
    return copy_and_clean_tables(spark, open_shop(spark, data_dir), output_dir)
