"""Validate raw tables and publish trusted tables that satisfy every declared constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from storefront.operators.constraints import (
    accepted_rows,
    check_column_constraints,
    flag_orphans,
    rejected_rows,
)
from storefront.operators.key_filter import KeyBloomFilter
from storefront.operators.skew import union_all
from storefront.schema import LOAD_ORDER, SHOP_TABLES, Table
from storefront.session import cached, run_concurrently, new_scratch_dir
from storefront.sources.shop import Shop, open_shop
from storefront.sources.store import StoredTable

ACCEPTED = "accepted"

# The source file and row index distinguish exact duplicates and are stable across retries.
_LINEAGE_COLUMNS = {
    "source_file": "_metadata.file_path",
    "source_row": "_metadata.row_index",
}
_LINEAGE_DDL = "source_file string, source_row bigint"


class ConstraintValidator:
    """Splits raw tables into trusted and quarantine tables under one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def trusted(self, table: Table) -> StoredTable:
        schema = f"{table.stored_ddl}, {_LINEAGE_DDL}"
        return StoredTable(self.spark, f"{self.path}/trusted/{table.name}", schema)

    def quarantine(self, table: Table) -> StoredTable:
        schema = f"{table.stored_ddl}, {_LINEAGE_DDL}, outcome string"
        return StoredTable(self.spark, f"{self.path}/quarantine/{table.name}", schema)

    def shop(self) -> Shop:
        return Shop(lambda table: self.trusted(table).read().drop(*_LINEAGE_COLUMNS))

    def publish(self, raw_shop: Shop) -> None:
        """Validate the Parquet tables as is, parent tables first, and overwrite the outputs.

        Valid rows are deduplicated by key, keeping the first in file order. Only invalid rows and
        possible duplicates are shuffled; the rest are written directly to the trusted table.
        """
        for tables in LOAD_ORDER:
            run_concurrently(
                self.spark, lambda table: self._publish_table(raw_shop, table), tables
            )

    def summary(self) -> DataFrame:
        """Count the stored rows by table and outcome."""

        def read_outcomes(table: Table) -> DataFrame:
            accepted_df = (
                self.trusted(table).read().select(lit(ACCEPTED).alias("outcome"))
            )
            rejected_df = self.quarantine(table).read().select("outcome")
            return accepted_df.union(rejected_df).withColumn(
                "table_name", lit(table.name)
            )

        return (
            union_all(map(read_outcomes, SHOP_TABLES))
            .groupBy("table_name", "outcome")
            .agg(count("*").alias("row_count"))
        )

    def _publish_table(self, raw_shop: Shop, table: Table) -> None:
        lineage_cols = list(_LINEAGE_COLUMNS)
        checked_df = raw_shop.read(table).select(
            "*",
            *(col(source).alias(name) for name, source in _LINEAGE_COLUMNS.items()),
            check_column_constraints(table.fields).alias("outcome"),
        )
        duplicate_filter = KeyBloomFilter.of_repeats(checked_df, table.key)
        if table.parent:
            checked_df = flag_orphans(
                checked_df, table, self.trusted(table.parent).read(), lineage_cols
            )
        flagged_df, valid_df = duplicate_filter.split(
            checked_df, also=col("outcome").isNotNull()
        )
        with cached(flagged_df):
            accepted_df = accepted_rows(flagged_df, table, lineage_cols)
            self.trusted(table).replace(union_all([valid_df, accepted_df]))
            self.quarantine(table).replace(
                rejected_rows(flagged_df, accepted_df, lineage_cols)
            )


def run_constraint_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw tables into trusted and quarantined rows, and count them by outcome."""
    validator = ConstraintValidator(spark, output_dir or new_scratch_dir(spark, "gate"))
    validator.publish(open_shop(spark, data_dir))
    return validator.summary()
