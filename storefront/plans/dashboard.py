"""End-to-end pipeline from raw CSV files to the dashboard's exports and headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from storefront.operators.funnel import abandonment_pct, conversion_pct, stage_totals
from storefront.operators.skew import union_all
from storefront.plans.cleanup import LABELLED_TABLES, repair_labels
from storefront.plans.csv_load import Warehouse
from storefront.plans.export import write_analyses
from storefront.plans.journal import Journal
from storefront.session import run_concurrently, new_scratch_dir
from storefront.sources.csv_files import read_delivered_lines
from storefront.sources.csv_format import is_blank, is_header
from storefront.sources.exports import ExportStore


class LoadReconciliationError(RuntimeError):
    """Raised when the loaded and quarantined counts don't add up to the source record count."""


def build_dashboard(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load, clean, reconcile and export the data, and return the headline KPI row.

    Steps are checkpointed per delivery. A rerun resumes an interrupted run, is a no-op if all
    steps are complete, and refreshes everything if new lines have arrived.
    """
    lines = read_delivered_lines(spark, input_dir, f"{output_dir}/intake")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", clean=True)
    exports = ExportStore(spark, f"{output_dir}/exports")

    deliveries = warehouse.load(lines)
    journal = Journal(
        spark, f"{output_dir}/steps/{deliveries[-1] if deliveries else 'no-lines'}"
    )
    journal.once("clean", clean_warehouse, warehouse)
    journal.once("balance", check_balance, lines, warehouse)
    write_analyses(warehouse.shop(), exports, done=journal)
    return read_headline_kpis(exports)


def clean_warehouse(warehouse: Warehouse) -> None:
    """Repair labels in batches loaded without cleaning. Clean batches are not rewritten."""
    run_concurrently(
        warehouse.spark,
        lambda table: repair_labels(warehouse.table(table), table),
        LABELLED_TABLES,
    )


def check_balance(lines: DataFrame, warehouse: Warehouse) -> None:
    """Raise if the loaded plus quarantined count differs from the record count of ``lines``."""
    records = lines.where(~is_header() & ~is_blank())
    source_count, min_id, max_id = records.agg(
        count("*"), F.min("line_id"), F.max("line_id")
    ).first()
    target_count = (
        warehouse.outcomes().where(col("line_id").between(min_id, max_id)).count()
    )
    if target_count != source_count:
        raise LoadReconciliationError(
            f"Read {source_count} records, but {target_count} are loaded or quarantined."
        )


def read_headline_kpis(exports: ExportStore) -> DataFrame:
    """Return the headline KPI row, derived from the exports so that it always matches them."""
    return (
        union_all(
            [exports.read("result_revenue_summary"), exports.read("result_funnel")]
        )
        .agg(
            F.max("total_orders").cast("bigint").alias("total_orders"),
            F.max("total_revenue").cast("double").alias("total_revenue"),
            *stage_totals(),
        )
        .withColumns(
            {"cvr_pct": conversion_pct(), "cart_abandonment_pct": abandonment_pct()}
        )
    )


def run_files_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's exports from raw CSV files and return the headline KPIs."""
    return build_dashboard(
        spark, data_dir, output_dir or new_scratch_dir(spark, "dashboard")
    )
