"""Data quality reports on constraint violations and cross-table inconsistencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    min_by,
    raise_error,
    struct,
    when,
)

from storefront.functions.calendar import to_date, seconds_between
from storefront.functions.numbers import to_dollars
from storefront.operators.constraints import is_too_long
from storefront.operators.facts import deduplicate_order_items, deduplicate_orders
from storefront.operators.skew import all_not_null, union_all
from storefront.schema import SHOP_TABLES, Field, Table
from storefront.sources.shop import Shop, open_shop

_BLANK_PATTERN = r"\A[ \t\r\n]*\z"


def _table_name(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _key_value(table: Table) -> Column:
    return col(table.key).cast("string").alias("key_value")


def primary_key_violations(shop: Shop) -> DataFrame:
    """Find duplicate primary keys.

    ``versions`` is 1 for exact duplicates and greater than 1 for conflicting records.
    """

    def find_duplicate_keys(table: Table) -> DataFrame:
        return (
            shop.read(table)
            .groupBy(*table.columns)
            .count()
            .groupBy(table.key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
            .where(col("row_count") > 1)
            .select(_table_name(table), _key_value(table), "row_count", "versions")
        )

    return union_all(map(find_duplicate_keys, SHOP_TABLES))


def required_value_check(shop: Shop) -> DataFrame:
    """Count null and blank values in every required column, scanning each table once."""

    def count_missing(field: Field) -> Column:
        is_blank = (
            col(field.name).rlike(_BLANK_PATTERN)
            if field.type == "string"
            else lit(False)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("total_rows"),
            (count("*") - count(field.name)).alias("null_rows"),
            count_if(is_blank).alias("blank_rows"),
        )

    def check_table(table: Table) -> DataFrame:
        column_stats = [
            count_missing(field) for field in table.fields if field.required
        ]
        return shop.read(table).agg(
            _table_name(table), array(*column_stats).alias("findings")
        )

    return (
        union_all(map(check_table, SHOP_TABLES))
        .select("table_name", inline("findings"))
        .withColumn("passed", col("null_rows") == 0)
    )


def foreign_key_orphans(shop: Shop) -> DataFrame:
    """Find foreign keys with no parent row. Child rows are counted per key before the anti join."""

    def find_orphans(table: Table) -> DataFrame:
        foreign_key = table.parent.key
        return (
            shop.read(table)
            .where(all_not_null(foreign_key))
            .groupBy(foreign_key)
            .agg(count("*").alias("row_count"))
            .join(
                shop.read(table.parent).select(foreign_key).distinct(),
                foreign_key,
                "left_anti",
            )
            .select(
                _table_name(table),
                lit(foreign_key).alias("column_name"),
                col(foreign_key).alias("missing_key"),
                "row_count",
            )
        )

    return union_all(find_orphans(table) for table in SHOP_TABLES if table.parent)


def length_limit_violations(shop: Shop) -> DataFrame:
    """Return the maximum and allowed length for each key and column that exceeds its limit."""

    def find_violations(table: Table) -> DataFrame:
        lengths = (
            struct(
                lit(field.name).alias("column_name"),
                length(field.name).alias("length"),
                lit(field.max_length).alias("allowed_length"),
            )
            for field in table.fields
            if field.max_length
        )
        return (
            shop.read(table)
            .where(is_too_long(table.fields))
            .select(_table_name(table), _key_value(table), inline(array(*lengths)))
            .where(col("length") > col("allowed_length"))
        )

    return (
        union_all(map(find_violations, SHOP_TABLES))
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            F.max("length").alias("max_length"),
            F.max("allowed_length").alias("allowed_length"),
        )
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile order totals with line item sums for every order ID in either table."""
    all_lines_priced = count("line_total") == count("*")
    line_totals = (
        deduplicate_order_items(items.where(all_not_null("order_id")))
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            when(all_lines_priced, F.sum("line_total")).alias("summed"),
        )
    )
    order_headers = deduplicate_orders(
        orders, "total_amount", "coupon_used"
    ).withColumn("known", lit(True))
    difference = col("total_amount") - col("summed")
    is_discounted = (
        (col("coupon_used") == 1) & (difference < 0) & (col("total_amount") >= 0)
    )
    status = (
        when(col("known").isNull(), "no_order")
        .when(col("lines").isNull(), "no_lines")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .when(is_discounted, "discounted")
        .otherwise("mismatch")
    )
    return order_headers.join(line_totals, "order_id", "full").select(
        "order_id",
        coalesce("lines", lit(0)).alias("line_count"),
        to_dollars("total_amount").alias("order_total"),
        to_dollars("summed").alias("lines_total"),
        to_dollars(difference).alias("difference"),
        status.alias("status"),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Report late events, redelivered events and the maximum arrival delay per event date.

    An event is late if it was first received after its event date. The query fails on events
    without ``received_ts``, such as those loaded from CSV files.
    """
    missing_ts_error = raise_error(
        "Late arrivals need received_ts, which some events don't have."
    )
    return (
        events.groupBy("event_id")
        .agg(
            min_by("event_ts", coalesce("received_ts", missing_ts_error)).alias(
                "happened"
            ),
            F.min("received_ts").alias("received"),
            count("*").alias("copies"),
        )
        .where(all_not_null("happened"))
        .groupBy(to_date("happened").alias("event_date"))
        .agg(
            count("*").alias("events"),
            count_if(to_date("received") > to_date("happened")).alias("late_events"),
            count_if(col("copies") > 1).alias("redelivered_events"),
            F.max(seconds_between("happened", "received")).alias("max_delay_sec"),
        )
    )


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys."""
    return primary_key_violations(open_shop(spark, data_dir))


def run_required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in required columns."""
    return required_value_check(open_shop(spark, data_dir))


def run_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced user and order IDs that are missing from their parent tables."""
    return foreign_key_orphans(open_shop(spark, data_dir))


def run_length_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with string values that exceed their column's length limit."""
    return length_limit_violations(open_shop(spark, data_dir))


def run_order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its line items and classify any discrepancy."""
    shop = open_shop(spark, data_dir)
    return order_total_reconciliation(shop.orders, shop.order_items)


def run_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving events and the maximum arrival delay for each event date."""
    return late_arrival_report(open_shop(spark, data_dir).events)
