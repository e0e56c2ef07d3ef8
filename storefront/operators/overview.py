"""Basic profiling of loaded data: row counts, event type distribution and date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, desc, lit

from storefront.functions.calendar import to_date
from storefront.functions.numbers import percent_of_total
from storefront.operators.facts import clean_events
from storefront.operators.skew import union_all
from storefront.schema import SHOP_TABLES
from storefront.sources.shop import Shop, open_shop


def row_counts(shop: Shop) -> DataFrame:
    """Count the rows in each table, including duplicates."""
    return union_all(
        shop.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in SHOP_TABLES
    )


def event_distribution(events: DataFrame) -> DataFrame:
    """Return each event type's distinct count and share of the total, ignoring redeliveries."""
    return (
        clean_events(events)
        .groupBy("event_type")
        .agg(count_distinct("event_id").alias("event_count"))
        .withColumn("pct_of_total", percent_of_total("event_count"))
        .orderBy(desc("event_count"), "event_type")
    )


def date_range(events: DataFrame) -> DataFrame:
    """Return the first and last event dates and their difference in days (0 for a single day)."""
    return events.agg(
        to_date(F.min("event_ts")).alias("first_event"),
        to_date(F.max("event_ts")).alias("last_event"),
    ).withColumn("days_covered", datediff("last_event", "first_event").cast("bigint"))


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six tables to check that a load is complete."""
    return row_counts(open_shop(spark, data_dir))


def run_event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events of each type."""
    return event_distribution(open_shop(spark, data_dir).events)


def run_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range covered by the events."""
    return date_range(open_shop(spark, data_dir).events)
