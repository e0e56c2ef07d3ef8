"""Streaming two-way reconciliation of purchase events and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from storefront.functions.calendar import to_date, seconds_interval, time_bucket
from storefront.functions.stages import PURCHASE
from storefront.operators.facts import user_events
from storefront.operators.skew import all_not_null, union_all
from storefront.schema import EVENTS, ORDERS
from storefront.sources.store import StoredTable
from storefront.streaming.job import UpsertJob, time_literal

TOLERANCE_SECONDS = 300

UNMATCHED_PURCHASE = "purchase_without_order"
UNMATCHED_ORDER = "order_without_purchase"

_MATCH_WINDOWS_DDL = (
    "user_id string, resolves string, slot bigint, since timestamp_ntz, until timestamp_ntz, "
    "day date"
)


class PurchaseOrderMismatches(UpsertJob):
    """Finds purchases and orders with no match for the same user within the time tolerance.

    Records are not matched one-to-one. A user's orders in one tolerance-sized time bucket define
    a contiguous *match window* in which any purchase is matched, and vice versa. Only these
    windows are stored for matching. A late record retracts the mismatches within its window.
    """

    sources = (EVENTS, ORDERS)
    name = "mismatches"
    schema = "problem string, record_id string, user_id string, record_ts timestamp_ntz, day date"
    keys = ("day", "problem", "record_id", "user_id", "record_ts")
    internal = ("day",)

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.cover = StoredTable(spark, f"{output_dir}/cover", _MATCH_WINDOWS_DDL)

    def changes(self) -> DataFrame:
        """Union both streams. ``problem`` is the mismatch type to report for unmatched records."""
        purchases = user_events(self.arrivals(EVENTS), PURCHASE)
        orders = self.arrivals(ORDERS).where(all_not_null("user_id", "order_ts"))
        return (
            purchases.select(lit(UNMATCHED_PURCHASE), "event_id", "user_id", "event_ts")
            .union(
                orders.select(lit(UNMATCHED_ORDER), "order_id", "user_id", "order_ts")
            )
            .toDF("problem", "record_id", "user_id", "record_ts")
            .withColumn("day", to_date("record_ts"))
        )

    def write(self, changes: DataFrame, label: str) -> None:
        self.cover.compact_if_due(lambda df: df.orderBy("until"))
        self.cover.append(_build_match_windows(changes), label)

        cutoff_ts = time_literal(
            changes, F.min("record_ts") - seconds_interval(TOLERANCE_SECONDS)
        )
        is_recent = col("day") >= to_date(cutoff_ts)
        existing = self.table.current().where(is_recent)
        candidates = union_all([existing, changes]).distinct()
        self.table.revise(
            existing,
            _find_unmatched_records(candidates, self.cover.read().where(is_recent)),
            label,
        )


def _slot() -> Column:
    return time_bucket("record_ts", TOLERANCE_SECONDS)


def _build_match_windows(records: DataFrame) -> DataFrame:
    """Build the window that matches the other source's records, per user, source and bucket."""
    other_side = when(col("problem") == UNMATCHED_ORDER, UNMATCHED_PURCHASE).otherwise(
        UNMATCHED_ORDER
    )
    return (
        records.groupBy("user_id", other_side.alias("resolves"), _slot().alias("slot"))
        .agg(
            (F.min("record_ts") - seconds_interval(TOLERANCE_SECONDS)).alias("since"),
            (F.max("record_ts") + seconds_interval(TOLERANCE_SECONDS)).alias("until"),
        )
        .withColumn("day", to_date("until"))
    )


def _find_unmatched_records(records: DataFrame, match_windows: DataFrame) -> DataFrame:
    """Return records outside all match windows. A window extends only into adjacent buckets."""
    exploded_windows = match_windows.select(
        col("user_id").alias("covered_user"),
        explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot"),
        "resolves",
        "since",
        "until",
    )
    join_conditions = [
        col("user_id") == col("covered_user"),
        col("problem") == col("resolves"),
        _slot() == col("slot"),
        col("record_ts").between(col("since"), col("until")),
    ]
    return records.join(exploded_windows, join_conditions, "left_anti")


def run_stream_purchase_order_mismatches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the purchase event and order streams, and return the unmatched records."""
    return PurchaseOrderMismatches.backfill(spark, data_dir, output_dir)
