"""Abandoned cart reminders after 1, 24 and 72 hours of inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from storefront.functions.calendar import HOUR, to_date, hour_start, seconds_interval
from storefront.operators.facts import user_events
from storefront.operators.journeys import (
    REMINDER_HOURS,
    cart_hours,
    due_reminders,
    merge_cart_hours,
)
from storefront.schema import EVENTS
from storefront.sources.store import StoredTable
from storefront.streaming.job import UpsertJob, time_literal

_CART_HOURS_DDL = (
    "user_id string, hour timestamp_ntz, first_cart timestamp_ntz, last_cart timestamp_ntz, "
    "first_purchase timestamp_ntz, last_purchase timestamp_ntz, day date"
)


class CartReminders(UpsertJob):
    """Maintains the cart reminders that are due as of the latest event time seen.

    Pending reminders are derived from the stored hourly cart summaries, so they survive restarts.
    Each micro-batch re-evaluates previously pending carts, extending the lookback only for users
    with late events. A reminder is written once and retracted if a late event cancels it.
    """

    name = "reminders"
    schema = "user_id string, cart_ts timestamp_ntz, delay_hours int, due_ts timestamp_ntz, day date"
    keys = ("day", "user_id", "cart_ts", "delay_hours")
    internal = ("day",)

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.hours = StoredTable(spark, f"{output_dir}/cart_hours", _CART_HOURS_DDL)
        self.clock = StoredTable(
            spark, f"{output_dir}/clock", "before timestamp_ntz, now timestamp_ntz"
        )

    def changes(self) -> DataFrame:
        return user_events(self.arrivals(EVENTS)).select(
            "user_id", "event_type", "event_ts"
        )

    def write(self, changes: DataFrame, label: str) -> None:
        self.hours.compact_if_due(
            lambda df: _with_partition_date(merge_cart_hours(df), "hour").orderBy(
                "hour"
            )
        )
        prev_max_ts, max_ts = self._advance_clock(changes, label)
        new_hours = self.hours.read(
            [
                self.hours.append(
                    _with_partition_date(cart_hours(changes), "hour"), label
                )
            ]
        )
        affected_users = new_hours.groupBy("user_id").agg(
            F.min("hour").alias("touched")
        )
        earliest_hour = time_literal(new_hours, F.min("hour"))

        def get_lookback_start(changed_hour: Column) -> Column:
            return least(changed_hour, hour_start(prev_max_ts)) - seconds_interval(
                max(REMINDER_HOURS) * HOUR
            )

        def filter_to_lookback(df: DataFrame, ts_col: str) -> DataFrame:
            return (
                df.where(col("day") >= to_date(get_lookback_start(earliest_hour)))
                .join(affected_users, "user_id", "left")
                .where(col(ts_col) >= get_lookback_start(col("touched")))
            )

        updated = due_reminders(
            merge_cart_hours(filter_to_lookback(self.hours.read(), "hour")), max_ts
        )
        existing = filter_to_lookback(self.table.current(), "cart_ts")
        self.table.revise(existing, _with_partition_date(updated, "cart_ts"), label)

    def _advance_clock(self, events: DataFrame, label: str) -> tuple[Column, Column]:
        """Update the stored maximum event time and return its value before and after this batch."""
        if not self.clock.has(label):
            prev_max_ts = time_literal(self.clock.read(), F.max("now"))
            clock_state = events.agg(
                prev_max_ts.alias("before"),
                greatest(prev_max_ts, F.max("event_ts")).alias("now"),
            )
            self.clock.replace(clock_state, label=label)
        clock_state = self.clock.read()
        return time_literal(clock_state, F.max("before")), time_literal(
            clock_state, F.max("now")
        )


def _with_partition_date(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("day", to_date(ts_col))


def run_stream_cart_reminders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into a table of abandoned cart reminders that are due."""
    return CartReminders.backfill(spark, data_dir, output_dir)
