"""Session metrics and event sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    when,
)

from storefront.functions.calendar import seconds_interval, seconds_between, time_bucket
from storefront.functions.numbers import mean, percent, percent_of_total
from storefront.functions.stages import PURCHASE, is_event_type
from storefront.functions.text import clean_labels
from storefront.operators.facts import earliest_copies, clean_events, user_events
from storefront.operators.skew import all_not_null, with_next_value
from storefront.schema import SESSIONS
from storefront.sources.shop import open_shop

SESSION_GAP_SECONDS = 1800


def session_device_share(sessions: DataFrame) -> DataFrame:
    """Compute the count and share of distinct sessions per raw device type."""
    return (
        sessions.groupBy("device_type")
        .agg(count_distinct("session_id").alias("sessions"))
        .withColumn("session_share_pct", percent_of_total("sessions"))
    )


def session_conversion(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, conversions and average duration by channel and device.

    A bounce has exactly one event. Negative durations are browser errors and are ignored.
    """
    outcomes = (
        clean_events(events)
        .groupBy("session_id")
        .agg(
            (F.min("event_id") == F.max("event_id")).alias("bounced"),
            bool_or(is_event_type(PURCHASE)).alias("converted"),
        )
    )
    duration = col("duration")
    return (
        clean_labels(sessions, SESSIONS)
        .groupBy("session_id", "channel", "device_type")
        .agg(F.max("duration_sec").alias("duration"))
        .join(outcomes, "session_id", "left")
        .groupBy("channel", "device_type")
        .agg(
            count("*").alias("sessions"),
            count_if("bounced").alias("bounced"),
            count_if("converted").alias("converted"),
            percent(count_if("converted"), count("*")).alias("session_cvr_pct"),
            mean(when(duration >= 0, duration), None).alias("avg_duration_sec"),
        )
    )


def session_slot(gap_seconds: int) -> Column:
    """Bucket events into slots of ``gap_seconds``. A user's events in one slot share a session."""
    return time_bucket("event_ts", gap_seconds).alias("slot")


def sessionize_slots(
    events: DataFrame, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Return ``first_ts``, ``last_ts``, the measures and ``session_start`` per user and slot.

    Events are pre-aggregated, so the window processes at most one row per user and time slot,
    regardless of how many events the user has.
    """
    window = Window.partitionBy("user_id").orderBy("slot")
    within_gap = col("first_ts") <= lag("last_ts").over(window) + seconds_interval(
        gap_seconds
    )
    return (
        events.groupBy("user_id", session_slot(gap_seconds))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *measures,
        )
        .withColumn("opened", when(within_gap, None).otherwise(col("first_ts")))
        .withColumn("session_start", F.max("opened").over(window))
        .drop("opened")
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps longer than ``gap_seconds``.

    Stored session IDs are ignored. A session takes the channel and device of its first event.
    """
    event_struct = struct("event_ts", "event_id", "channel", "device_type")
    slots = sessionize_slots(
        user_events(earliest_copies(events)),
        gap_seconds,
        count("*").alias("events"),
        F.min(event_struct).alias("opening"),
    )
    return (
        slots.groupBy("user_id", "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("events"),
            F.min("opening").alias("opening"),
        )
        .select(
            "user_id",
            "session_start",
            "session_end",
            seconds_between("session_start", "session_end").alias("duration_sec"),
            "events",
            "opening.channel",
            "opening.device_type",
        )
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Count event type transitions within sessions. A null ``to_type`` marks a session exit."""
    valid_events = clean_events(
        earliest_copies(events).where(
            all_not_null("session_id", "event_ts", "event_type")
        )
    )
    order_cols = ["event_ts", "event_id"]
    from_type_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        with_next_value(
            valid_events, ["session_id"], None, order_cols, "event_type", "to_type"
        )
        .groupBy(col("event_type").alias("from_type"), "to_type")
        .agg(count("*").alias("transitions"))
        .withColumn("share_pct", percent("transitions", from_type_total))
    )


def run_session_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of sessions by device type."""
    return session_device_share(open_shop(spark, data_dir).sessions)


def run_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session duration, bounces and conversions by channel and device."""
    shop = open_shop(spark, data_dir)
    return session_conversion(shop.sessions, shop.events)


def run_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive event types within sessions."""
    return stage_transitions(open_shop(spark, data_dir).events)
