"""Streaming funnel metrics: hourly stage counts and per-user progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg, when

from storefront.functions.calendar import to_date, hour_start
from storefront.functions.stages import STAGES, is_event_type, stage_name, stage_number
from storefront.operators.facts import clean_events, user_events
from storefront.operators.sketches import user_sketch
from storefront.operators.skew import all_not_null, union_all
from storefront.schema import EVENTS
from storefront.sources.key_index import DeduplicationIndex
from storefront.streaming.job import UpsertJob, time_literal

FIRST_REACHED_COLUMNS = (
    "first_visit_ts",
    "first_view_ts",
    "first_cart_ts",
    "first_checkout_ts",
    "first_purchase_ts",
)


class HourlyStageCounts(UpsertJob):
    """Exact event counts and approximate distinct user counts per hour and funnel stage.

    Each micro-batch adds its deduplicated events to the stored counts and merges its users into
    the stored HyperLogLog sketches.
    """

    name = "hourly_stage_counts"
    schema = (
        "hour_start timestamp_ntz, stage string, events bigint, approx_users bigint, "
        "sketch binary, day date"
    )
    keys = ("day", "hour_start", "stage")
    internal = ("sketch", "day")

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        index_schema = "event_id string, hour_start timestamp_ntz, stage string"
        self.counted = DeduplicationIndex(spark, f"{output_dir}/counted", index_schema)

    def changes(self) -> DataFrame:
        events = clean_events(
            self.arrivals(EVENTS).where(all_not_null("event_ts")), *STAGES
        )
        key_cols = [
            hour_start("event_ts").alias("hour_start"),
            col("event_type").alias("stage"),
        ]
        return events.select(*key_cols, "event_id", "user_id")

    def write(self, changes: DataFrame, label: str) -> None:
        # Count users from duplicates too: a redelivery may have a user_id the original lacked.
        increments = (
            union_all([self.counted.add(changes, label), changes.drop("event_id")])
            .groupBy(to_date("hour_start").alias("day"), "hour_start", "stage")
            .agg(count("event_id").alias("events"), user_sketch().alias("sketch"))
        )
        first_day = to_date(time_literal(changes, F.min("hour_start")))
        totals = self.merged_with_stored(
            increments,
            F.sum("events").alias("events"),
            hll_union_agg("sketch").alias("sketch"),
            among=col("day") >= first_day,
        )
        self.table.upsert(
            totals.withColumn("approx_users", hll_sketch_estimate("sketch")), label
        )


class UserFunnelState(UpsertJob):
    """Tracks each user's first timestamp per stage, furthest stage and latest event time."""

    name = "user_funnel_state"
    schema = (
        f"user_id string, {', '.join(f'{name} timestamp_ntz' for name in FIRST_REACHED_COLUMNS)}, "
        "furthest_stage string, last_event_ts timestamp_ntz"
    )
    keys = ("user_id",)

    def changes(self) -> DataFrame:
        first_reached_aggs = (
            F.min(when(is_event_type(stage), col("event_ts"))).alias(name)
            for stage, name in zip(STAGES, FIRST_REACHED_COLUMNS)
        )
        return (
            user_events(self.arrivals(EVENTS), *STAGES)
            .groupBy("user_id")
            .agg(
                *first_reached_aggs,
                stage_name(F.max(stage_number())).alias("furthest_stage"),
                F.max("event_ts").alias("last_event_ts"),
            )
        )


def run_stream_hourly_stage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into hourly event and user counts for each funnel stage."""
    return HourlyStageCounts.backfill(spark, data_dir, output_dir)


def run_stream_user_funnel_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into a table of per-user funnel progress."""
    return UserFunnelState.backfill(spark, data_dir, output_dir)
