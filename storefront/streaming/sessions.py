"""Streaming sessionization, where late events can extend or merge existing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lit,
    sequence,
    size,
    when,
)

from storefront.functions.calendar import to_date, seconds_interval, time_bucket
from storefront.functions.stages import ADD_TO_CART, PURCHASE, stage_number
from storefront.operators.facts import user_events
from storefront.operators.key_filter import KeyBloomFilter
from storefront.operators.sessions import SESSION_GAP_SECONDS, session_slot
from storefront.operators.skew import get_first_per_key, union_all
from storefront.schema import EVENTS
from storefront.session import cached
from storefront.sources.key_index import DeduplicationIndex
from storefront.sources.store import KeyedTable
from storefront.streaming.job import UpsertJob, time_literal

# Session outcomes, indexed by funnel progress: neither step, add to cart, or purchase.
OUTCOMES = ("browsed", "abandoned_cart", "purchased")
_STEPS = (ADD_TO_CART, PURCHASE)


class StreamingSessionizer(UpsertJob):
    """Maintain each user's sessions with their distinct event count and outcome.

    Stored sessions and new events are merged as time intervals, so earlier events are never
    reread, even for an account whose session never ends. A deduplication index tracks the distinct
    timestamps of each event, and each session counts these in ``sightings``. The rare events with
    conflicting timestamps are stored separately so they count only once per session.

    Only events with a duplicate ID are looked up in the index. Sessions are compared with the
    table only for users with a stored session within the session gap or a timestamp conflict.
    """

    name = "sessions"
    schema = (
        "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, "
        "outcome string, sightings bigint, progress int, end_date date"
    )
    # Including the end date in the key lets the lookup for extendable sessions prune older ones.
    keys = ("end_date", "user_id", "session_start")
    internal = ("sightings", "progress", "end_date")

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.sightings = DeduplicationIndex(
            spark,
            f"{output_dir}/sightings",
            "event_id string, user_id string, event_ts timestamp_ntz",
        )
        self.retimed = KeyedTable(
            spark,
            f"{output_dir}/retimed_events",
            "user_id string, event_id string, times array<timestamp_ntz>",
            keys=["user_id", "event_id"],
        )

    def changes(self) -> DataFrame:
        progress = stage_number(_STEPS).alias("progress")
        return user_events(self.arrivals(EVENTS)).select(
            *self.sightings.schema.names, progress
        )

    def write(self, changes: DataFrame, label: str) -> None:
        duplicate_filter = self.sightings.repeats(changes)
        candidates_df, unique_df = duplicate_filter.split(changes)
        with cached(candidates_df):
            unseen_df, seen_df = self.sightings.compare(candidates_df)
            inserted_df = duplicate_filter.pick(
                self.sightings.add(unseen_df, label, unique_df, compared=True)
            )
            self.retimed.upsert(_find_timestamp_conflicts(inserted_df, seen_df), label)
            with cached(
                _merge_sessions(
                    _build_partial_sessions(
                        candidates_df, union_all([unique_df, inserted_df])
                    )
                )
            ) as batch_sessions_df:
                self._store(batch_sessions_df, label)

    def _store(self, batch_sessions_df: DataFrame, label: str) -> None:
        """Merge the batch's sessions, already partitioned by user, into the stored sessions."""
        with cached(self._sessions_near(batch_sessions_df)) as existing_df:
            # Timestamp conflicts are never deleted, so older row versions add no extra users.
            users_df = union_all(
                df.select("user_id") for df in (existing_df, self.retimed.read())
            )
            matched_df, unmatched_df = KeyBloomFilter.of(users_df, "user_id").split(
                batch_sessions_df
            )
            merged_df = self._with_event_counts(
                _merge_sessions(union_all([existing_df, matched_df]))
            )
            self.table.revise(
                existing_df,
                merged_df,
                label,
                unmatched_df.withColumn("events", col("sightings")),
            )

    def _sessions_near(self, batch_sessions_df: DataFrame) -> DataFrame:
        """Return stored sessions ending at most one gap before their user's earliest new event."""
        cutoff_ts = col("session_start") - seconds_interval(SESSION_GAP_SECONDS)
        # The join reuses this sort, whereas an aggregate would also hold hash tables in memory.
        earliest_df = get_first_per_key(
            batch_sessions_df, ["user_id"], ["session_start"]
        )
        return (
            self.table.current()
            .where(
                col("end_date")
                >= to_date(time_literal(batch_sessions_df, F.min(cutoff_ts)))
            )
            .join(earliest_df.select("user_id", cutoff_ts.alias("reach")), "user_id")
            .where(col("session_end") >= col("reach"))
        )

    def _with_event_counts(self, sessions_df: DataFrame) -> DataFrame:
        """Add an ``events`` column: ``sightings`` minus the duplicates within each session."""
        if self.retimed.read().isEmpty():
            return sessions_df.withColumn("events", col("sightings"))
        conflicts_df = self.retimed.current()
        first_slot = time_bucket("session_start", SESSION_GAP_SECONDS)
        last_slot = time_bucket("session_end", SESSION_GAP_SECONDS)
        session_slots_df = sessions_df.withColumn(
            "slot", explode(sequence(first_slot, last_slot))
        )
        duplicate_counts_df = (
            conflicts_df.withColumn("event_ts", explode("times"))
            .select("user_id", "event_id", session_slot(SESSION_GAP_SECONDS))
            .join(session_slots_df, ["user_id", "slot"])
            .groupBy(*self.keys)
            .agg((count("*") - count_distinct("event_id")).alias("repeats"))
        )
        return sessions_df.join(
            duplicate_counts_df, list(self.keys), "left"
        ).withColumn("events", col("sightings") - coalesce("repeats", lit(0)))


def _find_timestamp_conflicts(
    new_events_df: DataFrame, seen_df: DataFrame
) -> DataFrame:
    """Return all ``times`` of events that gained a timestamp and now have more than one."""
    return (
        union_all([seen_df, new_events_df.withColumn("is_new", lit(True))])
        .groupBy("user_id", "event_id")
        .agg(collect_set("event_ts").alias("times"), bool_or("is_new").alias("is_new"))
        .where(col("is_new") & (size("times") > 1))
    )


def _build_partial_sessions(
    candidates_df: DataFrame, new_events_df: DataFrame
) -> DataFrame:
    """Aggregate a batch into one partial session per user and slot, counting only new events."""
    return (
        union_all([candidates_df, new_events_df.withColumn("is_new", lit(True))])
        .groupBy("user_id", session_slot(SESSION_GAP_SECONDS))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("is_new").alias("sightings"),
            F.max("progress").alias("progress"),
        )
    )


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each user's time intervals that are no more than the session gap apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("session_start") <= previous_max_end + seconds_interval(
        SESSION_GAP_SECONDS
    )
    return (
        intervals_df.withColumn(
            "opened", when(is_continuation, None).otherwise(col("session_start"))
        )
        .withColumn("session_start", F.max("opened").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("sightings").alias("sightings"),
            F.max("progress").alias("progress"),
        )
        .withColumn("end_date", to_date("session_end"))
        .withColumn("outcome", get(lit(list(OUTCOMES)), "progress"))
    )


def run_stream_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the event stream, labeling each session purchased, abandoned or browsed."""
    return StreamingSessionizer.backfill(spark, data_dir, output_dir)
