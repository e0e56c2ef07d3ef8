"""Incremental refresh of the cohort retention table, reading each event delivery only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from storefront.functions.calendar import weeks_since, year_month
from storefront.operators.cohorts import TRACKED_WEEKS, active_weeks, cohort_size
from storefront.operators.facts import visit_dates_by_user
from storefront.operators.skew import union_all
from storefront.schema import EVENTS
from storefront.session import new_scratch_dir
from storefront.sources.deliveries import Deliveries, table_deliveries
from storefront.sources.store import Batch, KeyedTable, StoredTable


class RetentionTracker:
    """Maintains each user's visit dates within the tracked weeks and the derived retention counts.

    A first visit can only move earlier, so dates past the tracked weeks can be dropped, keeping
    per-user state small. When it changes, the old state is subtracted from the counts and the new
    state is added.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.visitors = KeyedTable(
            spark,
            f"{output_dir}/visitors",
            "user_id string, dates array<date>, dates_before array<date>",
            keys=["user_id"],
        )
        self.retention = StoredTable(
            spark,
            f"{output_dir}/retention",
            "cohort string, week_number int, active_users bigint, cohort_size bigint",
        )

    def refresh(self, deliveries: Deliveries) -> None:
        """Ingest unprocessed deliveries. The result does not depend on their order."""
        self._finish_counts()
        for name, events in deliveries.items():
            if not self.visitors.has(name):
                self.visitors.upsert(self._changed_visitors(events), name)
                self._finish_counts()

    def _changed_visitors(self, events: DataFrame) -> DataFrame:
        existing = self.visitors.current().select(
            "user_id", col("dates").alias("dates_before")
        )
        merged_dates = coalesce(
            array_union("visit_dates", "dates_before"), "visit_dates"
        )
        tracked_dates = F.filter(
            "dates", lambda day: weeks_since(day, get("dates", 0)) < TRACKED_WEEKS
        )
        return (
            visit_dates_by_user(events)
            .join(existing, "user_id", "left")
            .withColumn("dates", sort_array(merged_dates))
            .withColumn("dates", tracked_dates)
            .where(~col("dates").eqNullSafe(col("dates_before")))
        )

    def _finish_counts(self) -> None:
        """Apply the latest batch of visitor changes to the counts, unless already applied."""
        changes = [batch for batch in self.visitors.batches()[-1:] if batch.is_append]
        if changes and not self.retention.has(changes[-1].label):
            self.retention.replace(
                self._counts_after(changes[-1]), label=changes[-1].label
            )

    def _counts_after(self, batch: Batch) -> DataFrame:
        def build_delta(dates_col: str, sign: int) -> Column:
            return struct(
                col(dates_col).alias("dates"), lit(sign).alias("active_users")
            )

        deltas = (
            self.visitors.read([batch])
            .select(
                inline(array(build_delta("dates", 1), build_delta("dates_before", -1)))
            )
            .select(
                year_month(get("dates", 0)).alias("cohort"),
                explode(active_weeks("dates")).alias("week_number"),
                "active_users",
            )
        )
        return (
            union_all([self.retention.read(), deltas])
            .groupBy("cohort", "week_number")
            .agg(F.sum("active_users").alias("active_users"))
            .where(col("active_users") > 0)
            .withColumn("cohort_size", cohort_size("cohort"))
        )


def run_cohort_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly retention per delivery, reassigning cohorts for late-arriving first visits."""
    tracker = RetentionTracker(spark, output_dir or new_scratch_dir(spark, "retention"))
    tracker.refresh(table_deliveries(spark, data_dir, EVENTS))
    return tracker.retention.read()
