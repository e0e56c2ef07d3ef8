"""Streaming event ingestion with validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storefront.operators.constraints import check_column_constraints, flag_orphans
from storefront.operators.facts import clean_events
from storefront.plans.event_merge import merge_delivery
from storefront.schema import EVENTS, USERS
from storefront.session import cached
from storefront.sources.key_index import rows_with_keys
from storefront.sources.store import StoredTable
from storefront.streaming.job import StreamJob


class EventIngest(StreamJob):
    """Stores the earliest valid copy of each event, and quarantines invalid rows with the reason.

    Only distinct user IDs are looked up per micro-batch, so shared accounts don't skew the lookup.
    """

    lookups = (USERS,)

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, users: DataFrame
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self.users = users
        self.events = StoredTable(spark, f"{output_dir}/events", EVENTS.stored_ddl)
        self.quarantine = StoredTable(
            spark, f"{output_dir}/quarantine", f"{EVENTS.stored_ddl}, outcome string"
        )

    def changes(self) -> DataFrame:
        # The file row index salts the user lookup, spreading even exact duplicates across tasks.
        events = clean_events(self.arrivals(EVENTS).select("*", "_metadata.row_index"))
        return events.withColumn(
            "outcome", check_column_constraints(EVENTS.fields + EVENTS.undeclared)
        )

    def write(self, changes: DataFrame, label: str) -> None:
        with cached(changes.select(USERS.key).distinct()) as batch_user_ids:
            known_user_ids = rows_with_keys(
                self.users.select(USERS.key), batch_user_ids, USERS.key
            )
            checked = flag_orphans(changes, EVENTS, known_user_ids, ["row_index"])
        is_valid = col("outcome").isNull()
        merge_delivery(
            checked.where(is_valid), self.events, label, arrived=changes.where(is_valid)
        )
        self.quarantine.compact_if_due()
        self.quarantine.append(checked.where(~is_valid), label)

    def result(self) -> DataFrame:
        return self.events.read()


def run_stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into a cleaned, validated and deduplicated table."""
    return EventIngest.backfill(spark, data_dir, output_dir)
