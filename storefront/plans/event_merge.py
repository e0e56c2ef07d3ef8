"""Incrementally merge event deliveries into a single deduplicated table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from storefront.functions.calendar import to_date
from storefront.operators.facts import earliest_copies, clean_events
from storefront.operators.skew import union_all
from storefront.schema import EVENTS
from storefront.session import cached, new_scratch_dir
from storefront.sources.deliveries import Deliveries, table_deliveries
from storefront.sources.key_index import DeduplicationIndex
from storefront.sources.store import StoredTable

_RECEIPTS_DDL = "event_id string, received_ts timestamp_ntz"


def event_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the event table, partitioned by event date. Batch labels name merged deliveries."""
    schema = f"{EVENTS.stored_ddl}, event_date date"
    return StoredTable(
        spark, f"{output_dir}/events", schema, partition_by=["event_date"]
    )


def merge_events(deliveries: Deliveries, table: StoredTable) -> None:
    """Merge unprocessed deliveries into the table, ordered by their earliest ``received_ts``."""

    def get_min_received_ts(name: str) -> datetime:
        return deliveries[name].agg(F.min("received_ts")).first()[0] or datetime.min

    for name in sorted(
        (name for name in deliveries if not table.has(name)), key=get_min_received_ts
    ):
        merge_delivery(deliveries[name], table, name)


def merge_delivery(
    delivery_df: DataFrame,
    table: StoredTable,
    label: str,
    arrived: DataFrame | None = None,
) -> None:
    """Upsert a delivery into the table, keeping the earliest received record for each event.

    Deduplication uses a separate index of IDs and received timestamps to avoid scanning the table.
    Batches are rewritten only if a later duplicate was stored first, starting from its batch.
    Only records with duplicate IDs are compared; all other events are appended directly.

    If the delivery was filtered by a join, pass the pre-join rows as ``arrived``. Duplicate
    detection then scans those rows, which avoids recomputing the join.
    """
    if table.has(label):
        return
    key = EVENTS.key
    index = DeduplicationIndex(table.spark, f"{table.path}_receipts", _RECEIPTS_DDL)
    # A null received_ts sorts first, consistent with deduplication within a delivery.
    min_ts = lit(datetime.min.isoformat()).cast("timestamp_ntz")
    received_ts = coalesce("received_ts", min_ts)
    duplicate_filter = index.repeats(delivery_df if arrived is None else arrived)
    duplicates_df, unique_df = duplicate_filter.split(delivery_df)
    with cached(duplicates_df):
        earliest_df = duplicates_df.groupBy(key).agg(
            F.min(received_ts).alias("received_ts")
        )
        unseen_df, existing_df = index.compare(earliest_df, keys=duplicates_df)
        new_df = index.add(
            unseen_df,
            label,
            unique_df.withColumn("received_ts", received_ts),
            compared=True,
        )
        with cached(
            _get_earliest_receipts(duplicate_filter.pick(new_df), existing_df)
        ) as upsert_keys:
            events = union_all(
                [
                    unique_df,
                    earliest_copies(duplicates_df).join(upsert_keys, key, "left_semi"),
                ]
            )
            cleaned_df = clean_events(events).withColumn(
                "event_date", to_date("event_ts")
            )
            table.compact_if_due()
            table.append_displacing(
                cleaned_df, label, upsert_keys.where("displaces").select(key)
            )


def _get_earliest_receipts(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return IDs whose new record is the earliest; ``displaces`` means it replaces a later one."""
    min_received_ts = F.min("received_ts")
    return (
        union_all([existing_df, new_df.withColumn("new_ts", col("received_ts"))])
        .groupBy(EVENTS.key)
        .agg(
            (F.min("new_ts") == min_received_ts).alias("wins"),
            (F.max("received_ts") > min_received_ts).alias("displaces"),
        )
        .where("wins")
    )


def run_events_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the event table incrementally, writing late rows to their event date's partition."""
    table = event_table(spark, output_dir or new_scratch_dir(spark, "event-merge"))
    merge_events(table_deliveries(spark, data_dir, EVENTS), table)
    return table.read()
