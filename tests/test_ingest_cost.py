"""Check that ingestion sorts only the rows that need it and supports parallel reads."""

import pytest
from pyspark.errors import StreamingQueryException

from storefront.plans import event_merge
from storefront.schema import EVENTS
from storefront.sources import deliveries, key_index
from storefront.streaming import ingest
from tests.tables import assert_same_rows, rows


def test_only_distinct_users_and_duplicate_events_are_compared(
    spark, make, out, rows_given_to
):
    user_lookup_counts = rows_given_to(ingest, "rows_with_keys", 1)
    duplicate_counts = rows_given_to(event_merge, "earliest_copies")
    job = ingest.EventIngest(spark, f"{out}/inbox", out, make.users("user_id", ("x",)))
    events = make.events(
        "event_id received_ts", *((event_id, "2024-01-01") for event_id in "aabcdefgh")
    )
    deliveries.publish_delivery(job.inbox_of(EVENTS), "1", events)
    job.catch_up()
    assert (user_lookup_counts, duplicate_counts, job.result().count()) == ([1], [2], 8)


def test_batch_looks_up_duplicates_once_without_rereading_its_index_entries(
    spark, make, out, rows_given_to, labels_read
):
    job = ingest.EventIngest(spark, f"{out}/inbox", out, make.users("user_id", ("x",)))
    lookup_counts = rows_given_to(key_index, "rows_with_keys", 1)
    batches_read = labels_read(key_index.DeduplicationIndex)
    for name, event_ids in (("1", "aab"), ("2", "aaccd")):
        deliveries.publish_delivery(
            job.inbox_of(EVENTS), name, make.events("event_id", *zip(event_ids))
        )
        job.catch_up()
    assert_same_rows(rows(job.result(), "event_id"), list(zip("abcd")))
    assert (lookup_counts, set(batches_read)) == ([4], {"batch-0"})


def test_keeps_earliest_valid_duplicate_when_interrupted_after_index_write(
    spark, make, out, stop_at
):
    def publish_and_ingest(name, *events):
        delivery_df = make.events("event_id user_id channel received_ts", *events)
        deliveries.publish_delivery(job.inbox_of(EVENTS), name, delivery_df)
        job.catch_up()

    job = ingest.EventIngest(spark, f"{out}/inbox", out, make.users("user_id", ("u",)))
    publish_and_ingest(
        "1", ("a", "u", "late", "2024-01-05"), (None, "u", "no id", "2024-01-01")
    )
    stop_at("events/_batches")
    with pytest.raises(StreamingQueryException):
        publish_and_ingest(
            "2",
            *[("a", "u", "early", "2024-01-03")] * 2,
            ("a", "u", "undated", None),
            ("b", "stranger", "orphan", "2024-01-01"),
            ("b", "u", "valid", "2024-01-02"),
        )
    job.catch_up()
    assert_same_rows(
        rows(job.result(), "event_id", "channel"), [("a", "early"), ("b", "valid")]
    )
    assert_same_rows(
        rows(job.quarantine.read(), "channel", "outcome"),
        [("no id", "missing"), ("undated", "missing"), ("orphan", "orphan")],
    )


def test_merge_prefers_null_received_ts_and_skips_null_event_ids(spark, make, out):
    columns = "event_id received_ts"
    table = event_merge.event_table(spark, out)
    timestamped_df = make.events(columns, ("a", "2024-01-01"), (None, "2024-01-01"))
    null_ts_df = make.events(columns, ("a", "2024-01-02"), ("a", None), (None, None))
    for label, delivery_df in (
        ("dated", timestamped_df),
        ("empty", timestamped_df.limit(0)),
        ("undated", null_ts_df),
    ):
        event_merge.merge_delivery(delivery_df, table, label)
    assert rows(table.read(), *columns.split()) == [("a", None)]


def test_staged_delivery_is_split_into_files_and_hidden_until_published(
    spark, make, out, monkeypatch
):
    monkeypatch.setattr(deliveries, "ROWS_PER_FILE", 2)
    events = make.events("event_id", *zip("abcde")).coalesce(1)
    publish = deliveries.stage_delivery(out, "1", events)
    assert not deliveries.inbox_deliveries(spark, out, EVENTS)
    publish()
    published_df = deliveries.inbox_deliveries(spark, out, EVENTS)["1"]
    assert (len(published_df.inputFiles()), published_df.count()) == (3, 5)
