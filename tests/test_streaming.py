"""Tests for how streaming jobs handle late-arriving data and mid-batch failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from storefront.schema import EVENTS, ORDERS
from storefront.sources import key_index, store
from storefront.sources.deliveries import publish_delivery
from storefront.sources.shop import open_shop
from storefront.streaming.funnel import (
    HourlyStageCounts,
    UserFunnelState,
    run_stream_hourly_stage_counts,
)
from storefront.streaming.ingest import EventIngest
from storefront.streaming.mismatches import PurchaseOrderMismatches
from storefront.streaming.reminders import CartReminders
from storefront.streaming.roas import DailyChannelRoas
from storefront.streaming.sessions import StreamingSessionizer
from tests.tables import (
    assert_close_counts,
    assert_same_rows,
    parse_timestamp,
    list_files,
    rows,
    sql,
)


@pytest.fixture(autouse=True)
def few_state_stores(with_settings):
    with_settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def open_job(spark, tmp_path, out, monkeypatch):
    """Return a job factory, lowering the compaction threshold so tests also cover compaction."""
    monkeypatch.setattr(store, "COMPACT_AFTER_BATCHES", 1)
    return lambda job_class, *lookups: job_class(
        spark, str(tmp_path / "inbox"), out, *lookups
    )


def read_appended_rows(job):
    return job.table.read([batch for batch in job.table.history() if batch.is_append])


def ingest_rows(job, delivery_name, df, table=EVENTS):
    publish_delivery(job.inbox_of(table), delivery_name, df)
    job.catch_up()


def test_ingest_deduplicates_to_earliest_valid_event_after_failure(
    make, open_job, stop_at
):
    columns = "event_id user_id channel received_ts"
    job = open_job(EventIngest, make.users("user_id", ("u",), ("u",)))
    initial_events = make.events(
        columns,
        ("a", "u", "second", "2024-01-02"),
        ("a", "u", "first", "2024-01-01"),
        ("b", "u", None, "2024-01-01"),
        ("c", "stranger", "x", "2024-01-01"),
    )
    stop_at("quarantine/")
    with pytest.raises(StreamingQueryException):
        ingest_rows(job, "1", initial_events)
    redelivered_events = make.events(
        columns, ("a", "u", "third", "2024-01-03"), ("b", "u", "mended", "2024-01-03")
    )
    ingest_rows(job, "2", redelivered_events)

    assert_same_rows(
        rows(job.result(), "event_id", "channel"), [("a", "first"), ("b", "mended")]
    )
    assert_same_rows(
        rows(job.quarantine.read(), "event_id", "outcome"),
        [("b", "missing"), ("c", "orphan")],
    )


def test_batch_written_before_failure_is_not_double_counted(
    make, open_job, monkeypatch
):
    job = open_job(DailyChannelRoas, make.ad_spend("spend_usd", ("4",), ("1",)))
    original_write = job.write

    def write_then_interrupt(changes, label):
        original_write(changes, label)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "write", write_then_interrupt)
        ingest_rows(job, "1", make.orders("order_id", ("a",)), ORDERS)
    ingest_rows(job, "2", make.orders("order_id", ("a",), ("b",)), ORDERS)
    assert rows(job.result(), "orders", "revenue", "spend", "roas") == [
        (2, 20.0, 5.0, 4.0)
    ]


def test_any_event_triggers_due_reminders_and_late_purchase_retracts_one(
    make, open_job, stop_at
):
    def create_event_df(*values):
        return make.events("user_id event_type event_ts", values)

    job = open_job(CartReminders)
    ingest_rows(job, "1", create_event_df("u", "add_to_cart", "2024-01-01 10:30"))
    assert rows(job.result()) == []

    stop_at("reminders/_batches")
    with pytest.raises(StreamingQueryException):
        ingest_rows(job, "2", create_event_df("someone", "search", "2024-03-01"))
    job.catch_up()
    assert_same_rows(rows(job.result(), "delay_hours"), [(1,), (24,), (72,)])

    ingest_rows(job, "3", create_event_df("u", "purchase", "2024-01-04 10:30"))
    assert_same_rows(rows(job.result(), "delay_hours"), [(1,), (24,)])
    assert read_appended_rows(job).where("not deleted").count() == 3


def test_late_event_merges_two_sessions_sharing_an_event_id(make, open_job, stop_at):
    columns = "event_id event_type event_ts"
    job = open_job(StreamingSessionizer)
    same_id_rows = [
        ("a", "visit", "2024-01-01 10:00"),
        ("a", "add_to_cart", "2024-01-01 11:00"),
    ]
    ingest_rows(job, "1", make.events(columns, *same_id_rows))
    unmerged_sessions = rows(job.result(), "events", "outcome")
    assert_same_rows(unmerged_sessions, [(1, "browsed"), (1, "abandoned_cart")])

    stop_at("sessions/_batches")
    with pytest.raises(StreamingQueryException):
        ingest_rows(
            job,
            "2",
            make.events(columns, same_id_rows[0], ("b", None, "2024-01-01 10:30")),
        )
    job.catch_up()
    assert rows(job.result()) == [
        (
            "x",
            parse_timestamp("2024-01-01 10:00"),
            parse_timestamp("2024-01-01 11:00"),
            2,
            "abandoned_cart",
        )
    ]


def test_sessionizer_compares_only_duplicates_and_returning_users(
    make, open_job, rows_given_to
):
    columns = "event_id user_id event_ts"
    start = "2024-01-01 10:00"
    job = open_job(StreamingSessionizer)
    ingest_rows(job, "1", make.events(columns, ("a", "u", start)))
    lookup_row_counts = rows_given_to(key_index, "rows_with_keys", 1)
    revise_row_counts = rows_given_to(job.table, "revise", 1)
    new_user_rows = ((name, name, start) for name in "cdefgh")
    ingest_rows(
        job,
        "2",
        make.events(
            columns, ("a", "u", start), ("b", "u", "2024-01-01 10:20"), *new_user_rows
        ),
    )
    assert_same_rows(
        rows(job.result(), "user_id", "events"),
        [("u", 2), *((name, 1) for name in "cdefgh")],
    )
    assert (max(lookup_row_counts), revise_row_counts) == (1, [1])


def test_sessionizer_looks_up_duplicates_once_without_rereading_new_index_rows(
    spark, make, out, rows_given_to, labels_read
):
    job = StreamingSessionizer(spark, f"{out}/inbox", out)
    lookup_row_counts = rows_given_to(key_index, "rows_with_keys", 1)
    merge_row_counts = rows_given_to(job, "_sessions_near")
    scanned_labels = labels_read(key_index.DeduplicationIndex)
    a = ("a", "2024-01-01 10:20")
    b = ("b", "2024-01-01 10:40")
    c = ("c", "2024-01-01 11:10")
    ingest_rows(job, "1", make.events("event_id event_ts", a, a, b))
    ingest_rows(job, "2", make.events("event_id event_ts", b, c))
    assert rows(job.result()) == [
        ("x", parse_timestamp(a[1]), parse_timestamp(c[1]), 3, "browsed")
    ]
    assert (lookup_row_counts, merge_row_counts, set(scanned_labels)) == (
        [1],
        [1, 1],
        {"batch-0"},
    )


def test_sessionizer_handles_nulls_duplicates_and_empty_delivery(spark, make, out):
    job = StreamingSessionizer(spark, f"{out}/inbox", out)
    dirty_df = make.events(
        "event_id user_id event_type event_ts",
        ("a", "u", None, "2024-01-01 10:00"),
        ("a", "u", "add_to_cart", "2024-01-01 10:00"),
        ("a", "u", "visit", "2024-01-01 10:30"),
        ("b", None, "purchase", "2024-01-01 10:00"),
        ("c", "u", "purchase", None),
        *[(None, "v", "visit", "2024-01-01 10:00")] * 2,
    )
    for name, events in (
        ("1", dirty_df),
        ("2", dirty_df.limit(0)),
        ("3", dirty_df.dropna(subset="event_id")),
    ):
        ingest_rows(job, name, events)
        assert_same_rows(
            rows(job.result(), "user_id", "events", "outcome"),
            [("u", 1, "abandoned_cart"), ("v", 1, "browsed")],
        )


def test_late_order_matches_purchases_within_five_minutes(make, open_job):
    job = open_job(PurchaseOrderMismatches)
    times = {"before": "09:55:00", "after": "10:05:00", "too_late": "10:05:01"}
    purchases = (
        (event_id, "purchase", f"2024-01-01 {time}") for event_id, time in times.items()
    )
    ingest_rows(job, "1", make.events("event_id event_type event_ts", *purchases))
    assert job.result().count() == 3
    ingest_rows(job, "2", make.orders("order_ts", ("2024-01-01 10:00",)), ORDERS)
    assert rows(job.result(), "problem", "record_id") == [
        ("purchase_without_order", "too_late")
    ]


def test_purchase_and_order_match_across_midnight_in_either_arrival_order(
    make, open_job
):
    job = open_job(PurchaseOrderMismatches)
    before_midnight = "2024-01-01 23:58"
    after_midnight = "2024-01-02 00:03"
    for name, event_user, order_user, ts in (
        ("1", "a", "b", before_midnight),
        ("2", "b", "a", after_midnight),
    ):
        publish_delivery(
            job.inbox_of(ORDERS),
            name,
            make.orders("user_id order_ts", (order_user, ts)),
        )
        ingest_rows(
            job,
            name,
            make.events("user_id event_type event_ts", (event_user, "purchase", ts)),
        )
    assert rows(job.result()) == []
    assert read_appended_rows(job).where("deleted").count() == 2


def test_running_stream_writes_only_changed_users(spark, make, open_job):
    original_conf = spark.conf.getAll
    job = open_job(UserFunnelState)
    query = job.start(every="100 milliseconds")
    try:
        for event_type, users in (("visit", "ab"), ("purchase", "a")):
            events = make.events(
                "user_id event_type", *((user, event_type) for user in users)
            )
            publish_delivery(job.inbox_of(EVENTS), event_type, events)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        rows(job.result(), "user_id", "furthest_stage"),
        [("a", "purchase"), ("b", "visit")],
    )
    assert read_appended_rows(job).count() == 3
    assert spark.conf.getAll == original_conf


def test_batch_write_size_does_not_grow_with_history(
    spark, make, medium_dir, open_job, out, monkeypatch
):
    def get_output_bytes() -> int:
        return sum(Path(file).stat().st_size for file in list_files(out))

    monkeypatch.setattr(store, "COMPACT_AFTER_BATCHES", 3)
    job = open_job(StreamingSessionizer)
    ingest_rows(job, "history", open_shop(spark, medium_dir).events)
    history_bytes = previous_bytes = get_output_bytes()
    for number in range(4):
        late_event = (f"late-{number}", "latecomer", f"2020-01-01 10:0{number}")
        ingest_rows(
            job, str(number), make.events("event_id user_id event_ts", late_event)
        )
        assert get_output_bytes() - previous_bytes < history_bytes / 20
        previous_bytes = get_output_bytes()
    assert rows(job.result().where("user_id = 'latecomer'"), "events") == [(4,)]
    assert not Path(out, "checkpoint", "state").exists()


def test_backlog_is_processed_in_bounded_batches(make, open_job):
    job = open_job(HourlyStageCounts)
    job.batch_bytes = 1
    for name, ids in (("1", "ab"), ("2", "bc")):
        events = make.events(
            "event_id event_type", *((event_id, "visit") for event_id in ids)
        )
        publish_delivery(job.inbox_of(EVENTS), name, events.coalesce(1))
    job.catch_up()
    assert sorted(rows(read_appended_rows(job), "events")) == [(2,), (3,)]


def test_ingest_does_not_shuffle_by_user_id(
    make, open_job, monkeypatch, as_if_large, capsys
):
    job = open_job(EventIngest, make.users("user_id", ("guest",)))
    monkeypatch.setattr(job.quarantine, "append", lambda df, _: df.explain())
    query = job.start(every="100 milliseconds")
    try:
        publish_delivery(
            job.inbox_of(EVENTS), "1", make.events("user_id", *[("guest",)] * 20)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    plan = capsys.readouterr().out
    assert "Join" in plan and "hashpartitioning(user_id" not in plan
    assert job.result().count() == 20


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_hourly_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = sql(
        data_dir,
        """SELECT date_trunc('hour', event_ts), event_type, count(DISTINCT event_id),
            count(DISTINCT user_id)
        FROM stage_events WHERE event_ts IS NOT NULL GROUP BY ALL""",
    )
    assert_close_counts(
        run_stream_hourly_stage_counts(spark, data_dir), exact_counts.fetchall()
    )
