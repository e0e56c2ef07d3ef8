"""Tests for batch job output, including failure recovery and idempotent reruns.

Labels containing carriage returns are synthetic test data.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from storefront.definitions import load_sql_definitions
from storefront.operators import quality
from storefront.plans import cleanup, dashboard, event_merge, export
from storefront.plans.cohort_refresh import RetentionTracker
from storefront.plans.csv_load import Warehouse
from storefront.plans.event_merge import (
    event_table,
    merge_events,
    run_events_incremental_merge,
)
from storefront.plans.gate import ConstraintValidator, run_constraint_gate
from storefront.plans.order_upsert import VersionedOrderTable, run_orders_upsert
from storefront.registry import discover_queries
from storefront.schema import CSV_LINES, ORDERS, SHOP_TABLES, USERS
from storefront.sources import key_index
from storefront.sources.deliveries import publish_delivery
from storefront.sources.exports import ExportStore
from storefront.sources.shop import open_shop, read_table
from storefront.sources.store import StoredTable
from tests import csv_by_hand
from tests.tables import (
    EXPORTED_QUERIES,
    assert_same_rows,
    list_files,
    rows,
    sql,
    read_table_rows,
    write_tables,
)


def assert_exports_match(spark, exports_dir, data_dir) -> list[tuple]:
    """Check each export against its SQL definition and return (name, header, row count) tuples."""
    definitions, summary = load_sql_definitions(), []
    for name, query in EXPORTED_QUERIES.items():
        expected = sql(data_dir, definitions[query])
        schema = discover_queries()[query](spark, data_dir).schema
        assert_same_rows(
            ExportStore(spark, exports_dir).read(name, schema), expected.fetchall()
        )
        summary.append((name, ",".join(expected.columns), len(expected)))
    return summary


def test_exports_match_sql_definitions(spark, awkward_dir, out):
    summary = export.run_analysis_export(spark, awkward_dir, out)
    assert_same_rows(summary, assert_exports_match(spark, out, awkward_dir))


def test_export_writes_only_requested_section(spark, empty_dir, out):
    summary = export.run_analysis_export(spark, empty_dir, out, "products")
    names = ["result_categories", "result_top_10_products"]
    assert ExportStore(spark, out).folder.names() == [f"{name}.csv" for name in names]
    assert rows(summary, "export_name", "row_count") == [(name, 0) for name in names]


def test_dashboard_resume_skips_completed_steps(
    spark, small_dir, tmp_path, out, stop_at
):
    for step in ("tables/events/", "steps/.*/clean", "steps/.*/balance", "/result_mau"):
        stop_at(step)
        with pytest.raises(InterruptedError):
            dashboard.build_dashboard(spark, small_dir, out)
    files_before = list_files(out)
    kpis = dashboard.build_dashboard(spark, small_dir, out)
    assert all("result_mau" in file for file in list_files(out) - files_before)

    _, tables = csv_by_hand.reference_load_warehouse(
        read_table_rows(small_dir, CSV_LINES)
    )
    for table, records in tables.items():
        expected = [
            tuple(csv_by_hand.clean_record(record, table).values())
            for record in records
        ]
        stored = Warehouse(spark, f"{out}/warehouse").table(table)
        assert_same_rows(stored.read().drop("event_date"), expected)
        assert len(stored.history()) == 1
    loaded_dir = write_tables(tmp_path / "loaded", tables)
    assert_exports_match(spark, f"{out}/exports", loaded_dir)

    expected_kpis = sql(loaded_dir, load_sql_definitions()["executive_kpis"])
    assert rows(kpis, *expected_kpis.columns) == expected_kpis.fetchall()
    users = {
        stage: n
        for stage, n, *_ in sql(loaded_dir, load_sql_definitions()["funnel"]).fetchall()
    }
    assert rows(kpis, "visitors", "atc_users", "purchasers") == [
        (users["visit"], users["add_to_cart"], users["purchase"])
    ]


def test_dashboard_cleans_existing_raw_load_after_interruption(
    spark, small_dir, out, stop_at
):
    warehouse = Warehouse(spark, f"{out}/warehouse")
    warehouse.load(read_table(spark, small_dir, CSV_LINES))
    for step in ("events/_batches/.*rewrite", "steps/.*/balance"):
        stop_at(step)
        with pytest.raises(InterruptedError):
            dashboard.build_dashboard(spark, small_dir, out)

    _, tables = csv_by_hand.reference_load_warehouse(
        read_table_rows(small_dir, CSV_LINES)
    )
    for table, records in tables.items():
        expected = [
            tuple(csv_by_hand.clean_record(record, table).values())
            for record in records
        ]
        assert_same_rows(warehouse.table(table).read().drop("event_date"), expected)


def test_unloaded_lines_fail_reconciliation(spark, make, out):
    with pytest.raises(dashboard.LoadReconciliationError):
        dashboard.check_balance(make.csv_lines("line_no", (2,)), Warehouse(spark, out))


def test_trusted_tables_satisfy_constraints_and_are_overwritten_on_rerun(
    spark, awkward_dir, out
):
    validator = ConstraintValidator(spark, out)
    validator.publish(open_shop(spark, awkward_dir))
    trusted = validator.shop()
    assert quality.primary_key_violations(trusted).isEmpty()
    assert quality.foreign_key_orphans(trusted).isEmpty()
    assert quality.length_limit_violations(trusted).isEmpty()
    assert quality.required_value_check(trusted).where("not passed").isEmpty()
    for table in SHOP_TABLES:
        raw = open_shop(spark, awkward_dir).read(table)
        actual = rows(trusted.read(table)) + rows(
            validator.quarantine(table).read(), *raw.columns
        )
        assert_same_rows(actual, rows(raw))

    accepted = rows(validator.summary().where("outcome = 'accepted'"))
    assert_same_rows(run_constraint_gate(spark, f"{out}/trusted", out), accepted)


def test_cleanup_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, out, stop_at
):
    shop = open_shop(spark, awkward_dir)
    stop_at("users/_batches/.*rewrite")
    with pytest.raises(InterruptedError):
        cleanup.copy_and_clean_tables(spark, shop, out)
    assert_same_rows(
        cleanup.open_table_copy(spark, out, USERS).read(), rows(shop.users)
    )

    cleanup.copy_and_clean_tables(spark, shop, out)
    for table in cleanup.LABELLED_TABLES:
        expected = [
            csv_by_hand.clean_record(row, table)
            for row in read_table_rows(awkward_dir, table)
        ]
        stored = cleanup.open_table_copy(spark, out, table).read()
        assert_same_rows(stored, [tuple(row.values()) for row in expected])

    files_before = list_files(out)
    assert rows(
        cleanup.copy_and_clean_tables(spark, shop, out).agg(F.sum("changed_rows"))
    ) == [(0,)]
    assert list_files(out) == files_before


def test_late_events_are_deduplicated_and_stored_by_event_date(
    spark, make, out, stop_at
):
    columns = "event_id event_ts channel"
    first = make.events(columns, ("b", "2024-01-02", "first"), ("n", None, "first"))
    second = make.events(
        columns, ("b", "2024-01-03", "again"), ("a", "2024-01-01", "late\r")
    )
    table = event_table(spark, out)
    stop_at("tuesday")
    with pytest.raises(InterruptedError):
        merge_events({"monday": first, "tuesday": second}, table)
    merge_events({"monday": None, "tuesday": second, "resent": first}, table)
    assert_same_rows(
        rows(table.read(), "event_id", "channel", "event_date"),
        [
            ("a", "late", date(2024, 1, 1)),
            ("b", "first", date(2024, 1, 2)),
            ("n", "first", None),
        ],
    )
    assert_same_rows(StoredTable.open(spark, table.path).read(), rows(table.read()))
    assert [batch.label for batch in table.batches()] == ["monday", "tuesday", "resent"]


def test_inbox_deliveries_are_ingested_incrementally(spark, make, tmp_path, out):
    for name, ids in (("day-1", "ab"), ("day-2", "bc")):
        publish_delivery(
            f"{tmp_path}/inbox/events", name, make.events("event_id", *zip(ids))
        )
        merged = run_events_incremental_merge(spark, str(tmp_path), out)
    assert_same_rows(rows(merged, "event_id"), list(zip("abc")))


@pytest.mark.parametrize("in_one_run", [True, False])
def test_out_of_order_merge_keeps_earliest_duplicate(
    spark, make, tmp_path, out, in_one_run
):
    for day in (10, 9):
        records = (
            (key, f"2024-01-{day:02d}", str(day)) for key in ("both", f"only-{day}")
        )
        events = make.events("event_id received_ts channel", *records)
        publish_delivery(f"{tmp_path}/inbox/events", f"day-{day}", events)
        if day == 9 or not in_one_run:
            merged = run_events_incremental_merge(spark, str(tmp_path), out)
    assert_same_rows(
        rows(merged, "event_id", "channel"),
        [("both", "9"), ("only-9", "9"), ("only-10", "10")],
    )
    assert (
        all(batch.is_append for batch in event_table(spark, out).batches())
        == in_one_run
    )


def test_merge_compares_only_events_with_duplicate_ids(spark, make, out, rows_given_to):
    def make_delivery(day: int, ids: str):
        records = ((event_id, f"2024-01-0{day}", str(day)) for event_id in ids)
        return make.events("event_id received_ts channel", *records)

    table = event_table(spark, out)
    event_merge.merge_delivery(make_delivery(2, "abc"), table, "first")
    dedup_row_counts = rows_given_to(event_merge, "earliest_copies")
    lookup_row_counts = rows_given_to(key_index, "rows_with_keys", 1)
    event_merge.merge_delivery(
        make_delivery(1, "ad").union(make_delivery(3, "bdefgh")), table, "second"
    )
    assert_same_rows(
        rows(table.read(), "event_id", "channel"), list(zip("abcdefgh", "12213333"))
    )
    assert (dedup_row_counts, max(lookup_row_counts)) == ([4], 4)


def test_upsert_writes_only_the_revised_order(spark, make, tmp_path, out):
    data_dir = write_tables(tmp_path / "shop", {ORDERS: [{}] * 50})
    revision = make.order_revisions("order_id channel", ("0007", "revised"))
    publish_delivery(f"{data_dir}/inbox/order_revisions", "1", revision)
    channel_counts = run_orders_upsert(spark, data_dir, out).groupBy("channel").count()
    assert_same_rows(channel_counts, [("x", 49), ("revised", 1)])
    versions = VersionedOrderTable(spark, out).versions
    assert [versions.read([batch]).count() for batch in versions.history()] == [50, 1]


def test_stale_revisions_do_not_overwrite_updates_or_cancellations(spark, make, out):
    columns = "revision_id order_id revised_ts cancelled channel"
    newer = make.order_revisions(
        columns,
        (1, "changed", "2024-02-02", False, None),
        (2, "cancelled", "2024-02-02", True, "x"),
        (3, "revived", "2024-02-02", True, "x"),
    )
    older = make.order_revisions(
        columns,
        (4, "changed", "2024-02-01", False, "stale"),
        (5, "cancelled", "2024-02-01", False, "stale"),
        (6, "revived", "2024-02-02", False, "tie\r"),
    )
    table = VersionedOrderTable(spark, out)
    table.open_with(
        make.orders("order_id", ("kept",), ("kept",), ("changed",), ("cancelled",))
    )
    table.apply(newer, "1")
    table.compact()
    table.apply(older, "2")
    table.apply(newer, "1 under another name")
    assert_same_rows(
        rows(table.orders(), "order_id", "channel", "revision_id"),
        [("kept", "x", None), ("changed", None, 1), ("revived", "tie", 6)],
    )


def test_late_arriving_first_visit_reassigns_user_cohort(spark, make, out, stop_at):
    def make_visits(*days):
        return make.events("event_type event_ts", *(("visit", day) for day in days))

    tracker = RetentionTracker(spark, out)
    tracker.refresh({"first": make_visits("2024-02-01", "2024-04-20")})
    assert_same_rows(
        tracker.retention.read(), [("2024-02", 0, 1, 1), ("2024-02", 11, 1, 1)]
    )

    stop_at("retention/_batches/.*late")
    with pytest.raises(InterruptedError):
        tracker.refresh({"late": make_visits("2024-01-20")})
    tracker.refresh({"first": None, "resent": make_visits("2024-01-20", "2024-04-20")})
    assert_same_rows(
        tracker.retention.read(), [("2024-01", 0, 1, 1), ("2024-01", 1, 1, 1)]
    )
