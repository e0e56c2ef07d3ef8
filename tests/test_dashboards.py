"""Test the period, case-insensitive and incremental dashboards against the SQL definitions."""

import re
from datetime import date
from numbers import Number
from pathlib import Path

import pytest

from storefront.definitions import load_sql_definitions
from storefront.functions.calendar import Period
from storefront.functions.stages import STAGES
from storefront.operators import cohorts
from storefront.plans import export
from storefront.plans.overview_refresh import (
    IncrementalOverview,
    run_overview_incremental_refresh,
)
from storefront.plans.period_dashboard import PeriodDashboard, run_period_dashboard
from storefront.schema import AD_SPEND, EVENTS, ORDER_ITEMS, ORDER_REVISIONS, ORDERS
from storefront.sources.shop import open_shop
from tests import csv_by_hand
from tests.tables import (
    EXPORTED_QUERIES,
    assert_same_rows,
    list_files,
    parse_date,
    rows,
    sql,
    read_table_rows,
    write_tables,
)

COHORT_EXPORTS = list(export.SECTIONS["retention"])


def reference_cells(data_dir: str, export_names) -> list[tuple]:
    cells, definitions = [], load_sql_definitions()
    for name in export_names:
        result, key_columns = sql(
            data_dir, definitions[EXPORTED_QUERIES[name]]
        ), export.EXPORT_KEYS.get(name, ())
        for row in result.fetchall():
            record = dict(zip(result.columns, row))
            string_values = {
                column: None if v is None else str(v) for column, v in record.items()
            }
            key_values = [
                *(string_values[column] for column in key_columns),
                None,
                None,
            ][:2]
            for column in record.keys() - set(key_columns):
                is_number = isinstance(record[column], Number)
                value = (
                    (float(record[column]), None)
                    if is_number
                    else (None, string_values[column])
                )
                cells.append((name, *key_values, column, *value))
    assert len({cell[:4] for cell in cells}) == len(cells)
    return cells


def reference_period_cells(data_dir: str, period: Period, tmp_dir: Path) -> list[tuple]:
    def get_row_date(row: dict, table) -> date | None:
        return row[table.dated_by] and parse_date(row[table.dated_by].isoformat()[:10])

    tables = {
        table: [
            row
            for row in read_table_rows(data_dir, table)
            if get_row_date(row, table)
            and period.first <= get_row_date(row, table) <= period.last
        ]
        for table in (EVENTS, ORDERS, AD_SPEND)
    }
    order_ids = {order["order_id"] for order in tables[ORDERS]}
    order_items = read_table_rows(data_dir, ORDER_ITEMS)
    tables[ORDER_ITEMS] = [
        item for item in order_items if item["order_id"] in order_ids
    ]
    returning_user_ids = {
        row["user_id"]
        for row in read_table_rows(data_dir, EVENTS)
        if csv_by_hand.clean_record(row, EVENTS)["event_type"] == "visit"
        and (get_row_date(row, EVENTS) or date.max) < period.first
    }
    new_user_tables = {
        EVENTS: [
            row for row in tables[EVENTS] if row["user_id"] not in returning_user_ids
        ]
    }
    non_cohort_exports = EXPORTED_QUERIES.keys() - set(COHORT_EXPORTS)
    cells = reference_cells(
        write_tables(tmp_dir / period.name, tables), non_cohort_exports
    )
    cells += reference_cells(
        write_tables(tmp_dir / period.name, new_user_tables), COHORT_EXPORTS
    )
    return [(period.name, *cell) for cell in cells]


def test_each_period_matches_reference_and_is_written_separately(
    spark, awkward_dir, tmp_path, out
):
    quarters = {
        Period.quarter_of(row[table.dated_by])
        for table in (EVENTS, ORDERS, AD_SPEND)
        for row in read_table_rows(awkward_dir, table)
        if row[table.dated_by]
    }
    assert len(quarters) > 1
    expected = sum(
        (
            reference_period_cells(awkward_dir, quarter, tmp_path)
            for quarter in quarters
        ),
        [],
    )
    assert_same_rows(run_period_dashboard(spark, awkward_dir, out), expected)

    mtimes_before = {path: Path(path).stat().st_mtime_ns for path in list_files(out)}
    custom_period = Period(parse_date("2024-01-03"), parse_date("2024-02-10"))
    assert_same_rows(
        run_period_dashboard(spark, awkward_dir, out, custom_period),
        reference_period_cells(awkward_dir, custom_period, tmp_path),
    )
    assert all(
        "/2024-01-03_to_2024-02-10/" in path
        for path in list_files(out) - mtimes_before.keys()
    )
    assert mtimes_before == {
        path: Path(path).stat().st_mtime_ns for path in mtimes_before
    }


def test_period_prunes_partitions_and_excludes_returning_users_from_cohorts(
    spark, tmp_path, out, capsys
):
    visits = [
        ("old", "2023-12-31 23:59"),
        ("old", "2024-01-01"),
        ("new", "2024-01-31 23:59"),
    ]
    visits += [("new", "2024-02-08"), ("new", None)]
    events = [
        {"user_id": user, "event_type": "visit", "event_ts": ts} for user, ts in visits
    ]
    source_dir = write_tables(tmp_path / "plain", {EVENTS: events[:1]})
    PeriodDashboard(spark, out).store(open_shop(spark, source_dir))
    write_tables(tmp_path / "plain", {EVENTS: events})
    PeriodDashboard(spark, out).store(open_shop(spark, source_dir))

    january = Period(parse_date("2024-01-01"), parse_date("2024-01-31"))
    for data_dir in (source_dir, f"{out}/tables"):
        assert open_shop(spark, data_dir).events.count() == 5
        shop = open_shop(spark, data_dir, january)
        assert_same_rows(rows(shop.events, "user_id"), [("old",), ("new",)])
        assert rows(cohorts.run_cohort_retention_long(spark, shop)) == [
            ("January", 0, 1, 1, 100.0)
        ]
    shop.events.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*event_date\S* >= 2024-01-01", capsys.readouterr().out
    )


def test_case_insensitive_dashboard_ignores_case_and_accents(
    spark, small_dir, tmp_path
):
    # The spelling variants are synthetic: they affect every stage and one in five other labels.
    def read_normalized_rows(table) -> list[dict]:
        def normalize_label(column: str, value):
            is_label = column in (*table.labels, "channel") and value
            return re.sub("[^a-z_]", "", value.lower())[:20] if is_label else value

        return [
            {k: normalize_label(k, v) for k, v in row.items()}
            for row in read_table_rows(small_dir, table)
        ]

    def uppercase_with_accents(row: dict, *columns: str) -> dict:
        return row | {
            column: row[column] and row[column].upper().replace("E", "É")
            for column in columns
        }

    clean_tables = {
        table: read_normalized_rows(table) for table in export.EXPORTED_TABLES
    }
    events = [
        uppercase_with_accents(row, "event_type")
        for row in clean_tables[EVENTS]
        if row["event_type"] in STAGES
    ]
    clean_tables[EVENTS] = [
        row for row in clean_tables[EVENTS] if row["event_type"] in STAGES
    ]
    event_channels = {row["channel"] for row in events}
    orders = [
        (
            uppercase_with_accents(row, "channel")
            if row["channel"] in event_channels
            else row
        )
        for row in clean_tables[ORDERS]
    ]
    dirty_tables = clean_tables | {
        EVENTS: events * 2
        + [
            uppercase_with_accents(row, "channel", "device_type") for row in events[::5]
        ],
        ORDERS: orders * 50,
    }
    assert_same_rows(
        export.run_case_blind_dashboard(
            spark, write_tables(tmp_path / "dirty", dirty_tables)
        ),
        reference_cells(
            write_tables(tmp_path / "clean", clean_tables), EXPORTED_QUERIES
        ),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_incremental_overview_matches_full_recompute(
    spark, request, folder, tmp_path, out
):
    data_dir = request.getfixturevalue(folder)
    orders = (
        sql(data_dir, load_sql_definitions()["orders_upsert"])
        .to_arrow_table()
        .to_pylist()
    )
    events = read_table_rows(data_dir, EVENTS)
    snapshot_dir = write_tables(tmp_path / "final", {EVENTS: events, ORDERS: orders})
    expected = reference_cells(snapshot_dir, IncrementalOverview(spark, out).reports())
    assert_same_rows(run_overview_incremental_refresh(spark, data_dir, out), expected)

    files_before = list_files(out)
    assert_same_rows(run_overview_incremental_refresh(spark, data_dir, out), expected)
    assert list_files(out) == files_before


def test_overview_handles_revisions_before_orders_and_recovers_from_interruptions(
    spark, make, out, stop_at
):
    revisions = make.order_revisions(
        "revision_id order_id cancelled order_ts channel total_amount",
        (1, "largest", True, "2024-01-01", "ads", "900"),
        (2, "moved", False, "2024-01-08", "mail", "5"),
    )
    orders = make.orders(
        "order_id order_ts channel total_amount coupon_used",
        ("largest", "2024-01-01", "ads", "900", 1),
        ("moved", "2024-01-01", "ads", "20", 1),
        ("least", "2024-01-15", "radio", "1", 1),
    )
    cancellation = make.order_revisions(
        "revision_id order_id cancelled", (3, "least", True)
    )
    visit = make.events("event_type", ("visit",))

    overview = IncrementalOverview(spark, out)
    overview.take(ORDER_REVISIONS, "1", revisions)
    for aggregate_name, delivery in (
        ("sales", (ORDERS, "1", orders)),
        ("audience", (EVENTS, "1", visit)),
    ):
        stop_at(f"{aggregate_name}/_batches")
        with pytest.raises(InterruptedError):
            overview.take(*delivery)
    overview.take(ORDER_REVISIONS, "2", cancellation)
    for delivery_name in ("sent again", "1"):
        overview.take(ORDERS, delivery_name, orders)
        overview.take(EVENTS, delivery_name, visit)

    reports = overview.reports()
    assert rows(reports["result_revenue_summary"]) == [
        (1, 5.0, 5.0, 5.0, 5.0, None, None)
    ]
    assert rows(reports["result_channel_revenue"], "channel", "orders") == [("mail", 1)]
    assert rows(reports["result_weekly_trend"], "week_num", "orders") == [(2, 1)]
    assert rows(reports["result_funnel"], "stage", "users") == [("visit", 1)]
