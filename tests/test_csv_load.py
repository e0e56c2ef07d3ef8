"""Test CSV loads against a line-by-line reference implementation. All corrupt lines are synthetic."""

import gzip
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import input_file_name

from storefront.operators.quality import run_late_arrival_report
from storefront.plans import csv_load
from storefront.plans.csv_load import Warehouse
from storefront.schema import AD_SPEND, CSV_LINES, EVENTS, ORDERS, SHOP_TABLES, USERS
from storefront.sources.csv_files import (
    UnassignedFilesWarning,
    read_delivered_lines,
    ingest_new_files,
)
from storefront.sources.csv_format import parse_records
from storefront.sources.shop import read_table
from tests import csv_by_hand
from tests.tables import assert_same_rows, list_files, parse_date, rows, read_table_rows

VALID_FIELDS = {
    "string": [
        "a",
        " b\r",
        '"c,""d"""',
        "é" * 20,
        "\U0001f600" * 20,
        "\\n",
        "a\x00b",
        " ",
    ],
    "date": ["2024-02-29", '"0001-01-01"', "1582-10-10", "9999-12-31"],
    "timestamp_ntz": ["2024-02-29 23:59:59", "2021-03-14 00:30:00"],
    "int": ["0", "-2147483648", "000000000000007", '"1"', "-0"],
    "decimal(10,2)": [
        "12.345",
        "-12.345",
        "99999999.994",
        "-0.001",
        "7",
        f"{1:051}.{'9' * 50}",
    ],
}
EDGE_CASE_FIELDS = [
    "",
    '""',
    "\\N",
    '"\\N"',
    '"',
    'a"b',
    '"a"b',
    ' "a"',
    '"a" ',
    '"""',
    "a,b",
    "x" * 21,
    "x" * 51,
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05 ",
    "2024-01-05\r\r",
    "20240105",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05 10:00:00.5",
    "2147483648",
    "+1",
    " 1",
    "1.",
    ".5",
    "1e3",
    "1.0",
    "١٢",
    "NaN",
    "99999999.995",
    "9" * 60,
    '"' + '""' * 20_000 + '"',
]


def create_csv_lines_df(make, *lines, first_id=1):
    numbered_lines = ((first_id + i, 2 + i, *line) for i, line in enumerate(lines))
    return make.csv_lines("line_id line_no target_table line_text", *numbered_lines)


def values(records):
    return [tuple(record.values()) for record in records]


@pytest.mark.parametrize("table", SHOP_TABLES, ids=lambda table: table.name)
def test_parser_matches_reference_on_random_lines(make, table):
    rng = Random(table.name)
    lines = [
        ",".join(
            rng.choice(
                EDGE_CASE_FIELDS if rng.random() < 0.15 else VALID_FIELDS[field.type]
            )
            for field in table.file_fields
        )
        + rng.choice(["", "\r"])
        for _ in range(1500)
    ]
    parsed_rows = (
        parse_records(make.plain(line_text=lines), table).toArrow().to_pylist()
    )
    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        expected_outcome, expected_record = csv_by_hand.check_line(
            row["line_text"], table
        )
        assert row["outcome"] == expected_outcome, row["line_text"]
        assert {name: row[name] for name in expected_record} == expected_record


def test_warehouse_load_matches_reference_and_is_idempotent(spark, medium_dir, out):
    outcomes, tables = csv_by_hand.reference_load_warehouse(
        read_table_rows(medium_dir, CSV_LINES)
    )
    assert len({outcome for *_, outcome in outcomes}) == 7
    assert_same_rows(csv_load.run_csv_load_warehouse(spark, medium_dir, out), outcomes)
    for table, records in tables.items():
        stored_df = Warehouse(spark, out).table(table).read()
        assert_same_rows(stored_df.drop("event_date"), values(records))

    files_before = list_files(out)
    assert_same_rows(csv_load.run_csv_load_warehouse(spark, medium_dir, out), outcomes)
    assert list_files(out) == files_before


def test_rejections_cascade_and_interrupted_load_resumes(spark, make, out, stop_at):
    first_batch = create_csv_lines_df(
        make,
        ("order_items", "i1,o1,p,toys,1.00,"),
        ("order_items", "i2,o2,p,toys,1.00,1"),
        ("orders", "o1,nobody,2024-01-01 00:00:00,1,email,mobile,,"),
        ("orders", "o1,u1,2024-01-01 00:00:00,1,email,mobile,,"),
        ("orders", "o2,u2,2024-01-01 00:00:00,1,email,mobile,,"),
        ("users", "u1,1500-01-01,email,mobile,"),
        ("users", "u2,,email,mobile,Peru"),
        ("users", "\r"),
        ("products", "p,toys"),
    )
    second_batch = create_csv_lines_df(
        make,
        ("users", "u2,2024-01-01,email,mobile,\\N"),
        ("users", "u1,2024-01-01,email,mobile,Peru"),
        first_id=20,
    )
    warehouse = Warehouse(spark, out)
    stop_at("quarantine/orders/")
    with pytest.raises(InterruptedError):
        warehouse.load(first_batch)
    warehouse.load(first_batch.union(second_batch))

    assert [outcome for *_, outcome in sorted(rows(warehouse.outcomes()))] == [
        *(
            "loaded",
            "loaded",
            "orphan",
            "loaded",
            "loaded",
            "loaded",
            "missing",
            "malformed",
        ),
        *("loaded", "duplicate"),
    ]
    assert_same_rows(
        rows(warehouse.table(USERS).read(), "user_id", "signup_date", "country"),
        [
            ("u1", parse_date("1500-01-01"), "India"),
            ("u2", parse_date("2024-01-01"), None),
        ],
    )


def test_reprocessed_orphan_replaces_later_row_with_same_key(spark, make, out, stop_at):
    deliveries = [
        [("orders", "o,late,2024-01-01 00:00:00,1,first,mobile,,")],
        [
            ("orders", "o,u,2024-01-01 00:00:00,2,second,mobile,,"),
            ("users", "u,2024-01-01,a,b,"),
        ],
        [("order_items", "i,o,p,toys,1.00,1")],
        [("users", "late,2024-01-01,a,b,")],
    ]
    warehouse = Warehouse(spark, out)
    stop_at("orders_waiting/.*lines-to-40")
    with pytest.raises(InterruptedError):
        for delivery_no, lines in enumerate(deliveries, 1):
            warehouse.load(create_csv_lines_df(make, *lines, first_id=10 * delivery_no))
    warehouse.load(create_csv_lines_df(make, *deliveries[-1], first_id=40))

    assert rows(warehouse.table(ORDERS).read(), "order_id", "channel") == [
        ("o", "first")
    ]
    assert rows(warehouse.outcomes().where("outcome != 'loaded'")) == [
        (20, "orders", "duplicate")
    ]
    assert rows(warehouse.quarantine("orders").read(), "line_text") == [
        (deliveries[1][0][1],)
    ]
    assert warehouse.outcomes().count() == 5


def test_incremental_loads_match_full_load(spark, make, small_dir, out):
    lines = read_table_rows(small_dir, CSV_LINES)
    Random(7).shuffle(lines)
    lines = [line | {"line_id": line_id} for line_id, line in enumerate(lines, 1)]
    outcomes, tables = csv_by_hand.reference_load_warehouse(lines)

    warehouse = Warehouse(spark, out)
    batch_size = len(lines) // 3 + 1
    for start in range(0, len(lines), batch_size):
        warehouse.load(make.of(CSV_LINES, lines[start : start + batch_size]))
    assert_same_rows(warehouse.outcomes(), outcomes)
    for table, records in tables.items():
        assert_same_rows(
            warehouse.table(table).read().drop("event_date"), values(records)
        )

    with pytest.raises(Exception, match="need received_ts"):
        run_late_arrival_report(spark, f"{out}/tables").collect()


def test_target_table_is_inferred_from_any_path_segment(spark, tmp_path, out):
    table_by_path = {
        "events/dt=2024-01-01/part-0.csv": "events",
        "shop_events.csv": "events",
        "events2024.csv": "events",
        "Orders.CSV": "orders",
        "orders/order_items-1.csv": "order_items",
        "my exports/user_sessions.csv": "sessions",
        "borders.csv": "",
    }
    inbox = tmp_path / "users" / "all events"
    for path in table_by_path:
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_text(path)
    with pytest.warns(UnassignedFilesWarning, match="1 files .*borders.csv"):
        lines_df = read_delivered_lines(spark, str(inbox), out)
    assert dict(rows(lines_df, "line_text", "target_table")) == table_by_path


def test_events_are_cleaned_and_partitioned_by_date(spark, small_dir, out):
    outcomes, records = csv_by_hand.reference_load_table(
        read_table_rows(small_dir, CSV_LINES), EVENTS
    )
    expected = [
        csv_by_hand.clean_record(r, EVENTS) | {"date": r["event_ts"].date()}
        for r in records
    ]
    events = csv_load.run_csv_load_events(spark, small_dir, out)
    assert_same_rows(events, values(expected))
    partition_files = rows(events, "event_date", input_file_name())
    assert all(f"/event_date={day}/" in path for day, path in partition_files)
    assert_same_rows(
        rows(Warehouse(spark, out).quarantine("events").read(), "line_id", "outcome"),
        [item for item in outcomes.items() if item[1] != "loaded"],
    )


def test_orders_load_matches_reference(spark, medium_dir):
    _, records = csv_by_hand.reference_load_table(
        read_table_rows(medium_dir, CSV_LINES), ORDERS
    )
    expected = [csv_by_hand.clean_record(record, ORDERS) for record in records]
    assert_same_rows(csv_load.run_csv_load_orders(spark, medium_dir), values(expected))


def test_ad_spend_ids_continue_from_existing_max(spark, medium_dir):
    existing_rows = read_table_rows(medium_dir, AD_SPEND)
    _, records = csv_by_hand.reference_load_table(
        read_table_rows(medium_dir, CSV_LINES), AD_SPEND
    )
    new_rows = enumerate(
        values(records), 1 + max(row["spend_id"] for row in existing_rows)
    )
    assert_same_rows(
        csv_load.run_ad_spend_append(spark, medium_dir),
        [
            *((*row, None) for row in values(existing_rows)),
            *((spend_id, *row) for spend_id, row in new_rows),
        ],
    )


def test_ad_spend_append_is_idempotent_with_stable_ids(spark, make, empty_dir, out):
    empty_df = read_table(spark, empty_dir, AD_SPEND)
    spend_line = ("ad_spend", "2024-01-01,email,1.005")
    first_batch = create_csv_lines_df(
        make, spend_line, ("ad_spend", "2024-01-01,email,"), spend_line
    )
    combined_batch = first_batch.union(
        create_csv_lines_df(make, spend_line, first_id=10**12)
    )
    for batch in (first_batch, first_batch, combined_batch):
        csv_load.append_ad_spend(empty_df, batch, out)
    assert_same_rows(
        rows(
            csv_load.append_ad_spend(empty_df, combined_batch, out),
            "spend_id",
            "spend_usd",
            "line_id",
        ),
        [
            (1, Decimal("1.01"), 1),
            (2, Decimal("1.01"), 3),
            (3, Decimal("1.01"), 10**12),
        ],
    )


def test_files_are_ingested_once_and_lines_numbered_across_splits(
    spark, tmp_path, out, with_settings
):
    with_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    inbox = tmp_path / "events"
    inbox.mkdir()
    lines = [
        "header\r",
        *(f'line {n},"inner\rreturn"\r' for n in range(400)),
        "",
        "last",
    ]
    (inbox / "users_1.csv").write_bytes("\n".join(lines).encode("utf-8-sig"))
    (inbox / "notes.txt").write_text("not a table")
    ingest_new_files(spark, str(inbox), out)

    (inbox / "order_items.csv.gz").write_bytes(gzip.compress(b"header\nitem\n"))
    lines_df = ingest_new_files(spark, str(inbox), out)
    assert sorted(
        rows(lines_df, "line_id", "target_table", "line_no", "line_text")
    ) == [
        *((line_no, "users", line_no, text) for line_no, text in enumerate(lines, 1)),
        (len(lines) + 1, "order_items", 1, "header"),
        (len(lines) + 2, "order_items", 2, "item"),
    ]
