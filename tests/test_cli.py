"""Tests for the CLI and the synthetic shop data it generates."""

from pathlib import Path

import pytest

from storefront.cli import main
from storefront.operators import quality, revenue
from storefront.plans.dashboard import read_headline_kpis
from storefront.registry import discover_queries
from storefront.schema import EVENTS
from storefront.sources.exports import ExportStore
from storefront.sources.shop import open_shop
from storefront.sources.synthetic import SyntheticShop
from storefront.streaming.roas import DailyChannelRoas
from tests.tables import assert_same_rows, rows, write_tables


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("generated"))
    main(["generate", "--users", "600", "--output", data_dir])
    return data_dir


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


@pytest.mark.parametrize(
    "arguments",
    [
        "run nothing --data d",
        "run funnel --data d --output o",
        "run new_vs_returning_buyers --data d --from 2024-01-01",
        "run csv_load_orders --data d --ignore-case",
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert arguments.split()[1] in capsys.readouterr().err


def test_run_exports_report_to_single_csv_file(generated, out):
    main(["run", "funnel", "--data", generated, "--csv", out])
    csv_path = Path(out, "funnel.csv")
    assert [line.split(",")[0] for line in csv_path.read_text().splitlines()][:2] == [
        "stage",
        "visit",
    ]


def test_reports_support_date_range_and_ignore_case(spark, tmp_path, out):
    visit_dates = {
        "old": "2023-12-31",
        "a": "2024-01-01",
        "b": "2024-03-31",
        "late": "2024-04-01",
    }
    events = [
        {"user_id": user, "event_type": "VISIT", "event_ts": day}
        for user, day in (*visit_dates.items(), ("old", "2024-01-02"))
    ]
    data_dir = write_tables(tmp_path / "shop", {EVENTS: events})
    options = f"--data {data_dir} --csv {out} --ignore-case"
    for name in ("funnel", "cohort_retention_long"):
        main(f"run {name} {options} --from 2024-01-01 --to 2024-03-31".split())
    assert rows(ExportStore(spark, out).read("funnel"))[0][:2] == ("visit", "3")
    cohorts = rows(ExportStore(spark, out).read("cohort_retention_long"))
    assert [row[:3] for row in cohorts] == [("January", "0", "1"), ("March", "0", "1")]


def test_ad_hoc_sql_reads_cleaned_labels(spark, awkward_dir, out):
    query = "select count_if(contains(channel, chr(13))) dirty, count(*) > 0 filled from events"
    main(["sql", query, "--data", awkward_dir, "--csv", out])
    assert rows(ExportStore(spark, out).read("result")) == [("0", "true")]


def test_synthetic_data_passes_quality_checks(spark, generated):
    shop = open_shop(spark, generated)
    assert quality.primary_key_violations(shop).isEmpty()
    assert quality.foreign_key_orphans(shop).isEmpty()
    reconciliation_df = quality.order_total_reconciliation(
        shop.orders, shop.order_items
    )
    assert set(rows(reconciliation_df, "status")) == {("match",), ("discounted",)}


def test_synthetic_data_is_independent_of_partitioning(spark, generated, with_settings):
    with_settings({"spark.sql.leafNodeDefaultParallelism": "3"})
    stored_events = open_shop(spark, generated).events
    assert_same_rows(SyntheticShop(600).table(spark, EVENTS), rows(stored_events))


def test_headline_kpis_match_between_csv_and_table_inputs(
    spark, generated, tmp_path, out
):
    csv_dir = str(tmp_path / "files")
    main(["generate", "--users", "600", "--format", "csv", "--output", csv_dir])
    main(["run", "files_to_dashboard", "--data", csv_dir, "--output", out])
    shop = open_shop(spark, generated)
    assert rows(read_headline_kpis(ExportStore(spark, f"{out}/exports"))) == rows(
        revenue.headline_kpis(shop.events, shop.orders)
    )


def test_stream_processes_inbox_backlog(spark, generated, tmp_path, out):
    shop = open_shop(spark, generated)
    inbox = str(tmp_path / "inbox")
    shop.orders.write.parquet(f"{inbox}/orders/first")
    main(
        [
            "stream",
            "daily_channel_roas",
            "--inbox",
            inbox,
            "--output",
            out,
            "--data",
            generated,
        ]
    )
    daily_roas_df = DailyChannelRoas(spark, inbox, out, shop.ad_spend).result()
    assert (
        sum(count for (count,) in rows(daily_roas_df, "orders")) == shop.orders.count()
    )
