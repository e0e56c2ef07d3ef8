"""Tests that large tables use small scan tasks when clustered by date. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from storefront.operators import sizing
from storefront.plans.period_dashboard import PeriodDashboard, _fingerprint_inputs
from storefront.schema import EVENTS, ORDERS
from storefront.sources import store
from storefront.sources.shop import open_shop, table_path
from tests.tables import assert_same_rows, rows, write_tables


@pytest.fixture
def shop(spark, tmp_path, monkeypatch, with_settings):
    """Build a shop with events for over 200 tasks, including duplicates, nulls and a skewed day."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    with_settings({"spark.sql.files.openCostInBytes": "1"})
    events = [{"event_ts": f"2024-02-{i % 28 + 1:02d}"} for i in range(1400)]
    events += [{"event_id": "copy"}] * 600 + [dict.fromkeys(EVENTS.columns)] * 50
    data_dir = write_tables(tmp_path / "shop", {EVENTS: events, ORDERS: [{}] * 3})
    path = table_path(data_dir, EVENTS)
    pq.write_table(pq.read_table(path), path, row_group_size=10)
    return open_shop(spark, data_dir)


def test_large_table_scan_limits_rows_per_task(spark, shop, out, monkeypatch):
    original_clustered = store.clustered
    max_task_rows = {}

    def clustered_spy(table, by):
        task_sizes = (
            table.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_task_rows[table.columns[0]] = task_sizes.agg(F.max("count")).first()[0]
        return original_clustered(table, by)

    monkeypatch.setattr(store, "clustered", clustered_spy)
    original_conf = spark.conf.getAll
    PeriodDashboard(spark, out).store(shop)
    assert max_task_rows[EVENTS.key] <= 4 * sizing.ROWS_PER_TASK
    assert spark.conf.getAll == original_conf
    stored_shop = open_shop(spark, f"{out}/tables")
    for table in (EVENTS, ORDERS):
        assert_same_rows(rows(stored_shop.read(table)), rows(shop.read(table)))


def test_fingerprint_row_counts_include_duplicates_and_empty_tables(shop):
    assert _fingerprint_inputs(shop)[1] == [2050, 3, 0, 0]


def test_scan_config_is_restored_after_interruption(spark, with_settings):
    with_settings({sizing._MIN_SCAN_TASKS: "3"})
    with pytest.raises(InterruptedError), sizing.scans_sized_for(spark, 10**9):
        raise InterruptedError("stopped by the test")
    assert spark.conf.get(sizing._MIN_SCAN_TASKS) == "3"
