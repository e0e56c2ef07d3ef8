from pathlib import Path
from types import SimpleNamespace

import pytest

from storefront.operators import skew
from storefront.schema import ORDERS
from storefront.session import checkpoint_to_table, get_checkpoint_dir
from storefront.sources import store
from storefront.sources.deliveries import (
    publish_delivery,
    inbox_deliveries,
    split_deliveries,
)
from storefront.sources.exports import ExportStore
from storefront.sources.folders import Folder
from storefront.sources.key_index import DeduplicationIndex, rows_with_keys
from storefront.sources.store import KeyedTable, StoredTable, publish
from tests.tables import assert_same_rows, list_files, rows


def test_append_is_idempotent_per_label(spark, make, out):
    table = StoredTable(spark, out, "n int")
    assert rows(table.read()) == []
    for number, label in ((1, "a/b.c d"), (2, "a/b.c d"), (3, "other")):
        table.append(make.plain(n=[number]), label)
    assert_same_rows(table.read(), [(1,), (3,)])


def test_interrupted_write_is_not_visible_to_readers(spark, make, out, stop_at):
    table = StoredTable(spark, out, "n int")
    table.append(make.plain(n=[1]), "first")
    stop_at("rewrite")
    with pytest.raises(InterruptedError):
        table.replace(make.plain(n=[2]))
    assert rows(table.read()) == [(1,)]

    table.replace(make.plain(n=[3]))
    assert rows(table.read()) == [(3,)]
    assert len(table.unused_folders()) == 2


def test_replacing_later_batches_preserves_earlier_batches_and_all_labels(
    spark, make, out
):
    table = StoredTable(spark, out, "n int")
    batches = [
        table.append(make.plain(n=[number]), str(number)) for number in (1, 2, 3)
    ]
    table.replace(make.plain(n=[23]), since=batches[1])
    table.append(make.plain(n=[2]), "2")
    assert_same_rows(table.read(), [(1,), (23,)])


def test_republish_preserves_existing_files_and_reader_snapshots(make, out):
    snapshot_df = publish(make.plain(n=[1]), out)
    original_files = list_files(out)
    assert rows(publish(make.plain(n=[2]), out)) == [(2,)]
    assert rows(snapshot_df) == [(1,)]
    assert original_files < list_files(out)
    assert rows(StoredTable.open(make.spark, out).read()) == [(2,)]


def test_compaction_preserves_upserts_and_deletes(spark, make, out, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER_BATCHES", 2)
    table = KeyedTable(spark, out, "key string, n int", ["key"])
    table.upsert(make.plain(key=["a", "b", "c"], n=[1, 1, 1]), "1")
    table.upsert(make.plain(key=["a", "b"], n=[2, 1], deleted=[False, True]), "2")
    table.upsert(make.plain(key=["d"], n=[3]), "3")
    table.upsert(make.plain(key=["b"], n=[1]), "1")
    assert_same_rows(table.current(), [("a", 2), ("c", 1), ("d", 3)])
    assert len(table.batches()) <= 2


def test_compaction_skips_large_base_batch_and_keeps_tombstones(
    spark, make, out, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER_BATCHES", 4)
    table = KeyedTable(spark, out, "key bigint, n bigint", ["key"])
    base = table.upsert(
        spark.range(50_000).selectExpr("id as key", "xxhash64(id) as n"), "base"
    )
    for number in range(9):
        table.upsert(make.plain(key=[number], n=[0], deleted=[True]), f"_{number}")
    assert table.batches()[0] == base and table.current().count() == 50_000 - 9
    assert len(Folder(spark, f"{out}/_batches").names()) <= 4
    assert all(table.has(f"_{number}") for number in range(9))


@pytest.mark.parametrize("max_broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_outlier_key_gets_own_range_filter(
    spark, out, monkeypatch, capsys, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    df = publish(
        spark.range(100_000).selectExpr("id", "format_string('e%08d', id) key"), out
    )
    matched_df = rows_with_keys(df, df.where("id = 7 or id >= 99500"), "key")
    assert sorted(rows(matched_df, "id")) == list(zip([7, *range(99_500, 100_000)]))
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(key,e00099500)" in capsys.readouterr().out
    assert rows_with_keys(df, df.where("id % 1000 = 0"), "key").count() == 100


def test_deduplication_index_returns_rows_first_seen_under_label(
    spark, make, out, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER_BATCHES", 2)
    index = DeduplicationIndex(spark, out, "key string, n bigint")
    first_batch_df = make.plain(key=["a", "a", "b"], n=[None, None, 1])
    assert_same_rows(index.add(first_batch_df, "1"), [("a", None), ("b", 1)])
    assert rows(index.add(make.plain(key=["a", "b"], n=[None, 2]), "2")) == [("b", 2)]
    assert rows(index.add(first_batch_df, "3")) == []
    assert_same_rows(index.add(first_batch_df, "1"), [("a", None), ("b", 1)])


def test_key_filter_is_pushed_down_to_file_scan(spark, make, out, capsys):
    table = KeyedTable(spark, out, "day date, n int", ["day"])
    for number in (1, 2):
        table.upsert(make.plain(day=["2024-01-01"], n=[number]), str(number))
    table.current().where("day >= date '2024-02-01'").explain("formatted")
    assert "GreaterThanOrEqual(day,2024-02-01)" in capsys.readouterr().out


def test_revise_writes_only_changed_rows(spark, make, out):
    table = KeyedTable(spark, out, "key string, n bigint", ["key"])
    table.upsert(make.plain(key=["same", "changed", "gone"], n=[None, 1, 1]), "1")
    updated_df = make.plain(key=["same", "changed", "new"], n=[None, 2, 1])
    batch = table.revise(table.current(), updated_df, "2")
    assert_same_rows(table.current(), rows(updated_df))
    assert table.read([batch]).count() == 3


def test_export_round_trip_is_lossless(spark, make, out):
    # Synthetic strings covering CSV edge cases.
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'x "y"',
        "é\U0001f600",
        "\\",
        '\\"',
    ]
    texts += ["a\nb", "a\rb", "a\r\nb", "#note", "\\N", "null", "\t", "\ufeffa"]
    df = make.plain(
        text=texts, number=[None, 1e-7, 12345678.91, *range(len(texts) - 3)]
    )
    exports = ExportStore(spark, out)
    exports.write("sample", df)
    assert_same_rows(exports.read("sample", df.schema), rows(df))


def test_failed_export_preserves_previous_export(spark, make, out):
    exports = ExportStore(spark, out)
    exports.write("sample", make.plain(n=[1]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        exports.write("sample", spark.range(8).selectExpr("1 div (7 - id) as n"))
    assert rows(exports.read("sample", "n int")) == [(1,)]
    exports.write("sample", make.plain(n=[2]))
    assert rows(exports.read("sample", "n int")) == [(2,)]
    assert exports.folder.names() == ["sample.csv"]


@pytest.mark.parametrize("step", ["copy", "swap_in"])
def test_interruption_at_any_step_leaves_complete_export(
    spark, make, out, monkeypatch, step
):
    exports = ExportStore(spark, out)
    original_step = getattr(Folder, step)
    exports.write("sample", make.plain(n=[1]))

    def run_step_then_interrupt(*args):
        original_step(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Folder, step, run_step_then_interrupt)
    with pytest.raises(InterruptedError):
        exports.write("sample", make.plain(n=[2]))
    assert Path(out, "sample.csv").read_text() == (
        "n\n1\n" if step == "copy" else "n\n2\n"
    )
    assert [file.read_text() for file in Path(out, "_previous").glob("*.csv")] == [
        "n\n1\n"
    ]


def test_export_overwrite_works_on_viewfs(spark, make, tmp_path):
    mount_key = "fs.viewfs.mounttable.exports.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    exports = ExportStore(spark, "viewfs://exports/shared/reports")
    for number in (1, 2):
        exports.write("sample", make.plain(n=[number]))
    assert rows(exports.read("sample", "n int")) == [(2,)]


def test_deliveries_contain_each_row_exactly_once_in_order(spark, make, out):
    orders = make.orders(
        "order_ts", (None,), *((f"2024-01-0{day}",) for day in (1, 2, 2, 3, 4, 5))
    )
    for _ in range(2):
        for name, delivery in split_deliveries(orders, "order_ts").items():
            publish_delivery(out, name, delivery)
    deliveries = inbox_deliveries(spark, out, ORDERS)
    ids_per_delivery = [sorted(rows(df, "order_id")) for df in deliveries.values()]
    assert len(ids_per_delivery) == 3 and all(ids_per_delivery)
    assert sum(ids_per_delivery, []) == rows(orders, "order_id")


def test_checkpoints_use_configured_directory(make, out, with_settings):
    with_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    with_settings({"spark.checkpoint.dir": out})
    assert all(
        out in file for file in checkpoint_to_table(make.plain(n=[1])).inputFiles()
    )
    assert list_files(out)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
