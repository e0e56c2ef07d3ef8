"""Incremental data deliveries, read from an inbox directory or replayed from a stored table."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storefront.schema import EVENTS, ORDER_REVISIONS, ORDERS, Table
from storefront.sources.folders import Folder
from storefront.sources.shop import read_table

Deliveries = dict[str, DataFrame]

REPLAY_DELIVERIES = 3
ARRIVAL_ORDER = {
    EVENTS: "received_ts",
    ORDERS: "order_ts",
    ORDER_REVISIONS: "revision_id",
}

# A row group is read by one task, so a delivery in a few large files would leave cores idle.
ROWS_PER_FILE = 250_000

# By default, a file stream skips files over a week older than the newest one it has seen.
INBOX_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def table_deliveries(spark: SparkSession, data_dir: str, table: Table) -> Deliveries:
    """Read deliveries from ``data_dir/inbox/<table name>``; with no inbox, use `replay_table`."""
    if Folder(spark, data_dir).has("inbox"):
        return inbox_deliveries(spark, f"{data_dir}/inbox/{table.name}", table)
    return replay_table(spark, data_dir, table)


def replay_table(spark: SparkSession, data_dir: str, table: Table) -> Deliveries:
    """Split a stored table into deliveries in arrival order."""
    return split_deliveries(read_table(spark, data_dir, table), ARRIVAL_ORDER[table])


def inbox_deliveries(spark: SparkSession, inbox: str, table: Table) -> Deliveries:
    """Read each Parquet file or directory in ``inbox`` as one delivery, sorted by name."""
    reader = spark.read.schema(table.stored_ddl)
    return {
        name: reader.parquet(f"{inbox}/{name}") for name in Folder(spark, inbox).names()
    }


def split_deliveries(
    rows: DataFrame, split_col: str, count: int = REPLAY_DELIVERIES
) -> Deliveries:
    """Split rows into deliveries covering consecutive, equal-width ranges of ``split_col``.

    Rows where it is null go in the first delivery. Each name is built from the delivery's index
    and range bounds, so names are deterministic for the same input.
    """
    value = col(split_col)
    data_type = rows.schema[split_col].dataType
    lower_bounds = (
        F.min(split_col) + (F.max(split_col) - F.min(split_col)) / count * index
        for index in range(count)
    )
    bounds = rows.agg(
        *(
            bound.cast(data_type).cast("string")
            for bound in (*lower_bounds, F.max(split_col))
        )
    ).first()
    deliveries = {}
    for index, (low, high) in enumerate(pairwise(bounds), 1):
        within_upper = value <= lit(high).cast(data_type)
        in_range = (
            value.isNull() | within_upper
            if index == 1
            else (value > lit(low).cast(data_type)) & within_upper
        )
        deliveries[re.sub(r"[^\w-]", "_", f"{index:04d}-{low}-to-{high}")] = rows.where(
            in_range
        )
    return deliveries


def publish_delivery(inbox: str, name: str, rows: DataFrame) -> None:
    """Stage the rows and commit them to the inbox as one directory, unless the delivery exists."""
    stage_delivery(inbox, name, rows)()


def stage_delivery(inbox: str, name: str, rows: DataFrame) -> Callable[[], None]:
    """Write the rows to a staging directory hidden from readers, and return a commit callback."""
    folder = Folder(rows.sparkSession, inbox)
    if folder.has(name):
        return lambda: None
    staging_name = f"_arriving-{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
        folder.child(staging_name)
    )
    return lambda: folder.move(staging_name, name)
