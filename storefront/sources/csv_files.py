"""Raw CSV ingestion: every line is stored exactly once, with a stable ID."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    split,
    when,
)

from storefront.schema import CSV_LINES, SHOP_TABLES
from storefront.sources.deliveries import INBOX_OPTIONS
from storefront.sources.folders import Folder
from storefront.sources.shop import read_table
from storefront.sources.store import StoredTable

# The table name appears as a word in the file name or a parent directory: events2024.csv,
# shop_events.CSV or events/dt=2024-01-01/part-0.csv.gz. If several match, the last is used.
_TABLE_NAMES = [table.name for table in SHOP_TABLES]
_TABLE_IN_PATH = rf".*(?<![a-z])({'|'.join(_TABLE_NAMES)})(?![a-z])"
_CSV_FILES = "*.[cC][sS][vV]{,.gz,.bz2}"
_FILES_NAMED_IN_WARNING = 5


class UnassignedFilesWarning(UserWarning):
    """Some files match no table, so all their records are quarantined as malformed."""


def read_delivered_lines(
    spark: SparkSession, input_dir: str, ingest_dir: str
) -> DataFrame:
    """Read all delivered lines from the input's ``csv_lines`` table, or else its CSV files."""
    if Folder(spark, input_dir).has(f"{CSV_LINES.stored_as}.parquet"):
        return read_table(spark, input_dir, CSV_LINES)
    lines_df = ingest_new_files(spark, input_dir, ingest_dir)
    unassigned_df = unassigned_files(lines_df)
    if count := unassigned_df.count():
        names = ", ".join(
            name for (name,) in unassigned_df.take(_FILES_NAMED_IN_WARNING)
        )
        warnings.warn(
            f"{count} files name no table, such as {names}", UnassignedFilesWarning, 2
        )
    return lines_df


def unassigned_files(lines_df: DataFrame) -> DataFrame:
    """Return the names of files that match no table."""
    unassigned_df = lines_df.where(~col("target_table").isin(_TABLE_NAMES))
    return unassigned_df.select("file_name").distinct().orderBy("file_name")


def ingest_new_files(spark: SparkSession, input_dir: str, ingest_dir: str) -> DataFrame:
    """Ingest the files added since the last call, and return all ingested lines.

    Lines are split on line feeds only, so that carriage returns reach the parser.
    """
    lines_table = StoredTable(spark, f"{ingest_dir}/lines", CSV_LINES.ddl)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_id = lines_table.read().agg(F.max("line_id")).first()[0] or 0
        table = _infer_table_from_path(Folder(spark, input_dir).depth())
        lines_table.append(_numbered(batch_df, last_id, table), f"files-{batch_id}")

    (
        spark.readStream.options(**INBOX_OPTIONS, pathGlobFilter=_CSV_FILES)
        .text(input_dir, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line_text"),
        )
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{ingest_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return lines_table.read()


def _infer_table_from_path(input_depth: int) -> Column:
    """Infer the table from the relative file path, or else the input directory's exact name."""
    # The first part is the scheme, with the host if there is one.
    parts = split(lower(regexp_replace("file_name", "://", ":")), "/")
    relative_path = array_join(F.slice(parts, input_depth + 2, size(parts)), "/")
    matched_table = nullif(regexp_extract(relative_path, _TABLE_IN_PATH, 1), lit(""))
    dir_name = get(parts, input_depth)
    return coalesce(matched_table, when(dir_name.isin(_TABLE_NAMES), dir_name), lit(""))


def _numbered(lines_df: DataFrame, last_id: int, table: Column) -> DataFrame:
    """Number the lines within each file split, offset by the line counts of preceding splits."""

    def count_preceding_lines(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    split_offsets_df = (
        lines_df.groupBy("file_name", "split")
        .count()
        .withColumn("target_table", table)
        .withColumn(
            "in_file",
            count_preceding_lines(Window.partitionBy("file_name").orderBy("split")),
        )
        .withColumn(
            "in_all", count_preceding_lines(Window.orderBy("file_name", "split"))
        )
    )
    split_line_no = row_number().over(
        Window.partitionBy("file_name", "split").orderBy("as_read")
    )
    return (
        lines_df.withColumn("as_read", monotonically_increasing_id())
        .join(split_offsets_df, ["file_name", "split"])
        .withColumns(
            {
                "line_id": last_id + col("in_all") + split_line_no,
                "line_no": col("in_file") + split_line_no,
            }
        )
    )
