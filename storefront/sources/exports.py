"""CSV exports with fixed file names, consumed by the dashboard."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storefront.sources.folders import Folder

# RFC 4180 quoting. Null is an empty field, an empty string is "", and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExportStore:
    """A directory with one CSV file per export, such as ``result_funnel.csv``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def path_of(self, name: str) -> str:
        return self.folder.child(f"{name}.csv")

    def write(self, name: str, report_df: DataFrame) -> None:
        """Write a report to a staging directory, then atomically replace the existing export.

        Readers never see a missing or partial file. The old file is backed up to ``_previous``.
        The write runs in a single task; for results that grow with the data, use `write_csv_parts`.
        """
        version = f"{name}-{uuid.uuid4().hex[:12]}"
        file_name = f"{name}.csv"
        staging_folder = Folder(self.spark, self.folder.child(f"_writing/{version}"))
        write_csv_parts(report_df.coalesce(1), staging_folder.path)
        (part_file,) = staging_folder.names()
        if self.folder.has(file_name):
            self.folder.copy(file_name, f"_previous/{version}.csv")
        self.folder.swap_in(f"_writing/{version}/{part_file}", file_name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return read_exports(self.spark, [self.path_of(name)], schema)


def write_csv_parts(df: DataFrame, path: str) -> None:
    """Write one CSV part file per task to a new directory, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(path)


def read_exports(
    spark: SparkSession, paths: list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read exports as string columns named by the header, or with a schema that must match it."""
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, multiLine=True)
    # An empty field is null for any nullValue; with the default, a quoted "" would be null too.
    null_sentinel = uuid.uuid4().hex
    return reader.csv(paths, schema, nullValue=null_sentinel, mode="FAILFAST")
