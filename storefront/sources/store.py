"""Parquet tables with atomic, idempotent writes, so retries never lose or duplicate rows.

Each write goes to a new directory and is committed by an empty marker file that references it.
An interrupted write has no marker and is never read. Each write has a label, such as a delivery
name, and is skipped if that label is already committed. Concurrent writers are not supported.

Markers of replaced batches are archived by label, so listings contain only active batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, lit
from pyspark.sql.types import StructType

from storefront.operators.sizing import clustered
from storefront.operators.skew import get_first_per_key, union_all
from storefront.sources.folders import Folder

DELETED = "deleted"
COMPACT_AFTER_BATCHES = 32

_REPLACED = "_replaced"


@dataclass(frozen=True, order=True)
class Batch:
    """A committed write that supersedes earlier batches numbered ``replaces_from`` or higher."""

    number: int
    replaces_from: int
    token: str
    label: str

    @property
    def is_append(self) -> bool:
        return self.replaces_from == self.number

    @property
    def folder(self) -> str:
        return f"batch={self.number:08d}_{self.token}"

    @property
    def marker(self) -> str:
        return f"{self.number:08d}.{self.replaces_from}.{self.token}.{quote(self.label, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> Batch:
        number, replaces_from, token, label = marker.split(".", 3)
        return cls(int(number), int(replaces_from), token, unquote(label))


class StoredTable:
    """A Parquet table that supports batch appends and atomic overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._markers = Folder(spark, f"{self.path}/_batches")

    @staticmethod
    def open(spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table for reading, inferring the schema from its files."""
        batches = StoredTable(spark, path, StructType()).batches()
        if not batches:
            raise FileNotFoundError(f"Nothing has been written to {path}.")
        batch_paths = [f"{path}/{batch.folder}" for batch in batches]
        df = spark.read.option("basePath", path).parquet(*batch_paths)
        return StoredTable(spark, path, df.drop("batch").schema)

    def exists(self) -> bool:
        return self._markers.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._markers.create()

    def history(self) -> list[Batch]:
        """Return all committed batches. Intended for audits, as it scans the marker archive."""
        label_dirs = Folder(self.spark, self._markers.child(_REPLACED)).names()
        archived = (
            batch
            for name in label_dirs
            for batch in self._marked(f"{_REPLACED}/{name}")
        )
        return sorted([*archived, *self._marked()])

    def batches(self) -> list[Batch]:
        """Return the table's active batches."""
        return _get_active_batches(self._marked())

    def batch(self, label: str) -> Batch | None:
        """Look up a batch by label, including batches that have since been replaced."""
        matches = [batch for batch in self._marked() if batch.label == label]
        return next(iter(matches or self._marked(_replaced_label_path(label))), None)

    def has(self, label: str) -> bool:
        return self.batch(label) is not None

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given batches, unaffected by later writes."""
        return self._scan(self.batches() if batches is None else batches).drop("batch")

    def first_batch_with(self, condition: Column) -> Batch | None:
        """Return the oldest active batch with a row matching the condition, if any."""
        batches = self.batches()
        batch_id = self._scan(batches).where(condition).agg(F.min("batch")).first()[0]
        return next(
            (batch for batch in batches if batch.folder == f"batch={batch_id}"), None
        )

    def append(self, rows: DataFrame, label: str) -> Batch:
        """Append the rows unless a batch with this label is already committed."""
        return self.batch(label) or self._write(rows, label, None)

    def replace(
        self, rows: DataFrame, since: Batch | None = None, label: str | None = None
    ) -> Batch:
        """Overwrite the whole table, or only the batches from ``since`` onward."""
        return self._write(rows, label, since.number if since else 0)

    def append_displacing(self, rows: DataFrame, label: str, keys: DataFrame) -> Batch:
        """Atomically delete stored rows matching the single-column ``keys`` and append ``rows``."""
        (key,) = keys.columns
        min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
        first = min_key is not None and self.first_batch_with(
            col(key).between(min_key, max_key)
        )
        if not first:
            return self.append(rows, label)
        affected = self.read([batch for batch in self.batches() if batch >= first])
        return self.replace(
            union_all([affected.join(keys, key, "left_anti"), rows]), first, label
        )

    def compact_if_due(
        self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact small batches using ``merge`` once the batch count reaches the threshold."""
        if batches := self._due_for_compaction():
            self.replace(merge(self.read(batches)), batches[0])

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted batch directories. Delete them only while no job runs."""
        table_dir = Folder(self.spark, self.path)
        active_dirs = {batch.folder for batch in self.batches()}
        return [
            table_dir.child(name)
            for name in table_dir.names()
            if name not in active_dirs
        ]

    def _due_for_compaction(self) -> list[Batch]:
        """Select batches to compact, from the first that is no larger than all later ones combined.

        Rewriting a batch only when it can double in size limits write amplification as the
        history grows. If no batch qualifies, the last two are selected.
        """
        batches = self.batches()
        if len(batches) < COMPACT_AFTER_BATCHES:
            return []
        sizes = [
            Folder(self.spark, self.path).size_of(batch.folder) for batch in batches
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return batches[next(eligible_indices, -2) :]

    def _marked(self, subdir: str | None = None) -> list[Batch]:
        markers = (
            Folder(self.spark, self._markers.child(subdir)) if subdir else self._markers
        )
        return sorted(map(Batch.from_marker, markers.names()))

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        schema = StructType([*self.schema]).add("batch", "string")
        if not batches:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).where(lit(False))
        batch_paths = [f"{self.path}/{batch.folder}" for batch in batches]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*batch_paths).select(*schema.names)

    def _write(
        self, rows: DataFrame, label: str | None, replaces_from: int | None
    ) -> Batch:
        committed = self._marked()
        for old in sorted(set(committed) - set(_get_active_batches(committed))):
            self._markers.move(
                old.marker, f"{_replaced_label_path(old.label)}/{old.marker}"
            )
        number = committed[-1].number + 1 if committed else 1
        batch = Batch(
            number,
            number if replaces_from is None else replaces_from,
            uuid.uuid4().hex[:12],
            label or f"rewrite-{number}",
        )
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.partition_by:
            rows = clustered(rows, self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{batch.folder}"
        )
        self._markers.mark(batch.marker)
        return batch


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where updates write only the changed rows.

    Each batch holds a set of changes, and `current` resolves the latest row per key. Small
    batches are compacted periodically to keep reads fast.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, {DELETED} boolean")
        self.keys = list(keys)

    def upsert(self, changes: DataFrame, label: str) -> Batch:
        """Insert or update a row per key, or delete it if its ``deleted`` column is true."""
        if batches := self._due_for_compaction():
            # Retain tombstones while an older batch may still contain their keys.
            merged = (
                self.current() if batches == self.batches() else self._newest(batches)
            )
            self.replace(
                _with_deleted_flag(merged).sortWithinPartitions(*self.keys), batches[0]
            )
        return self.append(_with_deleted_flag(changes), label)

    def revise(
        self,
        existing: DataFrame,
        updated: DataFrame,
        label: str,
        inserts: DataFrame | None = None,
    ) -> Batch:
        """Replace ``existing`` rows with ``updated`` rows, writing only the differences.

        ``inserts`` are additional rows written without comparison. Their keys must be unique
        across all inputs.
        """
        columns = [name for name in self.schema.names if name != DELETED]
        combined = union_all(
            rows.select(*columns, lit(is_deleted).alias(DELETED))
            for rows, is_deleted in ((existing, True), (updated, False))
        )
        diff = (
            combined.repartition(*self.keys)
            .groupBy(*columns)
            .agg(count("*").alias("_sides"), bool_and(DELETED).alias(DELETED))
            .where(col("_sides") == 1)
        )
        changes = get_first_per_key(diff, self.keys, [DELETED])
        if inserts is not None:
            changes = union_all([changes, _with_deleted_flag(inserts.select(*columns))])
        return self.upsert(changes, label)

    def current(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. Key filters are pushed down."""
        return self._newest(self.batches()).where(~col(DELETED)).drop(DELETED)

    def _newest(self, batches: Sequence[Batch]) -> DataFrame:
        rows = self._scan(batches)
        if len(batches) > 1:
            rows = get_first_per_key(rows, self.keys, [desc("batch")])
        return rows.drop("batch")


def _get_active_batches(committed: Sequence[Batch]) -> list[Batch]:
    active: list[Batch] = []
    for batch in committed:
        while active and active[-1].number >= batch.replaces_from:
            active.pop()
        active.append(batch)
    return active


def _replaced_label_path(label: str) -> str:
    return f"{_REPLACED}/label={quote(label, safe='')}"


def _with_deleted_flag(rows: DataFrame) -> DataFrame:
    return rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the rows read back from storage."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    return table.read([table.replace(rows)])
