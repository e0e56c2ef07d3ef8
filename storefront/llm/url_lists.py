"""Point-in-time URL filtering: check each capture against the list entries active at fetch time.

Each list is a timestamped change log with these columns:

- ``list_name``;
- ``pattern``: a host, which also matches its subdomains, and an optional path prefix;
- ``action``: ``block``, ``allow`` (overrides broader entries in the same list) or ``remove``;
- ``effective_at``, and optionally ``expires_at``.

Changes are converted to validity intervals. Captures are equi-joined to patterns on domain and then
on path prefix, and matched to intervals with an as-of join: both are sorted into one timeline per
entry, where each capture takes the latest preceding interval. The cost scales with the sum of
captures and changes, not their product. Timelines are split into equal ranges to handle host skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    length,
    lit,
    max_by,
    min_by,
    size,
    spark_partition_id,
    struct,
)

from storefront.llm.urls import (
    extract_domain_suffixes,
    extract_host,
    extract_path_segments,
)
from storefront.operators.skew import (
    lookup_join,
    running_max,
    union_all,
    with_next_value,
    with_running_aggregates,
)
from storefront.session import checkpoint_to_table

# In ascending order of precedence, for changes to the same entry at the same timestamp.
ACTIONS = ("remove", "allow", "block")

_ENTRY_KEYS = ["list_name", "host", "path"]
_CAPTURE_KEYS = ["url", "fetched_at"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log to intervals (list_name, host, path, action, valid_from, valid_to).

    An entry is valid until its next change or its expiry; ``valid_to`` is null if it has neither.
    Duplicate changes count once. Changes without a valid host, a known action or a timestamp are
    skipped, and a null list name is treated as an empty string.
    """
    no_expiry = lit(None).cast(changes.schema["effective_at"].dataType)
    expiry = col("expires_at") if "expires_at" in changes.columns else no_expiry
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    change = struct(precedence, expiry.isNull(), expiry.alias("expiry"), "action")
    deduplicated = (
        changes.where(precedence > 0)
        .select(
            coalesce("list_name", lit("")).alias("list_name"),
            extract_host("pattern").alias("host"),
            extract_path_segments("pattern").alias("path"),
            col("effective_at").alias("valid_from"),
            change.alias("change"),
        )
        .dropna(subset=["host", "valid_from"])
        .groupBy(*_ENTRY_KEYS, "valid_from")
        .agg(F.max("change").alias("change"))
    )
    valid_to = least("next_change", "change.expiry")
    return (
        with_next_value(
            deduplicated, _ENTRY_KEYS, None, ["valid_from"], "valid_from", "next_change"
        )
        .select(*_ENTRY_KEYS, "change.action", "valid_from", valid_to.alias("valid_to"))
        .where(
            (col("action") != "remove")
            & _is_before_end(col("valid_from"), col("valid_to"))
        )
    )


def flag_blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag to ``captures`` (url, fetched_at, ...), evaluated at fetch time.

    Within a list, the most specific active entry applies: longest host first, then longest path.
    A capture is blocked if any list blocks it. ``list_name``, ``pattern``, ``action``,
    ``valid_from`` and ``valid_to`` describe the deciding entry, with ties going to the first list
    by name, and are null if no entry applies. Existing columns with these names are overwritten.

    All rows are preserved, including duplicates. A null, empty or invalid URL or a null timestamp
    matches nothing, and URLs are never truncated. An empty change log blocks nothing.
    """
    with_decisions = _with_block_decisions(captures, changes)
    row = col("row").withField("blocked", _is_blocked())
    for name in with_decisions.schema["entry"].dataType.names:
        row = row.withField(name, col("entry")[name])
    return with_decisions.select(row.alias("row")).select("row.*")


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop the captures that `flag_blocked_captures` marks as blocked, preserving the schema."""
    return (
        _with_block_decisions(captures, changes).where(~_is_blocked()).select("row.*")
    )


def _is_blocked() -> Column:
    return col("entry.action").eqNullSafe("block")


def _is_before_end(timestamp: Column, end: Column) -> Column:
    return end.isNull() | (timestamp < end)


def _salt_columns() -> list[Column | str]:
    """Return salt columns that spread a hot key, even if its rows are duplicates of one capture."""
    return [*_CAPTURE_KEYS, spark_partition_id()]


def _with_block_decisions(captures: DataFrame, changes: DataFrame) -> DataFrame:
    intervals = checkpoint_to_table(build_validity_intervals(changes))
    active_matches = _join_as_of(
        _match_list_entries(captures.select(_CAPTURE_KEYS).dropna(), intervals),
        intervals,
    )
    entry = struct(
        "list_name",
        concat_ws("/", "host", "path").alias("pattern"),
        "interval.action",
        "interval.valid_from",
        "interval.valid_to",
    )
    decisions = (
        active_matches.groupBy(*_CAPTURE_KEYS, "list_name")
        .agg(max_by(entry, struct(length("host"), size("path"))).alias("entry"))
        .groupBy(_CAPTURE_KEYS)
        .agg(min_by("entry", struct(~_is_blocked(), "list_name")).alias("entry"))
    )
    rows = captures.select(*_CAPTURE_KEYS, struct("*").alias("row"))
    return lookup_join(rows, decisions, _CAPTURE_KEYS, _salt_columns())


def _match_list_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each distinct capture with every list entry matching its URL, regardless of time."""
    entries = intervals.select(_ENTRY_KEYS).distinct()
    # Generate path prefixes only at the depths for which the domain has entries.
    depths = entries.select("host", size("path").alias("depth")).distinct()
    by_domain = captures.withColumn("host", extract_host("url")).withColumn(
        "host", explode(extract_domain_suffixes(col("host")))
    )
    by_prefix = (
        lookup_join(by_domain, depths, ["host"], _salt_columns())
        .where(col("depth").isNotNull())
        .withColumn("path", F.slice(extract_path_segments("url"), 1, col("depth")))
    )
    return (
        lookup_join(by_prefix, entries, ["host", "path"], _salt_columns())
        .where(col("list_name").isNotNull())
        .select(*_ENTRY_KEYS, *_CAPTURE_KEYS)
        .distinct()
    )


def _join_as_of(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the entry's ``interval`` that was valid at fetch time, dropping rows without one."""
    interval = struct("valid_from", "valid_to", "action").alias("opened")
    timeline = union_all(
        [
            intervals.select(*_ENTRY_KEYS, col("valid_from").alias("moment"), interval),
            matches.withColumn("moment", col("fetched_at")),
        ]
    )
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    aggregates = {"interval": running_max(col("opened"))}
    return with_running_aggregates(
        timeline,
        _ENTRY_KEYS,
        None,
        ["moment", "url"],
        aggregates,
        only=col("url").isNotNull(),
    ).where(
        col("interval").isNotNull()
        & _is_before_end(col("moment"), col("interval.valid_to"))
    )
