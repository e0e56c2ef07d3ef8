"""Mix sources to target weights using the weighted sampling of Efraimidis and Spirakis (2006).

Each source first contributes as many full epochs as fit its target. To fill the remainder, each
document gets an exponential random key divided by its quality weight, and documents are selected in
key order until their cumulative size reaches the target. Higher-quality documents therefore tend to
be selected first, and no document is repeated until its whole source has been used.

Sizes are aggregated into narrow range buckets of the key, and only the bucket in which a budget
runs out is sorted. This gives one cutoff key per source, applied without shuffling the texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
)

from storefront.functions.numbers import total
from storefront.llm.corpus import read_table, deterministic_uniform
from storefront.operators.skew import lookup_join, running_sum, with_running_aggregates
from storefront.session import checkpoint_to_table

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LEAST_QUALITY, _MOST_QUALITY = 1e-12, 1e12


@dataclass(frozen=True)
class Mix:
    """A planned source mix. ``plan`` has one row per source; see `plan_mix`."""

    plan: DataFrame
    _keys: DataFrame
    _keyed_rows: DataFrame

    def decisions(self) -> DataFrame:
        """Return each document's number of ``copies`` and their total size (``taken``)."""
        return self._with_copies(self._keys).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "source",
            "copies",
        )

    def corpus(self) -> DataFrame:
        """Return one row per document copy, adding or overwriting a zero-based ``epoch`` column."""
        selected = self._with_copies(self._keyed_rows).where(col("copies") > 0)
        epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
        row_with_epoch = col("row").withField("epoch", col("epoch")).alias("row")
        return selected.select("row", epochs).select(row_with_epoch).select("row.*")

    def _with_copies(self, keyed_docs: DataFrame) -> DataFrame:
        extra_copy = when(col("key") <= col("cutoff"), 1).otherwise(0)
        copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
        joined = lookup_join(
            keyed_docs.drop("source"), self.plan, ["source_key"], ["key"]
        )
        return joined.withColumn("copies", copies)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return array_size(_tokenize(text))


def lexical_diversity(text: Column | str) -> Column:
    """Return the log type-token ratio: near 1 for prose of any length, near 0 for repeated text."""
    distinct_count = array_size(array_distinct(_tokenize(text)))
    return try_divide(log1p(distinct_count), log1p(word_count(text)))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    order = [asc_nulls_last("source")]
    indexed = with_running_aggregates(
        sources, [], None, order, {"place": running_sum(lit(1))}
    )
    weight = lit([float(weight) for weight in cycle])[col("place") % len(cycle)]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``docs`` (doc_id, text, source) that is ``share`` times their total size.

    The budget is allocated to sources by ``weights`` (source, weight). Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Documents are
    never split, so a source misses its target by at most half a document. ``size`` and ``quality``
    are expressions over ``docs`` and default to `word_count` and `lexical_diversity`.

    A null source is treated as a regular source. A source without a positive weight gets no budget;
    if it has several weights, the largest is used. Null and empty texts have size 0 and are never
    selected, and long texts are not truncated. Documents with a null, NaN or non-positive quality
    are sampled last. Duplicate rows are each counted and share a sampling key, so they are selected
    or dropped together. Empty input returns an empty mix, and extra columns may have any name.
    """
    size = word_count("text") if size is None else size
    quality = lexical_diversity("text") if quality is None else quality
    quality = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY))
    exponential = -log(deterministic_uniform(lit(seed), "doc_id", "text"))
    keyed_rows = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "source",
        _source_join_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        (exponential / least(quality, lit(_MOST_QUALITY))).alias("key"),
    )
    keys = checkpoint_to_table(keyed_rows.drop("row"))
    targets = _targets(keys, weights, share, max_epochs)
    return Mix(
        targets.join(_compute_cutoffs(keys, targets), "source_key", "left"),
        keys,
        keyed_rows,
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).decisions()


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _source_join_key() -> Column:
    """Encode the source as a null-safe join key."""
    return to_json(array("source")).alias("source_key")


def _targets(
    keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size, split into full ``epochs`` and a ``remainder``."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    sources = checkpoint_to_table(
        keys.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(nanvl(weight, lit(0.0)), lit(0.0)))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        sources.withColumn(
            "target", least(weight * _solve_target_per_weight(sources, share, cap), cap)
        )
        .withColumn("epochs", epochs)
        .withColumn("remainder", col("target") - col("epochs") * col("source_size"))
    )


def _solve_target_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Solve for the target size per unit of weight for sources that stay below their cap.

    Each iteration runs one aggregation, dividing the budget left by capped sources among the rest.
    This is Newton's method on a concave function, so it increases monotonically and converges fast.
    """
    estimate = 0.0
    while True:
        is_capped = col("weight") * estimate >= cap
        remaining_budget = share * F.sum("source_size") - total(when(is_capped, cap))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_estimate is None or not next_estimate > estimate:
            return estimate
        estimate = next_estimate


def _compute_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's cutoff key; a document is selected if its midpoint is within budget."""
    # Both the bucket count and the rows per bucket grow with the square root of the corpus size.
    buckets_per_unit = math.sqrt(keys.count() + 1) / 8
    bucketed = keys.withColumn("range", floor(log("key") * buckets_per_unit))
    bucket_window = Window.partitionBy("source_key").orderBy("range")
    cutoff_buckets = (
        bucketed.groupBy("source_key", "range")
        .agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        .join(targets.select("source_key", "remainder"), "source_key")
        .withColumn(
            "left", col("remainder") - F.sum("size").over(bucket_window) + col("size")
        )
        .withColumn("key_before", lag("key").over(bucket_window))
        .where((col("left") > 0) & (col("left") <= col("size")))
        .select("source_key", "range", "left", "key_before")
    )
    key_window = Window.partitionBy("source_key").orderBy("key")
    within_budget = F.sum("size").over(key_window) - col("size") / 2 <= col("left")
    return (
        lookup_join(bucketed, cutoff_buckets, ["source_key", "range"], ["key"])
        .where(col("left").isNotNull())
        .groupBy("source_key", "left", "key_before", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "cutoff", when(within_budget, col("key")).otherwise(col("key_before"))
        )
        .groupBy("source_key")
        .agg(F.max("cutoff").alias("cutoff"))
    )
