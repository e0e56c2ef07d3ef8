"""Normalization of labels that differ only in case or accents.

Reports compare strings exactly, so 'Email' and 'email' are separate channels, whereas many
databases treat them as equal. `with_canonical_spellings` provides that behavior for any report.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, lit, min_by, struct, when

from storefront.functions.stages import STAGES
from storefront.functions.text import clean_labels
from storefront.operators.channels import channel_performance
from storefront.operators.skew import all_not_null, lookup_join, union_all
from storefront.schema import (
    AD_SPEND,
    EVENTS,
    ORDER_ITEMS,
    ORDERS,
    SESSIONS,
    USERS,
    Table,
)
from storefront.session import checkpoint_to_table
from storefront.sources.shop import Shop, open_shop

GROUPING_COLUMNS = ("event_type", "channel", "device_type", "category")
# When tables disagree on a spelling, the one listed first takes precedence.
TABLE_PRECEDENCE = (EVENTS, ORDERS, AD_SPEND, ORDER_ITEMS, SESSIONS, USERS)

_CI_AI_COLLATION = "UNICODE_CI_AI"


def _grouping_columns(table: Table) -> list[str]:
    return [name for name in GROUPING_COLUMNS if name in table.columns]


def spelling_variants(shop: Shop, tables: Sequence[Table]) -> DataFrame:
    """Map each spelling in the tables' grouping columns to its ``canonical`` form.

    The canonical form is the most frequent variant in the first table that contains any variant.
    Ties are broken by code point order.
    """

    def count_spellings(rank: int, table: Table) -> DataFrame:
        columns = _grouping_columns(table)
        label_counts = clean_labels(shop.read(table).groupBy(*columns).count(), table)
        unpivoted = label_counts.unpivot("count", columns, "column_name", "spelling")
        return unpivoted.withColumn("rank", lit(rank))

    window = Window.partitionBy("column_name", _collate_ci_ai(col("spelling")))
    canonical = min_by("spelling", struct("standing", "spelling"))
    return (
        union_all(count_spellings(*ranked_table) for ranked_table in enumerate(tables))
        .where(all_not_null("spelling"))
        .groupBy("column_name", "spelling", "rank")
        .agg(F.sum("count").alias("rows"))
        .groupBy("column_name", "spelling")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(struct("rank", -col("rows"))).alias("standing"),
        )
        .withColumns(
            {
                "canonical": canonical.over(window),
                "merged_rows": F.sum("row_count").over(window),
            }
        )
        .drop("standing")
    )


def with_canonical_spellings(
    shop: Shop, tables: Sequence[Table] = TABLE_PRECEDENCE
) -> Shop:
    """Return a shop with labels cleaned and normalized to the canonical spellings in ``tables``.

    Event types matching a funnel stage use the stage's name, even if another variant is more common.
    """

    @cache
    def get_corrections() -> DataFrame:
        spelling = col("spelling")
        is_type_column = col("column_name") == "event_type"
        stages = (
            when(is_type_column & (_collate_ci_ai(spelling) == stage), stage)
            for stage in STAGES
        )
        variants = spelling_variants(shop, tables)
        mapping = variants.withColumn("canonical", coalesce(*stages, "canonical"))
        return checkpoint_to_table(mapping.where(spelling != col("canonical")))

    @cache
    def normalize_table(table: Table) -> DataFrame:
        df = clean_labels(shop.read(table), table)
        for name in _grouping_columns(table):
            lookup = get_corrections().where(col("column_name") == name)
            lookup = lookup.select(col("spelling").alias(name), "canonical")
            df = (
                lookup_join(df, lookup, [name], [table.key])
                .withColumn(name, coalesce("canonical", name))
                .select(*df.columns)
            )
        return df

    cache_lock = Lock()

    def read(table: Table) -> DataFrame:
        with cache_lock:
            return normalize_table(table)

    return Shop(read, shop.before and with_canonical_spellings(shop.before, [EVENTS]))


def _collate_ci_ai(text: Column) -> Column:
    return collate(text, _CI_AI_COLLATION)


def run_label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for event labels that differ only in case or accents."""
    return spelling_variants(open_shop(spark, data_dir), [EVENTS])


def run_case_blind_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel performance with spelling variants grouped under their canonical label."""
    shop = with_canonical_spellings(
        open_shop(spark, data_dir), [EVENTS, ORDERS, AD_SPEND]
    )
    return channel_performance(shop.events, shop.orders, shop.ad_spend)
