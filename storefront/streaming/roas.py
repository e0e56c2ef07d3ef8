"""Streaming return on ad spend (ROAS) by day and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from storefront.functions.calendar import to_date
from storefront.functions.numbers import to_dollars, total
from storefront.functions.text import clean_labels
from storefront.operators.channels import return_on_ad_spend
from storefront.operators.skew import all_not_null
from storefront.schema import AD_SPEND, MONEY, ORDERS
from storefront.sources.key_index import DeduplicationIndex
from storefront.streaming.job import UpsertJob

_ORDER_DDL = (
    f"order_id string, order_ts timestamp_ntz, channel string, total_amount {MONEY}"
)


class DailyChannelRoas(UpsertJob):
    """Order count, revenue, ad spend and ROAS for each day and channel with at least one order."""

    sources = (ORDERS,)
    lookups = (AD_SPEND,)
    name = "daily_channel_roas"
    schema = (
        "order_date date, channel string, orders bigint, revenue double, spend double, "
        "roas double, earned decimal(30,2)"
    )
    keys = ("order_date", "channel")
    internal = ("earned",)

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, ad_spend: DataFrame
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self.ad_spend = ad_spend
        self.counted = DeduplicationIndex(spark, f"{output_dir}/counted", _ORDER_DDL)

    def changes(self) -> DataFrame:
        return self.arrivals(ORDERS).where(all_not_null("order_ts", "channel"))

    def write(self, changes: DataFrame, label: str) -> None:
        increments = (
            clean_labels(self.counted.add(changes, label), ORDERS)
            .groupBy(to_date("order_ts").alias("order_date"), "channel")
            .agg(count("*").alias("orders"), total("total_amount").alias("earned"))
        )
        totals = self.merged_with_stored(
            increments, F.sum("orders").alias("orders"), F.sum("earned").alias("earned")
        )
        daily_spend = self.ad_spend.groupBy(
            col("spend_date").alias("order_date"), "channel"
        ).agg(F.sum("spend_usd").alias("spent"))
        revenue = col("earned")
        spend = coalesce("spent", lit(0))
        daily_metrics = totals.join(daily_spend, list(self.keys), "left").withColumns(
            {
                "revenue": to_dollars(revenue),
                "spend": to_dollars(spend),
                "roas": return_on_ad_spend(revenue, spend),
            }
        )
        self.table.upsert(daily_metrics, label)


def run_stream_daily_channel_roas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream orders into a table of daily revenue and ROAS per channel."""
    return DailyChannelRoas.backfill(spark, data_dir, output_dir)
