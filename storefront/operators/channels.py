"""Revenue and cost metrics by marketing channel.

Events, orders and spend are each aggregated to one row per channel before joining, which avoids
join fan-out and skew from a dominant channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    lit,
    rank,
    when,
)

from storefront.functions.calendar import period_start, year_month
from storefront.functions.numbers import (
    to_dollars,
    exact_ratio,
    percent,
    percent_of_total,
    ratio,
    total,
)
from storefront.functions.stages import PURCHASE, VISIT
from storefront.operators.facts import (
    deduplicate_orders,
    clean_events,
    mean_order_value,
    order_measures,
)
from storefront.operators.funnel import conversion_pct, count_stage_users
from storefront.operators.skew import all_not_null, union_all
from storefront.sources.shop import open_shop

# Dashboard label for channels with no spend, and the break-even return on ad spend (ROAS).
FREE_LABEL = "No Spend (Free)"
BREAK_EVEN_ROAS = 4


def return_on_ad_spend(revenue: Column, spend: Column) -> Column:
    """Return revenue per dollar spent, or null if spend is not positive."""
    return when(spend > 0, ratio(revenue, spend))


def _channel_user_counts(events: DataFrame) -> DataFrame:
    return count_stage_users(clean_events(events), ["channel"], (VISIT, PURCHASE))


def _channel_sales(orders: DataFrame) -> DataFrame:
    return _aggregate_channel_sales(order_measures(orders, "channel"))


def _aggregate_channel_sales(measures: DataFrame) -> DataFrame:
    return measures.groupBy("channel").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        mean_order_value().alias("avg_order_value"),
    )


def _spend(ad_spend: DataFrame) -> DataFrame:
    return ad_spend.groupBy("channel").agg(F.sum("spend_usd").alias("spend"))


def _round_to_dollars(col_name: str) -> Column:
    return coalesce(F.round(col_name), lit(0))


def channel_performance(
    events: DataFrame, orders: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Build the dashboard's channel table, with one row per channel that has events.

    ``roas`` and ``cpa`` are formatted strings such as '11.0x' and '$12.50', computed from the
    whole-dollar amounts shown in the table.
    """
    revenue = F.round("revenue")
    spend = _round_to_dollars("spend")

    def format_spend_metric(*parts: Column) -> Column:
        return when(spend == 0, FREE_LABEL).otherwise(concat(*parts))

    return (
        _channel_user_counts(events)
        .join(_channel_sales(orders), "channel", "left")
        .join(_spend(ad_spend), "channel", "left")
        .select(
            "channel",
            "visitors",
            "purchasers",
            conversion_pct().alias("cvr_pct"),
            to_dollars(revenue).alias("revenue"),
            col("avg_order_value").alias("aov"),
            to_dollars(spend).alias("ad_spend"),
            format_spend_metric(exact_ratio(revenue, spend, 1), lit("x")).alias("roas"),
            format_spend_metric(lit("$"), exact_ratio(spend, "purchasers", 2)).alias(
                "cpa"
            ),
        )
        .orderBy(desc("revenue"), "channel")
    )


def channel_revenue_share(orders: DataFrame) -> DataFrame:
    """Return revenue, revenue share, orders and average order value by the order's channel."""
    return compute_revenue_share(order_measures(orders, "channel"))


def compute_revenue_share(measures: DataFrame) -> DataFrame:
    """Compute `channel_revenue_share` from `order_measures` output with a ``channel`` column."""
    return (
        _aggregate_channel_sales(measures)
        .withColumn("revenue_share_pct", percent_of_total("revenue"))
        .select(
            "channel",
            to_dollars("revenue", 0).alias("revenue"),
            "revenue_share_pct",
            "orders",
            "avg_order_value",
        )
        .orderBy(desc("revenue"), "channel")
    )


def channel_ranking(
    events: DataFrame,
    orders: DataFrame,
    ad_spend: DataFrame,
    break_even_roas: float = BREAK_EVEN_ROAS,
) -> DataFrame:
    """Return ROAS, CPA and conversion rate per non-null channel, with a rank for each metric."""

    def rank_by(col_name: str, sort_order) -> Column:
        return when(
            all_not_null(col_name), rank().over(Window.orderBy(sort_order(col_name)))
        )

    spend = _round_to_dollars("spend")
    return (
        union_all(
            [_channel_user_counts(events), _channel_sales(orders), _spend(ad_spend)]
        )
        .where(all_not_null("channel"))
        .groupBy("channel")
        .agg(
            *(
                F.max(col_name).alias(col_name)
                for col_name in ("visitors", "purchasers", "revenue", "spend")
            )
        )
        .select(
            "channel",
            return_on_ad_spend(_round_to_dollars("revenue"), spend).alias("roas"),
            when(spend > 0, ratio(spend, "purchasers")).alias("cpa"),
            percent("purchasers", "visitors").alias("cvr_pct"),
        )
        .withColumns(
            {
                "roas_rank": rank_by("roas", desc_nulls_last),
                "cpa_rank": rank_by("cpa", asc_nulls_last),
                "cvr_rank": rank_by("cvr_pct", desc_nulls_last),
                "breaks_even": col("roas") >= break_even_roas,
            }
        )
    )


def spend_without_revenue(orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Return channels with positive spend and zero revenue, whether or not they have events."""
    return (
        _spend(ad_spend.where(all_not_null("channel")))
        .join(_channel_sales(orders), "channel", "left")
        .where((col("spend") > 0) & (coalesce("revenue", lit(0)) == 0))
        .select("channel", to_dollars("spend").alias("spend"), "orders")
        .fillna(0, ["orders"])
    )


def monthly_channel_roas(orders: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Return revenue, spend, ROAS and cumulative ROAS per channel and month."""
    revenue_rows = deduplicate_orders(
        orders, "channel", "order_ts", "total_amount"
    ).select(
        "channel", period_start("order_ts", "month").alias("month"), "total_amount"
    )
    spend_rows = ad_spend.select(
        "channel", period_start("spend_date", "month").alias("month"), "spend_usd"
    )
    cumulative_window = Window.partitionBy("channel").orderBy("month")
    revenue, spend = col("earned"), col("spent")
    roas_to_date = return_on_ad_spend(
        F.sum(revenue).over(cumulative_window), F.sum(spend).over(cumulative_window)
    )
    return (
        union_all([revenue_rows, spend_rows])
        .where(all_not_null("channel", "month"))
        .groupBy("channel", "month")
        .agg(total("total_amount").alias("earned"), total("spend_usd").alias("spent"))
        .select(
            "channel",
            year_month("month").alias("year_month"),
            to_dollars(revenue).alias("revenue"),
            to_dollars(spend).alias("spend"),
            return_on_ad_spend(revenue, spend).alias("roas"),
            roas_to_date.alias("roas_to_date"),
        )
    )


def run_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, revenue and spend by channel."""
    shop = open_shop(spark, data_dir)
    return channel_performance(shop.events, shop.orders, shop.ad_spend)


def run_channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's share of revenue."""
    return channel_revenue_share(open_shop(spark, data_dir).orders)


def run_channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by ROAS, CPA and conversion rate, and flag those that break even."""
    shop = open_shop(spark, data_dir)
    return channel_ranking(shop.events, shop.orders, shop.ad_spend)


def run_spend_without_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List channels with ad spend but no revenue."""
    shop = open_shop(spark, data_dir)
    return spend_without_revenue(shop.orders, shop.ad_spend)


def run_monthly_channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly return on ad spend by channel."""
    shop = open_shop(spark, data_dir)
    return monthly_channel_roas(shop.orders, shop.ad_spend)
