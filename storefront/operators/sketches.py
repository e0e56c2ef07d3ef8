"""Approximate aggregations using mergeable sketches. Each task shuffles a fixed-size summary per
group instead of one row per user or order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from storefront.functions.calendar import period_start, year_month
from storefront.functions.stages import STAGES
from storefront.operators.facts import deduplicate_orders, clean_events, visits
from storefront.operators.skew import all_not_null
from storefront.sources.shop import open_shop

# 2**14 HyperLogLog buckets: at most 16 KiB, with a standard error of 0.8%.
USER_SKETCH_BITS = 14

GRAINS = ("day", "week", "month", "quarter")

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Number of top-k counters. Keeps the error in each user's count below 0.05% of all rows.
TRACKED_USERS = 10_000


def user_sketch() -> Column:
    """Aggregate non-null user IDs into a HyperLogLog sketch."""
    return hll_sketch_agg("user_id", USER_SKETCH_BITS)


def approx_funnel_by(events: DataFrame, dimension: str) -> DataFrame:
    """Estimate distinct users by ``dimension`` and funnel stage."""
    return (
        clean_events(events.where(all_not_null("user_id")), *STAGES)
        .groupBy(dimension, col("event_type").alias("stage"))
        .agg(hll_sketch_estimate(user_sketch()).alias("approx_users"))
    )


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build one visitor ``sketch`` per ``day``."""
    return visits(events).groupBy("day").agg(user_sketch().alias("sketch"))


def active_users_from_sketches(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate active users per calendar period by merging the daily sketches."""
    periods = (
        struct(
            lit(grain).alias("grain"), period_start("day", grain).alias("period_start")
        )
        for grain in grains
    )
    return (
        sketches.select("sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def approx_order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per channel. Each result is an actual order amount."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        deduplicate_orders(
            orders.where(all_not_null("total_amount")), "channel", "total_amount"
        )
        .groupBy("channel")
        .agg(
            count("*").alias("orders"),
            percentile_approx("total_amount", quantiles, PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("channel", "orders", posexplode("amounts").alias("index", "amount"))
        .select(
            "channel",
            get(lit(list(percentiles)), "index").alias("percentile"),
            "orders",
            "amount",
        )
    )


def approx_heavy_users(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users who account for at least ``min_share`` of a month's event rows.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_users = call_function(
        "approx_top_k", col("user_id"), lit(int(1 / threshold) + 1), lit(TRACKED_USERS)
    )
    return (
        events.where(all_not_null("user_id", "event_ts"))
        .groupBy(period_start("event_ts", "month").alias("month"))
        .agg(count("*").alias("month_rows"), top_users.alias("leaders"))
        .select(
            "month", "month_rows", inline("leaders").alias("user_id", "approx_rows")
        )
        .where(col("approx_rows") >= col("month_rows") * threshold)
        .select(
            year_month("month").alias("year_month"),
            "user_id",
            "month_rows",
            "approx_rows",
        )
    )


def run_approx_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's funnel without shuffling user IDs."""
    return approx_funnel_by(open_shop(spark, data_dir).events, "channel")


def run_approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of order values in each channel."""
    return approx_order_value_percentiles(open_shop(spark, data_dir).orders)


def run_approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of a month's events, such as shared logins and bots."""
    return approx_heavy_users(open_shop(spark, data_dir).events)
