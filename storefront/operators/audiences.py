"""User audiences for the re-engagement, post-purchase and loyalty campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, date_add, datediff, desc, size

from storefront.functions.calendar import to_date
from storefront.functions.numbers import to_dollars
from storefront.operators.buyers import buyer_totals
from storefront.operators.cohorts import active_weeks
from storefront.operators.facts import (
    deduplicate_order_items,
    deduplicate_orders,
    visit_dates_by_user,
)
from storefront.operators.skew import all_not_null, get_first_per_key
from storefront.sources.shop import open_shop


def _count_return_weeks(through_week: int) -> Column:
    """Count the weeks from 1 to ``through_week`` in which the user returned."""
    return size(active_weeks(weeks=through_week + 1)) - 1


def reengagement_audience(events: DataFrame, send_week: int = 4) -> DataFrame:
    """Return users who have reached ``send_week``, with only their activity before that week."""
    user_visits = visit_dates_by_user(events)
    as_of_date = user_visits.agg(F.max("last_visit_date")).scalar()
    earlier_visits = F.filter("visit_dates", lambda day: day < col("send_date"))
    return (
        user_visits.withColumn("send_date", date_add("first_visit_date", 7 * send_week))
        .where(col("send_date") <= as_of_date)
        .select(
            "user_id",
            "first_visit_date",
            "send_date",
            _count_return_weeks(send_week - 1).alias("active_weeks"),
            array_max(earlier_visits).alias("last_visit_date"),
        )
    )


def post_purchase_audience(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one-time buyers with the days since their order and their top category by spend."""
    as_of_date = orders.agg(to_date(F.max("order_ts"))).scalar()
    one_time_buyers = (
        deduplicate_orders(
            orders.where(all_not_null("user_id")), "user_id", "order_ts", "total_amount"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            *(
                F.max(name).alias(name)
                for name in ("order_id", "order_ts", "total_amount")
            ),
        )
        .where(col("orders") == 1)
    )
    category_spend = (
        deduplicate_order_items(
            items.where(all_not_null("category", "quantity", "unit_price")), "category"
        )
        .groupBy("order_id", "category")
        .agg(F.sum("line_total").alias("spent"))
    )
    top_categories = get_first_per_key(
        category_spend, ["order_id"], [desc("spent"), "category"]
    )
    return one_time_buyers.join(top_categories, "order_id", "left").select(
        "user_id",
        "order_id",
        "order_ts",
        "total_amount",
        datediff(as_of_date, to_date("order_ts")).alias("days_since_order"),
        col("category").alias("top_category"),
    )


def loyal_core_audience(
    events: DataFrame, orders: DataFrame, weeks: int = 8
) -> DataFrame:
    """Return users active in each of the ``weeks`` weeks after their first, with order totals."""
    return (
        visit_dates_by_user(events)
        .where((size("visit_dates") > weeks) & (_count_return_weeks(weeks) == weeks))
        .join(buyer_totals(orders), "user_id", "left")
        .select(
            "user_id",
            "first_visit_date",
            "last_visit_date",
            "orders",
            to_dollars("spend").alias("revenue"),
        )
        .fillna(0, ["orders", "revenue"])
    )


def run_week4_reengagement_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users to contact four weeks after their first visit, before they churn."""
    return reengagement_audience(open_shop(spark, data_dir).events)


def run_post_purchase_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-time buyers to target for a second order."""
    shop = open_shop(spark, data_dir)
    return post_purchase_audience(shop.orders, shop.order_items)


def run_loyal_core_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who returned in each of the eight weeks after their first."""
    shop = open_shop(spark, data_dir)
    return loyal_core_audience(shop.events, shop.orders)
