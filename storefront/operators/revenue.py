"""Revenue and order value metrics: overall, by period, and by coupon usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
    year,
)

from storefront.functions.calendar import (
    to_date,
    month_name,
    period_start,
    week_in_year,
    year_month,
)
from storefront.functions.numbers import to_dollars, mean, percent, ratio, total
from storefront.functions.text import clean_label
from storefront.operators.facts import (
    deduplicate_orders,
    clean_events,
    mean_order_value,
    order_measures,
    user_orders,
)
from storefront.operators.funnel import (
    CONVERSION_STAGES,
    abandonment_pct,
    conversion_pct,
    count_stage_users,
)
from storefront.operators.skew import all_not_null, salted_join, union_all
from storefront.sources.shop import open_shop


def revenue_summary(orders: DataFrame) -> DataFrame:
    """Summarize all orders in one row, including zero and negative amounts but ignoring nulls."""
    return compute_revenue_summary(order_measures(orders, "coupon_used"))


def compute_revenue_summary(measures: DataFrame) -> DataFrame:
    """Compute `revenue_summary` from `order_measures` output that includes ``coupon_used``.

    The input may have one row per order or be pre-aggregated by amount.
    """
    return measures.agg(
        total("orders").alias("total_orders"),
        to_dollars(F.sum("revenue")).alias("total_revenue"),
        mean_order_value().alias("avg_order_value"),
        to_dollars(F.min("total_amount")).alias("min_order"),
        to_dollars(F.max("total_amount")).alias("max_order"),
        F.sum("coupon_used").alias("orders_with_coupon"),
    ).withColumn("coupon_usage_pct", percent("orders_with_coupon", "total_orders", 1))


def headline_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with orders, revenue, users per stage, conversion and abandonment rates."""
    order_totals = deduplicate_orders(orders, "total_amount").agg(
        count("*").alias("total_orders"),
        to_dollars(F.sum("total_amount")).alias("total_revenue"),
    )
    stage_users = count_stage_users(
        clean_events(events, *CONVERSION_STAGES), [], CONVERSION_STAGES
    )
    combined = union_all([order_totals, stage_users])
    return combined.agg(
        *(F.max(name).alias(name) for name in combined.columns)
    ).withColumns(
        {"cvr_pct": conversion_pct(), "cart_abandonment_pct": abandonment_pct()}
    )


def monthly_arpu(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per paying user.

    Orders with a null ``user_id`` count toward revenue but not toward paying users.
    """
    dated_orders = orders.where(all_not_null("order_ts"))
    return (
        deduplicate_orders(dated_orders, "user_id", "order_ts", "total_amount")
        .groupBy(period_start("order_ts", "month").alias("start"))
        .agg(
            count_distinct("user_id").alias("paying_users"),
            F.sum("total_amount").alias("revenue"),
        )
        .select(
            year_month("start").alias("year_month"),
            month_name("start").alias("month"),
            "paying_users",
            to_dollars("revenue").alias("total_revenue"),
            ratio("revenue", "paying_users", 2).alias("arpu"),
        )
        .orderBy("year_month")
    )


def weekly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by year and week. A week spanning two years yields two rows."""
    measures = order_measures(orders.where(all_not_null("order_ts")), "order_ts")
    return compute_weekly_revenue(measures.withColumn("day", to_date("order_ts")))


def compute_weekly_revenue(measures: DataFrame) -> DataFrame:
    """Compute `weekly_revenue` from `order_measures` output with a ``day`` column."""
    return (
        measures.where(all_not_null("day"))
        .groupBy(
            year("day").alias("year"),
            week_in_year("day").alias("week_num"),
            period_start("day", "week").alias("week_start"),
        )
        .agg(
            F.sum("orders").alias("orders"),
            to_dollars(F.sum("revenue")).alias("weekly_revenue"),
            mean_order_value().alias("avg_order_value"),
        )
        .orderBy("year", "week_num")
    )


def coupon_impact(orders: DataFrame) -> DataFrame:
    """Aggregate orders, average order value and revenue by ``coupon_used``, including null."""
    return (
        deduplicate_orders(orders, "coupon_used", "total_amount")
        .groupBy("coupon_used")
        .agg(
            count("*").alias("orders"),
            mean("total_amount").alias("avg_order_value"),
            to_dollars(F.sum("total_amount"), 0).alias("total_revenue"),
        )
    )


def coupon_code_performance(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue, new buyers and returned buyers per coupon code.

    New buyers used the code on their first order. Returned buyers are those who then ordered again.
    """
    code = when(col("coupon_used") == 1, nullif(clean_label("coupon_code"), lit("")))
    buyer_orders = user_orders(
        orders.withColumn("coupon_code", code), "coupon_code", "total_amount"
    )
    ts_bounds = buyer_orders.groupBy("user_id").agg(
        F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts")
    )
    is_first_order = col("order_ts") == col("first_ts")
    return (
        salted_join(
            buyer_orders.where(all_not_null("coupon_code")),
            ts_bounds,
            ["user_id"],
            ["order_id"],
        )
        .groupBy("coupon_code", "user_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
            bool_or(is_first_order).alias("won"),
            bool_or(is_first_order & (col("last_ts") > col("first_ts"))).alias(
                "returned"
            ),
        )
        .groupBy("coupon_code")
        .agg(
            F.sum("orders").alias("orders"),
            to_dollars(total("revenue")).alias("revenue"),
            count_if("won").alias("new_buyers"),
            count_if("returned").alias("returned_buyers"),
        )
    )


def run_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue, order value and coupon usage."""
    return revenue_summary(open_shop(spark, data_dir).orders)


def run_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard's headline KPIs: revenue, orders, conversion and cart abandonment."""
    shop = open_shop(spark, data_dir)
    return headline_kpis(shop.events, shop.orders).select(
        "total_revenue", "total_orders", "cvr_pct", "cart_abandonment_pct"
    )


def run_monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per paying user."""
    return monthly_arpu(open_shop(spark, data_dir).orders)


def run_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly orders, revenue and average order value."""
    return weekly_revenue(open_shop(spark, data_dir).orders)


def run_coupon_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders with and without a coupon."""
    return coupon_impact(open_shop(spark, data_dir).orders)


def run_coupon_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer acquisition and retention by coupon code."""
    return coupon_code_performance(open_shop(spark, data_dir).orders)
