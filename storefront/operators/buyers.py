"""Buyer analytics: order recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    exists,
    get,
    greatest,
    inline,
    lit,
    product,
    sort_array,
    struct,
    when,
)

from storefront.functions.calendar import (
    to_date,
    month_name,
    period_start,
    weeks_since,
    year_month,
)
from storefront.functions.numbers import (
    to_dollars,
    mean,
    percent,
    percent_of_total,
    ratio,
    total,
)
from storefront.functions.stages import stage_number
from storefront.operators.facts import (
    deduplicate_orders,
    clean_events,
    signups,
    user_orders,
)
from storefront.operators.skew import (
    all_not_null,
    running_sum,
    value_bucket,
    with_running_aggregates,
)
from storefront.sources.shop import Shop, open_shop

# Buyer segment labels, keyed by minimum order count.
SEGMENTS = {
    1: "1 order (One-time buyer)",
    2: "2 orders",
    3: "3-5 orders",
    6: "6+ orders (VIP)",
}

MAX_RFM_SCORE = 5


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Return each buyer's ``orders`` and lifetime ``spend`` (null if all amounts are null)."""
    return (
        deduplicate_orders(
            orders.where(all_not_null("user_id")), "user_id", "total_amount"
        )
        .groupBy("user_id")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("spend"))
    )


def buyer_segments(orders: DataFrame) -> DataFrame:
    """Return the size and mean lifetime spend of each of `SEGMENTS`, most frequent buyers first."""
    matching_segments = (
        when(
            col("orders") >= min_orders,
            struct(lit(min_orders), lit(name).alias("name")),
        )
        for min_orders, name in SEGMENTS.items()
    )
    return (
        buyer_totals(orders)
        .withColumn("segment", greatest(*matching_segments))
        .groupBy("segment")
        .agg(count("*").alias("customers"), mean("spend").alias("avg_lifetime_spend"))
        .withColumn("pct_of_buyers", percent_of_total("customers"))
        .orderBy(desc("segment"))
        .select(
            col("segment.name").alias("buyer_segment"),
            "customers",
            "pct_of_buyers",
            "avg_lifetime_spend",
        )
    )


def one_time_buyer_share(orders: DataFrame) -> DataFrame:
    """Return one row with the share of one-time buyers and their mean spend vs. repeat buyers."""
    is_one_time = col("orders") == 1
    return buyer_totals(orders).agg(
        count("*").alias("buyers"),
        count_if(is_one_time).alias("one_time_buyers"),
        percent(count_if(is_one_time), count("*"), 1).alias("one_time_pct"),
        mean(when(is_one_time, col("spend"))).alias("one_time_ltv"),
        mean(when(~is_one_time, col("spend"))).alias("repeat_ltv"),
    )


def new_vs_returning_buyers(orders: DataFrame) -> DataFrame:
    """Count new buyers (first order) and returning buyers (any strictly later order) per month.

    A buyer whose first and second orders fall in the same month counts as both.
    """
    return (
        orders.where(all_not_null("user_id", "order_ts"))
        .groupBy("user_id", period_start("order_ts", "month").alias("start"))
        .agg(F.min("order_ts").alias("earliest"), F.max("order_ts").alias("latest"))
        .withColumn("first_ever", F.min("earliest").over(Window.partitionBy("user_id")))
        .groupBy("start")
        .agg(
            count("*").alias("paying_users"),
            count_if(col("earliest") == col("first_ever")).alias("new_buyers"),
            count_if(col("latest") > col("first_ever")).alias("returning_buyers"),
        )
        .select(
            year_month("start").alias("year_month"),
            month_name("start").alias("month"),
            "paying_users",
            "new_buyers",
            "returning_buyers",
        )
        .orderBy("year_month")
    )


def second_order_curve(orders: DataFrame) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by weeks since the first order (Kaplan-Meier).

    Only an order on a later day counts as a repeat. Recent buyers are right-censored: they are at
    risk (``waiting``) only in weeks that have started for them, so growth doesn't bias the curve
    downward. Weeks with no repeat purchase and no censoring are omitted.
    """
    as_of_date = (
        orders.where(all_not_null("user_id")).agg(to_date(F.max("order_ts"))).scalar()
    )
    second_order_date = get("days", 1)
    at_risk_window = Window.orderBy(desc("week_number"))
    cumulative_window = Window.orderBy("week_number")
    survival_probability = product(1 - ratio("returned", "waiting")).over(
        cumulative_window
    )
    return (
        orders.where(all_not_null("user_id", "order_ts"))
        .groupBy("user_id")
        .agg(sort_array(collect_set(to_date("order_ts"))).alias("days"))
        .withColumn(
            "week_number",
            weeks_since(coalesce(second_order_date, as_of_date), get("days", 0)),
        )
        .groupBy("week_number")
        .agg(count("*").alias("leaving"), count(second_order_date).alias("returned"))
        .withColumn("waiting", F.sum("leaving").over(at_risk_window))
        .withColumn("returned_by_now_pct", 100 * (1 - survival_probability))
        .select("week_number", "waiting", "returned", "returned_by_now_pct")
    )


def signup_activation(
    users: DataFrame, orders: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return the share of users who order within ``window_days``, by signup month and channel.

    Users whose activation window ends after the shop's latest order date are excluded.
    """
    as_of_date = orders.agg(to_date(F.max("order_ts"))).scalar()
    order_dates = orders.groupBy("user_id").agg(
        collect_set(to_date("order_ts")).alias("days")
    )
    deadline = date_add("signup_date", window_days)
    is_activated = exists("days", lambda day: day.between(col("signup_date"), deadline))
    return (
        signups(users)
        .where(deadline <= as_of_date)
        .join(order_dates, "user_id", "left")
        .groupBy(year_month("signup_date").alias("year_month"), "channel")
        .agg(count("*").alias("signups"), count_if(is_activated).alias("activated"))
        .withColumn("activation_pct", percent("activated", "signups"))
    )


def recency_frequency_spend(orders: DataFrame) -> DataFrame:
    """Return each buyer's ``recency_days``, ``orders`` and ``spend`` as of the shop's last order."""
    as_of_date = (
        orders.where(all_not_null("user_id")).agg(to_date(F.max("order_ts"))).scalar()
    )
    return (
        user_orders(orders, "total_amount")
        .groupBy("user_id")
        .agg(
            to_date(F.max("order_ts")).alias("last_order"),
            count("*").alias("orders"),
            total("total_amount").alias("spend"),
        )
        .select(
            "user_id",
            datediff(as_of_date, "last_order").alias("recency_days"),
            "orders",
            "spend",
        )
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute exact RFM scores from 1 to 5, based on the share of buyers ranked strictly lower.

    To avoid a global sort of the buyers, a histogram of each metric gives the minimum value for
    each score, and every buyer is compared against these few thresholds.
    """
    buyers = recency_frequency_spend(orders)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }
    metric_structs = array(
        *(
            struct(
                lit(name).alias("measure"), metric.cast("decimal(22,2)").alias("merit")
            )
            for name, metric in metrics.items()
        )
    )
    histogram = (
        buyers.select(inline(metric_structs)).groupBy("measure", "merit").count()
    )
    buyer_count = histogram.agg((F.sum("count") / len(metrics)).cast("bigint")).scalar()
    score = 1 + call_function("div", MAX_RFM_SCORE * col("worse"), buyer_count)
    thresholds = (
        with_running_aggregates(
            histogram,
            ["measure"],
            value_bucket("merit"),
            ["merit"],
            {"worse": running_sum(col("count"))},
        )
        .withColumn("score", score.cast("int"))
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("merit"))
        .agg(collect_list(struct("measure", "score", "merit")))
    )

    def get_score(name: str) -> Column:
        thresholds_met = F.filter(
            "thresholds",
            lambda threshold: (threshold["measure"] == name)
            & (threshold["merit"] <= metrics[name]),
        )
        return array_max(thresholds_met["score"]).alias(name)

    return buyers.withColumn("thresholds", thresholds.scalar()).select(
        "user_id",
        "recency_days",
        "orders",
        to_dollars("spend").alias("spend"),
        *map(get_score, metrics),
    )


def customer_profiles(shop: Shop) -> DataFrame:
    """Build one row per registered user, aggregating each fact table by user before joining."""
    session_counts = shop.sessions.groupBy("user_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    event_stats = (
        clean_events(shop.events)
        .groupBy("user_id")
        .agg(
            count_distinct("event_id").alias("events"),
            F.max("event_ts").alias("last_event_ts"),
            F.max(stage_number()).alias("furthest_stage"),
        )
    )
    order_totals = buyer_totals(shop.orders).select(
        "user_id", "orders", to_dollars("spend").alias("lifetime_spend")
    )
    return (
        signups(shop.users)
        .join(session_counts, "user_id", "left")
        .join(event_stats, "user_id", "left")
        .join(order_totals, "user_id", "left")
        .fillna(0, ["sessions", "events", "furthest_stage", "orders", "lifetime_spend"])
    )


def run_buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by order count."""
    return buyer_segments(open_shop(spark, data_dir).orders)


def run_one_time_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of one-time buyers and their lifetime value vs. repeat buyers."""
    return one_time_buyer_share(open_shop(spark, data_dir).orders)


def run_new_vs_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's first-time and returning buyers."""
    return new_vs_returning_buyers(open_shop(spark, data_dir).orders)


def run_second_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to second order, for scheduling post-purchase emails."""
    return second_order_curve(open_shop(spark, data_dir).orders)


def run_signup_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 30-day activation rate by signup month and channel."""
    shop = open_shop(spark, data_dir)
    return signup_activation(shop.users, shop.orders)


def run_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and spend."""
    return rfm_scores(open_shop(spark, data_dir).orders)
