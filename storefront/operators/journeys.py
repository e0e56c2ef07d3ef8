"""Time-to-purchase metrics, abandoned cart recovery and cart reminders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    struct,
    when,
)

from storefront.functions.calendar import (
    HOUR,
    hour_start,
    seconds_interval,
    seconds_between,
)
from storefront.functions.numbers import ratio, total
from storefront.functions.stages import ADD_TO_CART, PURCHASE, VISIT, is_event_type
from storefront.operators.facts import user_events
from storefront.operators.skew import (
    all_not_null,
    get_first_per_key,
    running_sum,
    salted_join,
    union_all,
    value_bucket,
    with_running_aggregates,
)
from storefront.sources.shop import open_shop

# Hours after an add-to-cart event at which the cart counts as abandoned and reminders are due.
ABANDONED_AFTER_HOURS = 1
RECOVERY_HOURS = (24, 72)
REMINDER_HOURS = (ABANDONED_AFTER_HOURS, *RECOVERY_HOURS)


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Summarize the time from first visit to the next purchase, by first-touch channel.

    Percentiles are exact. They are computed from cumulative counts over a histogram of durations,
    so no single task holds all the durations for a channel.
    """
    # Wrap the channel in a struct to make it a null-safe join key.
    first_visits = get_first_per_key(
        user_events(events, VISIT), ["user_id"], ["event_ts", asc_nulls_last("channel")]
    ).select(
        "user_id", col("event_ts").alias("arrived"), struct("channel").alias("source")
    )
    purchases = user_events(events, PURCHASE).select("user_id", "event_ts").distinct()
    histogram = (
        salted_join(purchases, first_visits, ["user_id"], ["event_ts"])
        .where(col("event_ts") >= col("arrived"))
        .groupBy("user_id", "source")
        .agg(F.min(seconds_between("arrived", "event_ts")).alias("wait"))
        .groupBy("source", "wait")
        .agg(count("*").alias("users"))
    )
    cumulative_histogram = with_running_aggregates(
        histogram,
        keys=["source"],
        block=value_bucket("wait"),
        order=["wait"],
        measures={"faster": running_sum(col("users"))},
    ).join(histogram.groupBy("source").agg(F.sum("users").alias("buyers")), "source")

    def percentile(pct: int) -> Column:
        meets_threshold = (col("faster") + col("users")) * 100 >= col("buyers") * pct
        return F.min(when(meets_threshold, col("wait")))

    weighted_duration = col("wait").cast("decimal(14,0)") * col("users")
    return (
        union_all([first_visits.select("source", "arrived"), cumulative_histogram])
        .groupBy(col("source.channel").alias("channel"))
        .agg(
            count("arrived").alias("visitors"),
            total("users").alias("buyers"),
            ratio(F.sum(weighted_duration), F.sum("users")).alias("mean_sec"),
            percentile(50).alias("median_sec"),
            percentile(90).alias("p90_sec"),
        )
    )


def cart_hours(events: DataFrame) -> DataFrame:
    """Return the first and last add-to-cart and purchase timestamps per user and clock hour.

    Only the last cart event in an hour can be abandoned, since the others are followed by another
    within the hour. The aggregation therefore loses no required information and limits even a
    shared account to 24 rows per day.
    """
    cart_ts, purchase_ts = (
        when(is_event_type(stage), col("event_ts")) for stage in (ADD_TO_CART, PURCHASE)
    )
    return merge_cart_hours(
        user_events(events, ADD_TO_CART, PURCHASE).select(
            "user_id",
            hour_start("event_ts").alias("hour"),
            cart_ts.alias("first_cart"),
            cart_ts.alias("last_cart"),
            purchase_ts.alias("first_purchase"),
            purchase_ts.alias("last_purchase"),
        )
    )


def merge_cart_hours(hourly_activity: DataFrame) -> DataFrame:
    """Merge partial `cart_hours` aggregates into one row per user and hour."""
    return hourly_activity.groupBy("user_id", "hour").agg(
        *(F.min(name).alias(name) for name in ("first_cart", "first_purchase")),
        *(F.max(name).alias(name) for name in ("last_cart", "last_purchase")),
    )


def _open_carts(hourly_activity: DataFrame) -> DataFrame:
    """Return cart events that are the user's last cart or purchase activity in their hour.

    Each row includes the timestamps of the user's next activity and next purchase.
    """
    later_hours_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return hourly_activity.select(
        "user_id",
        "last_purchase",
        col("last_cart").alias("cart_ts"),
        F.min(least("first_cart", "first_purchase"))
        .over(later_hours_window)
        .alias("next_move"),
        F.min("first_purchase").over(later_hours_window).alias("next_purchase_ts"),
    ).where(col("last_purchase").isNull() | (col("cart_ts") > col("last_purchase")))


def _hours_after_cart(hours: Column | int) -> Column:
    return col("cart_ts") + seconds_interval(hours * HOUR)


def _is_inactive_until(deadline: Column, as_of_ts: Column) -> Column:
    """Check whether the deadline was reached without a purchase or another add-to-cart event."""
    return (deadline <= as_of_ts) & (
        col("next_move").isNull() | (col("next_move") > deadline)
    )


def abandoned_cart_recovery(events: DataFrame) -> DataFrame:
    """Return carts that were inactive for an hour, classified by time to the next purchase."""
    as_of_ts = events.where(all_not_null("user_id")).agg(F.max("event_ts")).scalar()
    purchase_ts = col("next_purchase_ts")
    recovery_status = coalesce(
        *(
            when(purchase_ts <= _hours_after_cart(h), f"within_{h}h")
            for h in RECOVERY_HOURS
        ),
        when(purchase_ts.isNull(), "never").otherwise("later"),
    )
    return (
        _open_carts(cart_hours(events))
        .where(_is_inactive_until(_hours_after_cart(ABANDONED_AFTER_HOURS), as_of_ts))
        .select(
            "user_id", "cart_ts", "next_purchase_ts", recovery_status.alias("recovery")
        )
    )


def due_reminders(hourly_activity: DataFrame, as_of_ts: Column) -> DataFrame:
    """Return the reminders due by ``as_of_ts``, given the output of `cart_hours`.

    Each cart gets one row per reminder delay during which it stayed inactive.
    """
    return (
        _open_carts(hourly_activity)
        .withColumn("delay_hours", explode(lit(list(REMINDER_HOURS))))
        .withColumn("due_ts", _hours_after_cart(col("delay_hours")))
        .where(_is_inactive_until(col("due_ts"), as_of_ts))
        .select("user_id", "cart_ts", "delay_hours", "due_ts")
    )


def run_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from first visit to purchase for each channel."""
    return time_to_purchase(open_shop(spark, data_dir).events)


def run_abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abandoned carts with their next purchase time and recovery status."""
    return abandoned_cart_recovery(open_shop(spark, data_dir).events)
