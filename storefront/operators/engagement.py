"""Exact daily, weekly and monthly active user metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from storefront.functions.calendar import month_name, period_start, year_month
from storefront.functions.numbers import exact_ratio, percent
from storefront.operators.facts import visit_dates_by_user, visits
from storefront.sources.shop import open_shop

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Count distinct visitors per calendar month."""
    visits_by_month = visits(events).groupBy(
        period_start("day", "month").alias("start")
    )
    return compute_monthly_active_users(
        visits_by_month.agg(count_distinct("user_id").alias("mau"))
    )


def compute_monthly_active_users(monthly_stats: DataFrame) -> DataFrame:
    """Build the `monthly_active_users` report from each month's ``start`` and ``mau``."""
    return monthly_stats.select(
        year_month("start").alias("year_month"),
        month_name("start").alias("month"),
        "mau",
    ).orderBy("year_month")


def monthly_visits(events: DataFrame) -> DataFrame:
    """Compute MAU, active user-days, days with any visit and peak DAU for each month.

    Each user's active days in a month are stored as a bitmask, so one shuffle serves both the
    daily and the monthly grain.
    """
    day_bit = call_function("shiftleft", lit(1), dayofmonth("day") - 1)
    daily_user_counts = [expr(f"sum(bit_get(days, {bit}))") for bit in range(31)]
    return (
        visits(events)
        .groupBy(period_start("day", "month").alias("start"), "user_id")
        .agg(bit_or(day_bit).alias("days"))
        .groupBy("start")
        .agg(
            count("*").alias("mau"),
            F.sum(bit_count("days")).alias("user_days"),
            bit_count(bit_or("days")).alias("open_days"),
            greatest(*daily_user_counts).alias("peak_dau"),
        )
    )


def stickiness(events: DataFrame) -> DataFrame:
    """Compute average DAU, peak DAU and DAU/MAU per month, excluding days without visits."""
    return compute_stickiness(monthly_visits(events))


def compute_stickiness(monthly_stats: DataFrame) -> DataFrame:
    """Build the `stickiness` report from the output of `monthly_visits`."""
    return monthly_stats.select(
        year_month("start").alias("month"),
        exact_ratio("user_days", "open_days", 0).cast("bigint").alias("avg_dau"),
        "peak_dau",
        "mau",
        percent("user_days", col("open_days") * col("mau"), 1).alias(
            "dau_mau_ratio_pct"
        ),
    ).orderBy("month")


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count distinct visitors over trailing 1, 7 and 30-day windows for each day of the period.

    Each visit starts an active interval that ends when the window expires or the user visits
    again. Emitting +1 at the start of each interval and -1 at its end turns the distinct counts
    into running sums by date, which avoids exploding every visit into thirty rows.
    """

    def build_delta(offset_days: Column, amounts: dict[str, Column]) -> Column:
        values = (
            amounts.get(name, lit(0)).cast("bigint").alias(name)
            for name in TRAILING_DAYS
        )
        return struct(date_add("day", offset_days).alias("day"), *values)

    next_visit_dates = F.slice("visit_dates", 2, size("visit_dates")).alias("following")
    gap_days = least(
        datediff("following", "visit_dates"), lit(max(TRAILING_DAYS.values()))
    )
    user_count = col("count")
    start_delta = build_delta(lit(0), dict.fromkeys(TRAILING_DAYS, user_count))
    end_deltas = [
        build_delta(least("pause", lit(window_days)), {name: -user_count})
        for name, window_days in TRAILING_DAYS.items()
    ]
    daily_deltas = (
        visit_dates_by_user(events)
        .select(inline(arrays_zip("visit_dates", next_visit_dates)))
        .groupBy(col("visit_dates").alias("day"), gap_days.alias("pause"))
        .count()
        .select(inline(array(start_delta, *end_deltas)))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in TRAILING_DAYS))
    )
    day_window = Window.orderBy("day")
    last_visit = F.max(when(col("dau") > 0, col("day"))).over(Window.partitionBy())
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(day_window) for name in TRAILING_DAYS}
        )
        .withColumn(
            "until", least(date_sub(lead("day").over(day_window), 1), last_visit)
        )
        .where(col("day") <= col("until"))
        .select(explode(sequence("day", "until")).alias("day"), *TRAILING_DAYS)
        .withColumn("stickiness_pct", percent("dau", "mau"))
    )


def run_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users."""
    return monthly_active_users(open_shop(spark, data_dir).events)


def run_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of average DAU to MAU for each month."""
    return stickiness(open_shop(spark, data_dir).events)


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, trailing 7-day and trailing 30-day active users for each day."""
    return rolling_active_users(open_shop(spark, data_dir).events)
