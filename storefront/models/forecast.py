"""Daily revenue forecasts per channel from the recent level, with optional trend and seasonality.

Four candidate models are compared: level only, level with a damped trend, level with the channel's
weekly seasonality, and level with both. Each is evaluated with a rolling-origin backtest, and the
best is selected per channel. A more complex model must outperform simpler ones by a margin.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    weekday,
    when,
)

from storefront.functions.calendar import to_date
from storefront.functions.numbers import to_dollars, ratio, total
from storefront.operators.facts import deduplicate_orders
from storefront.operators.skew import all_not_null
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

HORIZON_DAYS = 28
# Moving average window. Spans whole weeks so that weekly seasonality cancels out.
LEVEL_DAYS = 28
# Fraction of each day's growth that carries over to the next day.
TREND_DAMPING = 0.97
# Backtest origins in days before today, and the error penalty per additional model component.
BACKTEST_OFFSET_DAYS = (14, 28, 42, 56)
MARGIN = 0.1


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` for each ``channel`` and ``day`` with an order."""
    valid_orders = orders.where(all_not_null("order_ts", "channel"))
    return (
        deduplicate_orders(valid_orders, "order_ts", "channel", "total_amount")
        .groupBy("channel", to_date("order_ts").alias("day"))
        .agg(count("*").alias("orders"), total("total_amount").alias("revenue"))
    )


def forecast_revenue(
    daily: DataFrame, today: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily ``forecast`` per channel for the ``horizon_days`` days after ``today``.

    Uses only `daily_revenue` rows up to and including ``today``. Missing days after a channel's
    first order count as zero revenue.
    """
    history = daily.select(
        "channel", "day", col("revenue").cast("double"), today.alias("today")
    ).where(col("day") <= col("today"))

    damped_steps = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, "ahead")) / (1 - TREND_DAMPING)
    )
    trended = col("level") + col("slope") * ((col("days") - 1) / 2 + damped_steps)
    weekday_total = aggregate("weekdays", lit(0.0), lambda acc, revenue: acc + revenue)
    seasonality = coalesce(
        ratio(7 * get("weekdays", weekday("day")), weekday_total), lit(1.0)
    )
    actual = when(col("day") <= col("today"), coalesce("revenue", lit(0.0)))
    models = []
    for has_trend, has_seasonality in product((0, 1), repeat=2):
        prediction = (trended if has_trend else col("level")) * (
            seasonality if has_seasonality else 1
        )
        prediction = greatest(prediction, lit(0.0))
        complexity = has_trend + has_seasonality
        error = F.sum(F.abs(prediction - actual)).over(Window.partitionBy("channel"))
        penalized_error = (error * (1 + MARGIN) ** complexity).alias("error")
        models.append(
            struct(
                penalized_error,
                lit(complexity).alias("additions"),
                prediction.alias("guess"),
            )
        )
    return (
        _fit_forecast_components(history)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("day", date_add("origin", "ahead"))
        .join(history.drop("today"), ["channel", "day"], "left")
        .withColumn("forecast", least(*models)["guess"])
        .where(col("origin") == col("today"))
        .select("channel", "day", "forecast")
    )


def _fit_forecast_components(history: DataFrame) -> DataFrame:
    """Estimate each channel's ``level``, ``slope`` and revenue by weekday as of each ``origin``.

    The level is the mean over the last ``days`` days, a window that is shorter for new channels.
    A channel's first day is excluded because it always has an order, which would bias the mean.
    """
    age = datediff("origin", "day")
    days = col("days")
    revenue = col("revenue")
    channel_age = datediff("origin", "first_day")
    recent_revenue = when(age < days, revenue)
    shop_days = least(datediff("origin", "shop_first_day") + 1, lit(LEVEL_DAYS))
    level = coalesce(ratio(total(recent_revenue), days), F.sum(revenue / shop_days))

    # Least-squares slope, shrunk to zero unless its magnitude exceeds twice its standard error.
    sxx = days * (days**2 - 1) / 12
    slope = ratio(total(recent_revenue * ((days - 1) / 2 - age)), sxx)
    residual_ss = greatest(
        total(recent_revenue**2) - days * level**2 - slope**2 * sxx, lit(0.0)
    )
    shrinkage_factor = greatest(
        1 - ratio(4 * residual_ss, slope**2 * sxx * (days - 2)), lit(0.0)
    )

    full_week_revenue = when(
        age < floor(channel_age / 7) * 7, greatest(revenue, lit(0.0))
    )
    weekday_revenue = [
        total(when(weekday("day") == dow, full_week_revenue)) for dow in range(7)
    ]
    origins = array(
        *(date_sub("today", offset) for offset in (0, *BACKTEST_OFFSET_DAYS))
    )
    return (
        history.withColumn("shop_first_day", history.agg(F.min("day")).scalar())
        .withColumn("first_day", F.min("day").over(Window.partitionBy("channel")))
        .withColumn("origin", explode(origins))
        .where(age >= 0)
        .withColumn("days", least(channel_age, lit(LEVEL_DAYS)))
        .groupBy("channel", "today", "origin", "days")
        .agg(
            level.alias("level"),
            coalesce(slope * shrinkage_factor, lit(0.0)).alias("slope"),
            array(*weekday_revenue).alias("weekdays"),
        )
    )


def backtest_revenue_forecast(
    orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Hold out the last ``horizon_days`` days and return their forecast and ``actual`` revenue."""
    daily = checkpoint_to_table(daily_revenue(orders))
    cutoff_date = daily.agg(date_sub(F.max("day"), horizon_days)).scalar()
    return (
        forecast_revenue(daily, cutoff_date, horizon_days)
        .join(daily, ["channel", "day"], "left")
        .select("channel", "day", to_dollars("revenue").alias("actual"), "forecast")
        .fillna(0, ["actual"])
    )


def run_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's daily revenue for the four weeks after the latest order."""
    daily = checkpoint_to_table(daily_revenue(open_shop(spark, data_dir).orders))
    return forecast_revenue(daily, daily.agg(F.max("day")).scalar())


def run_daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each channel's forecast against actual revenue for the last four weeks."""
    return backtest_revenue_forecast(open_shop(spark, data_dir).orders)
