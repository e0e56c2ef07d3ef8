"""Cohort analysis: retention by acquisition month or channel, and lifetime value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    first,
    get,
    lead,
    lit,
    month,
    months_between,
    posexplode,
    replace,
    sequence,
    substr,
    transform,
    when,
)

from storefront.functions.calendar import (
    month_name,
    period_start,
    weeks_since,
    year_month,
)
from storefront.functions.numbers import to_dollars, percent, ratio, total
from storefront.operators.facts import signups, user_orders, visit_dates_by_user, visits
from storefront.sources.shop import open_shop

TRACKED_WEEKS = 12

# The cohorts shown in the retention heatmap, from top to bottom.
HEATMAP_COHORTS = ("January", "February", "March")

_WEEK_COLUMNS = [f"w{week}" for week in range(TRACKED_WEEKS)]


def active_weeks(dates_col: str = "visit_dates", weeks: int = TRACKED_WEEKS) -> Column:
    """Return the distinct week offsets below ``weeks``, from the first date of a sorted array."""
    week_numbers = transform(dates_col, lambda day: weeks_since(day, get(dates_col, 0)))
    return array_distinct(F.filter(week_numbers, lambda week: week < weeks))


def cohort_size(*cohort_cols: str) -> Column:
    """Return the cohort size as its maximum weekly ``active_users``; all are active in week 0."""
    return F.max("active_users").over(Window.partitionBy(*cohort_cols))


def _new_user_visit_dates(
    events: DataFrame, earlier_events: DataFrame | None
) -> DataFrame:
    """Return `visit_dates_by_user` for users with no visit in ``earlier_events``."""
    visit_dates = visit_dates_by_user(events)
    if earlier_events is None:
        return visit_dates
    return visit_dates.join(
        visits(earlier_events).select("user_id").distinct(), "user_id", "left_anti"
    )


def weekly_retention(
    events: DataFrame, earlier_events: DataFrame | None = None
) -> DataFrame:
    """Compute weekly retention by month of first visit, ignoring the year.

    If ``events`` covers a limited period, pass ``earlier_events`` or returning users count as new.
    """
    return (
        _new_user_visit_dates(events, earlier_events)
        .withColumn("week_number", explode(active_weeks()))
        .groupBy(month("first_visit_date").alias("month"), "week_number")
        .agg(
            month_name(F.min("first_visit_date")).alias("cohort_month"),
            count("*").alias("active_users"),
        )
        .withColumn("cohort_size", cohort_size("cohort_month"))
        .select(
            "cohort_month",
            "week_number",
            "active_users",
            "cohort_size",
            percent("active_users", "cohort_size", 1).alias("retention_pct"),
        )
    )


def _heatmap_position(cohorts: Sequence[str]) -> Column:
    return array_position(lit(list(cohorts)), col("cohort_month"))


def cohort_retention_long(
    events: DataFrame, earlier_events: DataFrame | None = None
) -> DataFrame:
    """Return retention for all cohorts, with one row per cohort and tracked week with a visit."""
    return sort_retention_for_chart(weekly_retention(events, earlier_events))


def cohort_retention_wide(
    events: DataFrame, earlier_events: DataFrame | None = None
) -> DataFrame:
    """Return retention for the January to March cohorts, with one column per week."""
    return retention_heatmap(weekly_retention(events, earlier_events))


def sort_retention_for_chart(retention: DataFrame) -> DataFrame:
    return retention.orderBy(
        _heatmap_position(HEATMAP_COHORTS), "cohort_month", "week_number"
    )


def retention_heatmap(
    retention: DataFrame, cohorts: Sequence[str] = HEATMAP_COHORTS
) -> DataFrame:
    """Pivot `weekly_retention` by week for the given cohorts, filling missing weeks with 0."""
    return (
        retention.where(col("cohort_month").isin(*cohorts))
        .groupBy("cohort_month", "cohort_size")
        .pivot("week_number", list(range(TRACKED_WEEKS)))
        .max("retention_pct")
        .toDF("cohort_month", "cohort_size", *_WEEK_COLUMNS)
        .fillna(0)
        .orderBy(_heatmap_position(cohorts))
    )


def unpivot_retention(heatmap: DataFrame) -> DataFrame:
    """Unpivot `cohort_retention_wide` to one row per cohort and week."""
    cells = heatmap.unpivot(
        ["cohort_month", "cohort_size"], _WEEK_COLUMNS, "week", "retention_pct"
    )
    return cells.select(
        "cohort_month",
        substr("week", lit(2)).cast("int").alias("week_number"),
        replace("week", lit("w"), lit("W")).alias("week_label"),
        "cohort_size",
        "retention_pct",
    )


def retention_by_acquisition_channel(
    users: DataFrame, events: DataFrame, earlier_events: DataFrame | None = None
) -> DataFrame:
    """Compute weekly retention by signup channel, counting only each visitor's completed weeks.

    Users are pre-aggregated by channel and first visit date, since all users with the same first
    visit date become eligible at the same time.
    """
    weekly_counts = [
        count_if(array_contains("weeks", week)) for week in range(TRACKED_WEEKS)
    ]
    visit_dates = _new_user_visit_dates(events, earlier_events)
    latest_visit = visit_dates_by_user(events).agg(F.max("last_visit_date")).scalar()
    week_end = date_add("first_visit_date", col("week_number") * 7 + 6)
    return (
        visit_dates.select("user_id", "first_visit_date", active_weeks().alias("weeks"))
        .join(signups(users), "user_id", "left")
        .groupBy("channel", "first_visit_date")
        .agg(count("*").alias("users"), array(*weekly_counts).alias("weekly"))
        .select("*", posexplode("weekly").alias("week_number", "active"))
        .where(week_end <= latest_visit)
        .groupBy("channel", "week_number")
        .agg(
            F.sum("users").alias("eligible_users"),
            F.sum("active").alias("active_users"),
        )
        .withColumn("retention_pct", percent("active_users", "eligible_users"))
    )


def cohort_lifetime_value(orders: DataFrame) -> DataFrame:
    """Return cumulative revenue per buyer for each first-order month and every month since."""
    monthly_totals = (
        user_orders(orders, "total_amount")
        .groupBy("user_id", period_start("order_ts", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("first_month", "month")
        .agg(count("*").alias("buyers"), total("spent").alias("spent"))
    )
    cohort_window = Window.partitionBy("first_month").orderBy("month")
    # Forward-fill from each month with orders through the empty months that follow it.
    fill_end_month = coalesce(
        add_months(lead("month").over(cohort_window), -1), "latest_month"
    )

    def get_cohort_age(month_col: str) -> Column:
        return months_between(month_col, "first_month").cast("int")

    def zero_if_gap_month(col_name: str) -> Column:
        return when(
            col("month_number") == get_cohort_age("month"), col(col_name)
        ).otherwise(0)

    return (
        monthly_totals.withColumn(
            "latest_month", F.max("month").over(Window.partitionBy())
        )
        .withColumns(
            {
                "until": fill_end_month,
                "cohort_size": first("buyers").over(cohort_window),
                "spent_to_date": F.sum("spent").over(cohort_window),
            }
        )
        .withColumn(
            "month_number",
            explode(sequence(get_cohort_age("month"), get_cohort_age("until"))),
        )
        .select(
            year_month("first_month").alias("cohort"),
            "month_number",
            "cohort_size",
            zero_if_gap_month("buyers").alias("active_buyers"),
            to_dollars(zero_if_gap_month("spent")).alias("revenue"),
            ratio("spent_to_date", "cohort_size").alias("ltv"),
        )
    )


def run_cohort_retention_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve-week retention heatmap of the January to March cohorts."""
    shop = open_shop(spark, data_dir)
    return cohort_retention_wide(shop.events, shop.earlier_events)


def run_cohort_retention_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for all cohorts in long format, for a line chart."""
    shop = open_shop(spark, data_dir)
    return cohort_retention_long(shop.events, shop.earlier_events)


def run_retention_by_acquisition_channel(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report weekly retention by signup channel."""
    shop = open_shop(spark, data_dir)
    return retention_by_acquisition_channel(
        shop.users, shop.events, shop.earlier_events
    )


def run_cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative revenue per buyer by cohort and cohort age."""
    return cohort_lifetime_value(open_shop(spark, data_dir).orders)
