"""Test engagement, revenue and cohort reports against hand-calculated results."""

from storefront.operators import cohorts, engagement, revenue
from tests.tables import assert_same_rows, parse_date, rows


def visits(make, *user_timestamps):
    return make.events(
        "event_type user_id event_ts", *(("visit", *pair) for pair in user_timestamps)
    )


def test_same_month_in_different_years_is_split_for_mau_but_merged_for_cohorts(make):
    events = visits(make, ("a", "2023-01-05"), ("b", "2024-01-05"))
    assert rows(engagement.monthly_active_users(events)) == [
        ("2023-01", "January", 1),
        ("2024-01", "January", 1),
    ]
    assert rows(cohorts.cohort_retention_long(events)) == [("January", 0, 2, 2, 100.0)]


def test_average_dau_ignores_days_without_visits(make):
    events = visits(
        make, ("a", "2024-01-01"), ("a", "2024-01-31"), ("b", "2024-01-31 23:59")
    )
    assert rows(engagement.stickiness(events)) == [("2024-01", 2, 2, 2, 75.0)]


def test_rolling_active_users_includes_days_without_visits(make):
    events = visits(make, ("a", "2024-01-01"), ("a", "2024-01-02"), ("b", "2024-02-10"))
    metrics_by_day = {
        day: tuple(metrics)
        for day, *metrics in rows(engagement.rolling_active_users(events))
    }
    assert len(metrics_by_day) == 41
    assert metrics_by_day[parse_date("2024-01-08")] == (0, 1, 1, 0.0)
    assert (
        metrics_by_day[parse_date("2024-01-09")]
        == metrics_by_day[parse_date("2024-01-31")]
        == (0, 0, 1, 0.0)
    )
    assert metrics_by_day[parse_date("2024-02-01")] == (0, 0, 0, None)


def test_cohort_weeks_use_calendar_days_and_heatmap_includes_empty_weeks(make):
    events = visits(
        make,
        ("a", "2024-02-01 23:59"),
        ("a", "2024-02-08 00:01"),
        ("a", "2024-04-25"),
        ("b", "2024-02-20"),
        ("c", "2024-07-01"),
    )
    assert rows(cohorts.cohort_retention_wide(events)) == [
        ("February", 2, 100, 50, *[0] * 10)
    ]
    assert rows(
        cohorts.cohort_retention_long(events), "cohort_month", "week_number"
    ) == [
        ("July", 0),
        ("February", 0),
        ("February", 1),
    ]


def test_weekly_revenue_splits_weeks_at_year_boundary(make):
    order_dates = ("2020-12-31", "2021-01-01", "2024-12-30", "2025-01-01")
    weekly_df = revenue.weekly_revenue(
        make.orders("order_ts", *((day,) for day in order_dates))
    )
    assert rows(weekly_df, "year", "week_num", "week_start") == [
        (2020, 53, parse_date("2020-12-28")),
        (2021, 0, parse_date("2020-12-28")),
        (2024, 53, parse_date("2024-12-30")),
        (2025, 1, parse_date("2024-12-30")),
    ]


def test_revenue_summary_deduplicates_orders_and_rounds_half_cents_up(make):
    orders = make.orders(
        "order_id total_amount coupon_used",
        ("1", "1.00", 1),
        ("1", "1.00", 1),
        ("2", "1.01", None),
        ("3", None, 0),
    )
    assert rows(revenue.revenue_summary(orders)) == [
        (3, 2.01, 1.01, 1.0, 1.01, 1, 33.3)
    ]


def test_lifetime_value_carries_forward_through_months_without_orders(make):
    orders = make.orders(
        "user_id order_ts total_amount",
        ("a", "2023-11-30", "10"),
        ("b", "2023-11-01", None),
        ("a", "2024-01-01", "4"),
        ("c", "2024-02-29", "1"),
    )
    assert_same_rows(
        cohorts.cohort_lifetime_value(orders),
        [
            ("2023-11", 0, 2, 2, 10.0, 5.0),
            ("2023-11", 1, 2, 0, 0.0, 5.0),
            ("2023-11", 2, 2, 1, 4.0, 7.0),
            ("2023-11", 3, 2, 0, 0.0, 7.0),
            ("2024-02", 0, 1, 1, 1.0, 1.0),
        ],
    )
