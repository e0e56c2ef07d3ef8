"""Tests for channel reports and attribution against hand-computed results.

Labels containing carriage returns are synthetic test data.
"""

from storefront.operators import attribution, channels
from tests.tables import assert_same_rows, rows


def test_formats_roas_and_cpa_labels(make):
    channel_names = ("paid", "pennies", "no_orders", "credited", None)
    events = make.events(
        "channel event_type",
        *((name, "visit") for name in channel_names),
        ("paid\r", "purchase"),
        ("credited", "purchase"),
    )
    orders = make.orders(
        "channel total_amount",
        ("paid", "109.50"),
        ("phone", "5"),
        ("credited", "0.10"),
        (None, "5"),
    )
    spend = make.ad_spend(
        "channel spend_usd",
        ("paid", "10.49"),
        ("pennies", "0.40"),
        ("no_orders", "7"),
        ("credited", "-2.50"),
        (None, "9"),
    )
    free_label = channels.FREE_LABEL
    assert_same_rows(
        rows(
            channels.channel_performance(events, orders, spend),
            "channel",
            "roas",
            "cpa",
        ),
        [
            ("paid", "11.0x", "$10.00"),
            ("pennies", free_label, free_label),
            ("no_orders", None, None),
            ("credited", "0.0x", "$-3.00"),
            (None, free_label, free_label),
        ],
    )


def test_spend_without_revenue_includes_fully_refunded_channels(make):
    orders = make.orders("channel total_amount", ("a", "5"), ("a", "-5"), ("b", "0.01"))
    spend = make.ad_spend(
        "channel spend_usd", ("a", "1"), ("b", "1"), ("c", "0.40"), ("d", "0")
    )
    assert_same_rows(
        channels.spend_without_revenue(orders, spend), [("a", 1.0, 2), ("c", 0.4, 0)]
    )


def test_attribution_window_bounds_are_inclusive(make):
    events = make.events(
        "event_type event_ts channel",
        ("visit", "2023-12-31 23:59:59", "too_old"),
        ("visit", "2024-01-01", "email"),
        ("visit", "2024-01-31", "direct"),
        ("visit", "2024-01-31", "direct\r"),
        ("visit", "2024-01-31", "social"),
        ("visit", "2024-01-31 00:00:01", "too_late"),
    )
    orders = make.orders(
        "order_ts total_amount", ("2024-01-31", "90"), (None, "7"), ("2020-01-01", None)
    )
    assert_same_rows(
        attribution.linear_attribution(events, orders),
        [
            *((name, 1 / 3, 30.0) for name in ("email", "direct", "social")),
            (None, 2.0, 7.0),
        ],
    )
    assert_same_rows(
        attribution.first_last_touch_attribution(events, orders),
        [
            ("too_old", 1, 90.0, 0, 0.0),
            ("social", 0, 0.0, 1, 90.0),
            (None, 2, 7.0, 2, 7.0),
        ],
    )
