"""Tests for buyer, session and cart reports against hand-computed results.

Labels containing carriage returns are synthetic test data.
"""

from storefront.operators import buyers, journeys, sessions
from tests.tables import assert_same_rows, parse_timestamp, rows


def test_buyer_segment_boundaries(make):
    order_rows = [(f"u{count}",) for count in (1, 2, 3, 5, 6) for _ in range(count)]
    orders = make.orders("user_id", *order_rows, (None,))
    assert rows(buyers.buyer_segments(orders)) == [
        ("6+ orders (VIP)", 1, 20.0, 60.0),
        ("3-5 orders", 2, 40.0, 40.0),
        ("2 orders", 1, 20.0, 20.0),
        ("1 order (One-time buyer)", 1, 20.0, 10.0),
    ]


def test_new_buyer_also_counts_as_returning_only_with_strictly_later_order(make):
    orders = make.orders(
        "user_id order_ts",
        ("both", "2024-01-01 10:00:00"),
        ("both", "2024-01-01 10:00:01"),
        ("tied", "2024-01-02"),
        ("tied", "2024-01-02"),
    )
    assert rows(buyers.new_vs_returning_buyers(orders)) == [
        ("2024-01", "January", 2, 2, 1)
    ]


def test_tied_values_get_equal_rfm_scores(make):
    amounts = ("-1", "5", "5", "5", "9")
    orders = make.orders("user_id total_amount", *zip("abcde", amounts))
    assert_same_rows(
        rows(buyers.rfm_scores(orders), "user_id", "f_score", "m_score"),
        [("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("d", 1, 2), ("e", 1, 5)],
    )


def test_session_continues_at_exact_timeout_and_across_midnight(make):
    events = make.events(
        "event_ts channel",
        ("2024-01-01 23:45:00", None),
        ("2024-01-02 00:15:00", "email"),
        ("2024-01-02 00:45:00.000001", "direct\r"),
    )
    assert_same_rows(
        rows(sessions.sessionize(events), "duration_sec", "events", "channel"),
        [(1800, 2, None), (0, 1, "direct")],
    )


def test_cart_is_abandoned_only_after_one_hour_of_inactivity(make):
    events = make.events(
        "user_id event_type event_ts",
        ("in_time", "add_to_cart", "2024-01-01 10:00"),
        ("in_time", "purchase", "2024-01-01 11:00"),
        ("next_day", "add_to_cart", "2024-01-01 09:30"),
        ("next_day", "add_to_cart", "2024-01-01 10:30"),
        ("next_day", "purchase", "2024-01-02 10:30"),
        ("just_due", "add_to_cart", "2024-01-02 09:30"),
        ("too_new", "add_to_cart", "2024-01-02 09:30:01"),
    )
    assert_same_rows(
        journeys.abandoned_cart_recovery(events),
        [
            (
                "next_day",
                parse_timestamp("2024-01-01 10:30"),
                parse_timestamp("2024-01-02 10:30"),
                "within_24h",
            ),
            ("just_due", parse_timestamp("2024-01-02 09:30"), None, "never"),
        ],
    )
