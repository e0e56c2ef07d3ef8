"""Small test cases with results calculated by hand, independently of the SQL definitions."""

from datetime import timedelta

from storefront.operators import (
    audiences,
    buyers,
    channels,
    funnel,
    journeys,
    revenue,
    sessions,
)
from storefront.schema import EVENTS, ORDERS, SESSIONS, USERS
from storefront.sources.shop import Shop
from tests.tables import assert_same_rows, parse_timestamp, parse_date, rows


def create_visits_df(make, **days_by_user):
    """Create visit events for each user at the given day offsets from 2024-01-01."""
    visits = (
        (user, "visit", parse_timestamp("2024-01-01 23:00") + timedelta(day))
        for user, days in days_by_user.items()
        for day in days
    )
    return make.events("user_id event_type event_ts", *visits)


def test_second_order_curve(make):
    orders = make.orders(
        "user_id order_ts",
        *[("quick", "2024-01-01"), ("quick", "2024-01-04")],
        *[("slow", "2024-01-01"), ("slow", "2024-01-16")],
        *[("same day", "2024-01-01 08:00"), ("same day", "2024-01-01 09:00")],
        ("too recent", "2024-01-29"),
    )
    # One of four buyers reorders in week 0, then one of the two still at risk: 1 - 3/4 * 1/2.
    assert_same_rows(
        buyers.second_order_curve(orders),
        [(0, 4, 1, 25.0), (2, 2, 1, 62.5), (4, 1, 0, 62.5)],
    )


def test_signup_activation(make):
    users = make.users(
        "user_id signup_date channel",
        *(
            (user, "2024-01-01", "email")
            for user in ("day 30", "day 31", "before", "never")
        ),
        ("day 30", "2024-01-20", "again"),
        ("too recent", "2024-01-03", "email"),
    )
    orders = make.orders(
        "user_id order_ts",
        ("day 30", "2024-01-31 23:59"),
        ("day 31", "2024-02-01"),
        ("before", "2023-12-31"),
        ("too recent", "2024-01-04"),
    )
    assert rows(buyers.signup_activation(users, orders)) == [
        ("2024-01", "email", 4, 1, 25.0)
    ]


def test_reengagement_audience(make):
    events = create_visits_df(
        make, keen=[0, 6, 7, 13, 27, 28], gone=[0], not_yet_due=[1]
    )
    first_visit = parse_date("2024-01-01")
    send_date = parse_date("2024-01-29")
    assert_same_rows(
        audiences.reengagement_audience(events),
        [
            ("keen", first_visit, send_date, 2, parse_date("2024-01-28")),
            ("gone", first_visit, send_date, 0, first_visit),
        ],
    )


def test_post_purchase_audience(make):
    orders = make.orders(
        "order_id user_id order_ts",
        *[("1", "once", "2024-01-01 23:00")] * 2,
        ("2", "undated", None),
        *[("3", "twice", "2024-01-05"), ("4", "twice", "2024-01-11 01:00")],
    )
    items = make.order_items(
        "item_id order_id category unit_price quantity",
        *[("a", "1", "toys", "6", 1)] * 2,
        *[
            ("b", "1", "books\r", "2", 2),
            ("c", "1", "books", "2", 1),
            ("d", "1", None, "99", 1),
        ],
    )
    audience_df = audiences.post_purchase_audience(orders, items)
    assert_same_rows(
        rows(audience_df, "user_id", "days_since_order", "top_category"),
        [("once", 10, "books"), ("undated", None, None)],
    )


def test_loyal_core_audience(make):
    weekly_offsets = [7 * week for week in range(9)]
    events = create_visits_df(
        make,
        loyal=[*weekly_offsets, 90],
        frugal=weekly_offsets,
        lapsed=[*weekly_offsets[:8], 63],
    )
    orders = make.orders(
        "order_id user_id order_ts total_amount",
        *[("1", "loyal", None, "7.50")] * 2,
        ("2", "loyal", "2024-01-01", None),
    )
    assert_same_rows(
        audiences.loyal_core_audience(events, orders),
        [
            ("loyal", parse_date("2024-01-01"), parse_date("2024-03-31"), 2, 7.5),
            ("frugal", parse_date("2024-01-01"), parse_date("2024-02-26"), 0, 0.0),
        ],
    )


def test_time_to_purchase(make):
    noon = parse_timestamp("2024-01-01 12:00")
    delays = {"a": [0], "b": [10.9, 50], "c": [-5, 20], "d": [1000], "e": [-5]}
    events = make.events(
        "user_id event_type channel event_ts",
        *((user, "visit", "email", noon) for user in delays),
        *(
            (u, "purchase", "x", noon + timedelta(seconds=s))
            for u in delays
            for s in delays[u]
        ),
        *[("a", "visit", "social", noon), ("f", "visit", None, noon)],
    )
    assert_same_rows(
        journeys.time_to_purchase(events),
        [("email", 5, 4, 257.5, 10, 1000), (None, 1, 0, None, None, None)],
    )


def test_channel_ranking(make):
    events = make.events(
        "channel user_id event_type",
        *[("ads", "a", "visit"), ("ads", "b", "visit"), ("ads", "a", "purchase")],
        *[("mail", "c", "visit"), ("mail", "c", "purchase")],
        *[("free", "d", "visit"), ("free", "d", "purchase")],
    )
    orders = make.orders(
        "channel total_amount", ("ads", "39.50"), ("mail", "15"), ("free", "9")
    )
    spend = make.ad_spend(
        "channel spend_usd",
        ("ads", "10.49"),
        ("mail", "5"),
        ("free", "0.49"),
        ("radio", "8"),
    )
    assert_same_rows(
        channels.channel_ranking(events, orders, spend),
        [
            ("ads", 4.0, 10.0, 50.0, 1, 2, 3, True),
            ("mail", 3.0, 5.0, 100.0, 2, 1, 1, False),
            ("free", None, None, 100.0, None, None, 1, None),
            ("radio", 0.0, None, None, 3, None, None, False),
        ],
    )


def test_mobile_gap_uplift(make):
    events = make.events(
        "device_type user_id event_type",
        *(("mobile", user, "visit") for user in "abcd"),
        *(("desktop", user, "visit") for user in "ae"),
        *[("mobile", "b", "purchase"), ("desktop", "e", "purchase")],
    )
    orders = make.orders(
        "device_type total_amount",
        ("mobile", "30"),
        ("mobile", "50"),
        ("desktop", "999"),
    )
    # Uplift = half the 0.25 conversion rate gap * 4 mobile visitors * $40 average order value.
    assert rows(funnel.mobile_gap_uplift(events, orders)) == [
        ("2024-Q1", 4, 0.25, 0.5, 40.0, 20.0)
    ]


def test_coupon_code_performance(make):
    orders = make.orders(
        "user_id order_ts coupon_used coupon_code total_amount",
        *[
            ("back", "2024-01-01", 1, "HI\r", "10"),
            ("back", "2024-01-02", 0, "HI", "99"),
        ],
        *[("tied", "2024-01-01", 1, "HI", "5"), ("tied", "2024-01-01", 1, "VIP", None)],
        *[("old", "2024-01-01", 1, "", "99"), ("old", "2024-01-02", 1, "VIP", "7")],
    )
    assert_same_rows(
        revenue.coupon_code_performance(orders),
        [("HI", 2, 15.0, 2, 1), ("VIP", 2, 7.0, 1, 0)],
    )


def test_session_conversion(make):
    sessions_df = make.sessions(
        "session_id duration_sec",
        *[("bounce", 10), ("bounce", 30), ("bought", 90), ("empty", -1), ("two", None)],
    )
    events = make.events(
        "session_id event_id event_type",
        *[("bounce", "1", "visit")] * 2,
        *[("bought", "2", "purchase"), ("two", "3", "visit"), ("two", "4", "search")],
    )
    assert rows(sessions.session_conversion(sessions_df, events)) == [
        ("x", "x", 4, 2, 1, 25.0, 60.0)
    ]


def test_stage_transitions(make):
    events = make.events(
        "session_id event_id event_type event_ts received_ts",
        ("s", "2", "search", "2024-01-01 10:00", "2024-01-02"),
        ("s", "1", "visit", "2024-01-01 10:00", "2024-01-02"),
        ("s", "0", "search", "2024-01-01 11:00", "2024-01-02"),
        ("s", "0", "purchase", "2024-01-01 11:00", "2024-01-03"),
        *(("t", event_id, "visit", "2024-01-01", "2024-01-02") for event_id in "345"),
    )
    assert_same_rows(
        sessions.stage_transitions(events),
        [
            *[
                ("visit", "search", 1, 25.0),
                ("visit", "visit", 2, 50.0),
                ("visit", None, 1, 25.0),
            ],
            *[("search", "search", 1, 50.0), ("search", None, 1, 50.0)],
        ],
    )


def test_customer_profiles(make):
    tables = {
        USERS: make.users(
            "user_id signup_date channel",
            *[
                ("u", "2024-01-02", "ads"),
                ("u", "2024-01-01", "mail\r"),
                ("idle", None, None),
            ],
        ),
        SESSIONS: make.sessions(
            "user_id session_id", ("u", "s"), ("u", "s"), ("u", "t")
        ),
        EVENTS: make.events(
            "user_id event_id event_type event_ts",
            *[("u", "1", "add_to_cart", "2024-01-03")] * 2,
            *[
                ("u", "2", "search", "2024-01-04"),
                ("stranger", "3", "purchase", "2024-01-05"),
            ],
        ),
        ORDERS: make.orders(
            "user_id order_id total_amount",
            ("u", "o", "8"),
            ("u", "o", "8"),
            ("u", "p", None),
        ),
    }
    assert_same_rows(
        buyers.customer_profiles(Shop(tables.get)),
        [
            (
                "u",
                parse_date("2024-01-01"),
                "mail",
                2,
                2,
                parse_timestamp("2024-01-04"),
                3,
                2,
                8.0,
            ),
            ("idle", None, None, 0, 0, None, 0, 0, 0.0),
        ],
    )
