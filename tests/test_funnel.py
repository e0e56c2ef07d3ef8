"""Test funnel reports against hand-calculated results. The corrupt labels are synthetic."""

import re

from storefront.operators import funnel
from tests.tables import assert_same_rows, rows


def test_funnel_skips_empty_stages_and_allows_rates_above_100_percent(make):
    events = make.events(
        "user_id event_type",
        ("a", "visit"),
        ("a", "visit\r"),
        ("b", "visit"),
        ("c", "VISIT"),
        *((user, "add_to_cart") for user in "abc"),
        (None, "checkout_start"),
        ("a", "purchase"),
    )
    assert rows(funnel.funnel(events)) == [
        ("visit", 2, None, 100.0),
        ("add_to_cart", 3, 150.0, 150.0),
        ("checkout_start", 0, 0.0, 0.0),
        ("purchase", 1, None, 50.0),
    ]
    assert rows(funnel.funnel_dropoff(events)) == [
        ("visit", "add_to_cart", -1, -50.0, False),
        ("add_to_cart", "checkout_start", 3, 100.0, True),
        ("checkout_start", "purchase", -1, None, False),
    ]


def test_funnel_supports_custom_stages(make):
    events = make.events(
        "user_id event_type", ("a", "search"), ("b", "search"), ("a", "purchase")
    )
    assert rows(funnel.funnel(events, ["banner", "search", "purchase"])) == [
        ("search", 2, None, None),
        ("purchase", 1, 50.0, None),
    ]


def test_cart_abandonment_subtracts_counts_and_strict_variant_tracks_users(make):
    events = make.events(
        "user_id event_type device_type",
        ("a", "add_to_cart", "mobile"),
        ("b", "add_to_cart", "mobile"),
        *((user, "purchase", None) for user in "bcd"),
    )
    assert rows(funnel.cart_abandonment(events)) == [(2, 3, -1, -50.0)]
    assert rows(funnel.strict_cart_abandonment(events)) == [
        ("mobile", 2, 0, 1, 1, 50.0)
    ]


def test_funnel_by_includes_devices_with_only_non_funnel_events(make):
    events = make.events("event_type device_type", ("search", "watch"), ("visit", None))
    assert_same_rows(
        funnel.funnel_by(events, "device_type"),
        [("watch", 0, 0, None, None), (None, 1, 0, 0.0, None)],
    )


def test_ordered_funnel_counts_timestamp_ties_but_not_out_of_order_steps(make):
    events = make.events(
        "user_id event_type event_ts",
        ("tied", "add_to_cart", "2024-01-01 10:00"),
        ("tied", "product_view", "2024-01-01 10:00"),
        ("tied", "visit", "2024-01-01 10:00"),
        ("early", "product_view", "2024-01-01 10:00:59.999999"),
        ("early", "visit", "2024-01-01 10:01"),
        ("slow", "visit", "2023-01-01"),
        ("slow", "add_to_cart", "2023-02-01"),
        ("slow", "product_view", "2023-03-01"),
    )
    assert rows(funnel.ordered_funnel(events), "users") == [
        (3,),
        (2,),
        (1,),
        (0,),
        (0,),
    ]


def test_cube_subtotals_count_distinct_users(make):
    events = make.events("event_type channel", ("visit", "email"), ("visit", None))
    cube_df = funnel.funnel_cube(events).where("rolled_up in (5, 7)")
    assert_same_rows(
        rows(cube_df, "rolled_up", "channel", "visitors"),
        [(5, "email", 1), (5, None, 1), (7, None, 1)],
    )


def test_cube_partition_count_scales_with_event_count(spark, make, capsys):
    def get_partition_count(event_count: int) -> int:
        users = spark.range(event_count).selectExpr("cast(id as string) as user_id")
        visit = make.events("event_type", ("visit",)).drop("user_id")
        funnel.funnel_cube(users.crossJoin(visit)).explain()
        return int(
            re.search(
                r"hashpartitioning\(user_id#\d+, (\d+)\)", capsys.readouterr().out
            )[1]
        )

    baseline_count = spark.sparkContext.defaultParallelism * 250_000
    assert get_partition_count(4 * baseline_count) > 3 * get_partition_count(
        baseline_count
    )
