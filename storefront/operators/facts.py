"""Cleaned and deduplicated views of the raw tables, used as inputs to the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    element_at,
    lit,
    sort_array,
)

from storefront.functions.calendar import to_date
from storefront.functions.numbers import ratio
from storefront.functions.stages import VISIT
from storefront.functions.text import clean_labels, has_carriage_return
from storefront.operators.skew import all_not_null, get_first_per_key
from storefront.schema import EVENTS, ORDER_ITEMS, ORDERS, USERS

ORDER_MEASURES = ("orders", "priced_orders", "revenue")


def clean_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events with cleaned labels, filtered to ``event_types`` if any are given."""
    if not event_types:
        return clean_labels(events, EVENTS)
    matches_type = col("event_type").isin(*event_types)
    # Filter on the raw value first so that predicate pushdown can skip Parquet row groups.
    candidates = events.where(matches_type | has_carriage_return("event_type"))
    return clean_labels(candidates, EVENTS).where(matches_type)


def user_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Apply `clean_events` to events with a non-null ``user_id`` and ``event_ts``."""
    return clean_events(events.where(all_not_null("user_id", "event_ts")), *event_types)


def earliest_copies(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, keeping the earliest received record."""
    return get_first_per_key(events, ["event_id"], ["received_ts"])


def visits(events: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``day`` of every visit."""
    return user_events(events, VISIT).select(
        "user_id", to_date("event_ts").alias("day")
    )


def visit_dates_by_user(events: DataFrame) -> DataFrame:
    """Return one row per visitor with sorted ``visit_dates`` and the first and last visit date.

    Partial aggregation deduplicates dates before the shuffle, and even the most active user has
    at most one entry per day.
    """
    return (
        visits(events)
        .groupBy("user_id")
        .agg(sort_array(collect_set("day")).alias("visit_dates"))
        .withColumns(
            {
                "first_visit_date": element_at("visit_dates", 1),
                "last_visit_date": element_at("visit_dates", -1),
            }
        )
    )


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order with ``order_id`` and the given columns.

    Rows that share an ID are assumed to be duplicates.
    """
    return clean_labels(orders.select("order_id", *columns), ORDERS).distinct()


def order_measures(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders and add the ``ORDER_MEASURES`` columns.

    The measures are additive, so reports that use them can also be built from stored subtotals.
    """
    amount = col("total_amount")
    return deduplicate_orders(orders, "total_amount", *columns).withColumns(
        {
            "orders": lit(1),
            "priced_orders": amount.isNotNull().cast("int"),
            "revenue": amount,
        }
    )


def mean_order_value() -> Column:
    """Return an aggregate expression for average order value over `order_measures` rows."""
    return ratio(F.sum("revenue"), F.sum("priced_orders"), 2)


def user_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders with a non-null ``user_id`` and ``order_ts``, including both columns."""
    valid_orders = orders.where(all_not_null("user_id", "order_ts"))
    return deduplicate_orders(valid_orders, "user_id", "order_ts", *columns)


def deduplicate_order_items(items: DataFrame, *columns: str) -> DataFrame:
    """Return distinct line items with price, quantity, ``line_total`` and the given columns."""
    line_items = items.select("item_id", "order_id", "unit_price", "quantity", *columns)
    return (
        clean_labels(line_items, ORDER_ITEMS)
        .distinct()
        .withColumn("line_total", col("quantity") * col("unit_price"))
    )


def signups(users: DataFrame) -> DataFrame:
    """Return one row per user with the date and channel of their earliest signup."""
    return get_first_per_key(
        clean_labels(users.select("user_id", "signup_date", "channel"), USERS),
        ["user_id"],
        [asc_nulls_last("signup_date"), asc_nulls_last("channel")],
    )
