"""The stages of the purchase funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, element_at, lit, when

# Funnel event types, in stage order.
VISIT = "visit"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT_START = "checkout_start"
PURCHASE = "purchase"
STAGES = (VISIT, PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_START, PURCHASE)

# Report column name for each stage's user count.
STAGE_USER_COLUMNS = {
    VISIT: "visitors",
    PRODUCT_VIEW: "viewers",
    ADD_TO_CART: "atc_users",
    CHECKOUT_START: "checkout_users",
    PURCHASE: "purchasers",
}


def is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def stage_number(stages: Sequence[str] = STAGES) -> Column:
    """Return the 1-based position of the event type in ``stages``, or 0 for any other type."""
    return coalesce(
        *(when(is_event_type(stage), number) for number, stage in enumerate(stages, 1)),
        lit(0),
    )


def stage_name(number: Column) -> Column:
    return element_at(lit(list(STAGES)), number)
