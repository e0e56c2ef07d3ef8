"""Tests for label normalization, using synthetic spelling variants."""

import pytest

from storefront.operators import skew, spellings
from storefront.operators.channels import channel_performance
from storefront.schema import AD_SPEND, EVENTS, ORDERS
from storefront.sources.shop import Shop
from tests.tables import assert_same_rows, rows


def test_matching_ignores_case_and_accents_but_not_whitespace_or_punctuation(make):
    variants = {
        "email": "email",
        "email\r": "email",
        "ÉMAIL": "email",
        "émail": "email",
    }
    variants |= {"straße": "STRASSE", "STRASSE": "STRASSE", "søk": "sok", "sok": "sok"}
    distinct_labels = (" email", "email ", "email\t", "e-mail", "e_mail", "")
    events = make.events(
        "channel", *((label,) for label in (*variants, *distinct_labels, None))
    )
    actual = spellings.spelling_variants(Shop(lambda _: events), [EVENTS])
    expected = {label.strip("\r"): canonical for label, canonical in variants.items()}
    expected |= {label: label for label in distinct_labels}
    assert (
        dict(rows(actual.where("column_name = 'channel'"), "spelling", "canonical"))
        == expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_canonical_spelling_is_consistent_across_tables(
    make, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    tables = {
        EVENTS: make.events(
            "user_id event_type channel",
            ("a", "visit", "email"),
            ("b", "visit", "email\r"),
            ("c", "VISIT", "Émail"),
            ("d", None, None),
        ),
        ORDERS: make.orders("channel total_amount", ("EMAIL", "80")),
        AD_SPEND: make.ad_spend("channel spend_usd", ("Email", "10")),
    }
    shop = spellings.with_canonical_spellings(Shop(tables.get), list(tables))
    report = channel_performance(shop.events, shop.orders, shop.ad_spend)
    assert_same_rows(
        rows(report, "channel", "visitors", "revenue", "ad_spend"),
        [("email", 3, 80.0, 10.0), (None, 0, None, 0.0)],
    )


def test_funnel_stages_are_counted_regardless_of_most_frequent_spelling(spark, make):
    types = ("VISIT", "VISIT", "visit", "purchase", "PURCHASE")
    tables = {
        EVENTS: make.events(
            "user_id event_type channel", *zip("abcab", types, ["Mail"] * 5)
        ),
        ORDERS: make.orders("channel", *[("mail",)] * 9),
        AD_SPEND: make.ad_spend("channel"),
    }
    report = spellings.run_case_blind_channel_performance(spark, Shop(tables.get))
    assert rows(report, "channel", "visitors", "purchasers", "revenue") == [
        ("Mail", 3, 2, 90.0)
    ]
