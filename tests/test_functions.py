from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql.functions import col

from storefront.functions.calendar import hour_start, seconds_between, week_in_year
from storefront.functions.numbers import exact_ratio, percent, ratio
from storefront.functions.text import clean_label
from tests.tables import parse_timestamp, rows


def round_half_away_from_zero(value: Fraction, decimals: int) -> Decimal:
    unscaled = floor(abs(value) * 10**decimals + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-decimals)


def test_exact_ratio_rounds_half_away_from_zero(make):
    pairs = [(a, b) for a in range(-60, 61) for b in range(-16, 41) if b]
    df = make.plain(a=[a for a, _ in pairs], b=[b for _, b in pairs])
    result_df = df.select(*(exact_ratio("a", "b", decimals) for decimals in range(3)))
    assert rows(result_df) == [
        tuple(round_half_away_from_zero(Fraction(*p), d) for d in range(3))
        for p in pairs
    ]


def test_percent_rounds_down_just_below_half_for_large_values(make):
    df = make.plain(part=[5 * 10**11 - 1, 5 * 10**11], whole=[10**15, 10**15])
    assert rows(df.select(percent("part", "whole", 1))) == [(0.0,), (0.1,)]


def test_ratio_is_null_for_zero_divisor_or_null_input(make):
    df = make.plain(a=[1, 0, None, 1], b=[0, 0, 1, None])
    assert rows(df.select(ratio("a", "b", 1), ratio("a", "b"))) == [(None, None)] * 4


def test_clean_label_only_changes_values_with_carriage_returns(make):
    # Synthetic labels, deliberately corrupted for this test.
    cases = {" a \r": "a", "a\rb\r\r": "ab", "\r": "", "\ta\t\r ": "\ta\t"}
    cases |= {" a ": " a ", None: None}
    df = make.plain(label=list(cases))
    assert rows(df.select(clean_label("label"))) == [
        (value,) for value in cases.values()
    ]


def test_week_in_year_clamps_iso_week_to_calendar_year(make):
    def expected_week(day: date) -> int:
        iso_year, iso_week, _ = day.isocalendar()
        return iso_week if iso_year == day.year else 0 if iso_year < day.year else 53

    days = [date(1999, 12, 1) + timedelta(offset) for offset in range(29 * 366)]
    assert rows(make.plain(day=days).select(week_in_year("day"))) == [
        (expected_week(d),) for d in days
    ]


def test_seconds_between_rounds_down_and_ignores_dst(make):
    end_times = [
        "2021-03-13 23:59:58.5",
        "2021-03-13 23:59:58",
        "2021-03-14 01:59:59.9",
    ]
    df = make.plain(
        start=[parse_timestamp("2021-03-13 23:59:59")] * 3,
        end=list(map(parse_timestamp, end_times)),
    )
    assert rows(df.select(seconds_between("start", "end"))) == [(-1,), (-1,), (7200,)]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(make):
    df = make.events(
        "event_ts", ("2021-03-14 00:59:59.999999",), ("1969-12-31 23:59:59.5",)
    )
    result_df = df.select(hour_start(col("event_ts")).cast("string"))
    assert rows(result_df) == [("2021-03-14 00:00:00",), ("1969-12-31 23:00:00",)]
