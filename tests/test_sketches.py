"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

import pytest

from storefront.operators import sketches
from storefront.plans.derived_tables import run_approx_active_users
from tests.tables import assert_close_counts, rows, sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_funnel_by_channel(spark, data_dir):
    exact = sql(
        data_dir,
        """SELECT channel, event_type, count(DISTINCT user_id)
        FROM stage_events WHERE user_id IS NOT NULL GROUP BY ALL""",
    )
    assert_close_counts(
        sketches.run_approx_funnel_by_channel(spark, data_dir), exact.fetchall()
    )


def test_active_users(spark, data_dir):
    exact = sql(
        data_dir,
        """SELECT grain, date_trunc(grain, visit_date)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM visit_days)
        GROUP BY ALL""",
    )
    assert_close_counts(run_approx_active_users(spark, data_dir), exact.fetchall())


def test_order_value_percentiles(spark, data_dir):
    query = """SELECT channel, list(total_amount)
        FROM clean_orders WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(sql(data_dir, query).fetchall())
    approx = rows(sketches.run_approx_order_value_percentiles(spark, data_dir))
    assert {row[:2] for row in approx} == {
        (c, p) for c in amounts for p in (25, 50, 75, 90, 99)
    }
    for channel, percentile, order_count, amount in approx:
        values = amounts[channel]
        assert order_count == len(values) and amount in values
        assert (
            100 * sum(value <= amount for value in values)
            >= (percentile - 0.5) * order_count
        )
        assert (
            100 * sum(value < amount for value in values)
            <= (percentile + 0.5) * order_count
        )


def test_heavy_users(spark, data_dir):
    query = """SELECT strftime(event_ts, '%Y-%m') AS month, user_id, count(*),
            (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM user_events GROUP BY month, user_id"""
    approx = {
        row[:2]: row[2:]
        for row in rows(sketches.run_approx_heavy_users(spark, data_dir))
    }
    assert approx
    for month, user, user_events, total_events in sql(data_dir, query).fetchall():
        if (month, user) in approx:
            assert user_events >= 0.005 * total_events
            assert approx.pop((month, user)) == (
                total_events,
                pytest.approx(user_events, abs=max(1, 0.002 * total_events)),
            )
        else:
            assert user_events < 0.01 * total_events
    assert not approx
