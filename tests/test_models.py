"""Tests for the attribution, clustering, forecast, budget and recommendation models."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from storefront.models import clusters, forecast, markov, recommendations, spend
from storefront.schema import EVENTS, ORDERS
from storefront.sources.shop import Shop, open_shop
from tests.tables import assert_same_rows, rows, sql, write_tables


def reference_removal_effects(data_dir: str) -> list[tuple]:
    query = """
        WITH bought AS (
            SELECT user_id, min(event_ts) AS bought_ts
            FROM user_events WHERE event_type = 'purchase' GROUP BY user_id)
        SELECT list(channel ORDER BY event_ts, channel), bought_ts IS NOT NULL
        FROM (SELECT DISTINCT user_id, event_ts, channel FROM user_events
            WHERE event_type = 'visit' AND channel IS NOT NULL)
        LEFT JOIN bought USING (user_id)
        WHERE bought_ts IS NULL OR event_ts <= bought_ts GROUP BY user_id, bought_ts"""
    journeys = sql(data_dir, query).fetchall()
    start, conversion, dropoff = range(3)
    state = {
        name: 3 + i
        for i, name in enumerate({name for path, _ in journeys for name in path})
    }
    counts = np.zeros((3 + len(state),) * 2)
    for path, converted in journeys:
        for step in pairwise(
            [start, *map(state.get, path), conversion if converted else dropoff]
        ):
            counts[step] += 1

    def conversion_prob(removed_state: int) -> float:
        transitions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transitions[removed_state], transitions[conversion, conversion] = 0, 1
        state_probs = np.eye(len(transitions))[start]
        while state_probs[[start, *state.values()]].sum() > 1e-15:
            state_probs = state_probs @ transitions
        return state_probs[conversion]

    effects = {
        name: float(1 - conversion_prob(i) / conversion_prob(dropoff))
        for name, i in state.items()
    }
    scale = sum(converted for _, converted in journeys) / sum(effects.values())
    return [(name, effect, effect * scale) for name, effect in effects.items()]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_markov_attribution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = markov.run_markov_channel_attribution(spark, data_dir)
    assert_same_rows(actual, reference_removal_effects(data_dir))


def test_removal_effects_match_reference_above_dense_limit(spark, small_dir):
    actual = markov.markov_attribution(open_shop(spark, small_dir).events, max_dense=5)
    assert_same_rows(actual, reference_removal_effects(small_dir))


def test_attribution_handles_high_channel_cardinality(spark, tmp_path):
    rng = Random(6)
    events = [
        {
            "user_id": str(rng.randrange(400)),
            "event_type": rng.choice(["visit"] * 9 + ["purchase"]),
            "event_ts": datetime(2024, 1, 1) + timedelta(hours=i),
            "channel": rng.choice(["email", "direct", f"tag-{rng.randrange(600)}"]),
        }
        for i in range(2000)
    ]
    data_dir = write_tables(tmp_path, {EVENTS: events})
    expected = reference_removal_effects(data_dir)
    assert len(expected) > markov.MAX_DENSE_CHANNELS
    assert_same_rows(markov.run_markov_channel_attribution(spark, data_dir), expected)


def test_attribution_is_null_without_conversions(make):
    events = make.events("event_type", ("visit",))
    assert rows(markov.markov_attribution(events)) == [("x", None, None)]


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_clustering_converges_with_low_inertia(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    buyers = clusters.run_buyer_clusters(spark, data_dir)
    query = """SELECT user_id, (SELECT max(order_ts)::DATE FROM user_orders) - max(order_ts)::DATE,
        count(*), coalesce(sum(total_amount), 0)::DOUBLE FROM user_orders GROUP BY user_id"""
    assert_same_rows(buyers.drop("cluster"), sql(data_dir, query).fetchall())

    pdf = buyers.toPandas()
    points = np.c_[
        pdf.recency_days, np.log(pdf.orders), np.log1p(pdf.spend.clip(lower=0))
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98
    assert distances[pdf.index, pdf.cluster].sum() <= 0.5 * (points**2).sum()


def test_fewer_points_than_clusters(make):
    orders = make.orders(
        "user_id total_amount", ("a", None), ("b", "-5"), ("c", "9"), (None, "1")
    )
    assignments = dict(rows(clusters.cluster_buyers(orders), "user_id", "cluster"))
    assert (
        assignments["a"] == assignments["b"] != assignments["c"]
        and len(assignments) == 3
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "large_dir"])
def test_forecast_error_is_within_tolerance_of_trailing_mean_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    query = """
        WITH sales AS (
            SELECT *, max(order_ts::DATE) OVER () - 28 AS cutoff, order_ts::DATE - cutoff AS ahead
            FROM clean_orders WHERE order_ts IS NOT NULL AND channel IS NOT NULL)
        SELECT channel, cutoff + step::INT,
            coalesce(sum(total_amount) FILTER (ahead = step), 0)::DOUBLE,
            coalesce(sum(total_amount) FILTER (ahead BETWEEN -27 AND 0), 0) / 28
        FROM (SELECT *, unnest(range(1, 29)) AS step FROM sales)
        GROUP BY channel, cutoff, step HAVING min(ahead) <= 0"""
    baseline = sql(data_dir, query).fetchall()
    backtest = rows(forecast.run_daily_revenue_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in backtest], [row[:3] for row in baseline])
    assert all(0 <= row[3] < float("inf") for row in backtest)
    errors = [
        sum(abs(actual - pred) for *_, actual, pred in days)
        for days in (backtest, baseline)
    ]
    assert errors[0] <= 1.5 * errors[1]


def test_backtest_does_not_leak_holdout_data(spark, small_dir):
    orders = open_shop(spark, small_dir).orders
    baseline = forecast.backtest_revenue_forecast(orders)
    is_holdout = col("order_ts").cast("date") >= baseline.agg(F.min("day")).first()[0]
    amount = when(is_holdout, 9999).otherwise(col("total_amount"))
    inflated = orders.withColumn("total_amount", amount)
    assert_same_rows(
        forecast.backtest_revenue_forecast(inflated).drop("actual"),
        rows(baseline.drop("actual")),
    )


def test_forecast_is_robust_to_old_outlier(make):
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(60)]
    orders = make.orders(
        "order_ts total_amount", (days[3], "99999999"), *((d, "10") for d in days)
    )
    forecasts = rows(forecast.backtest_revenue_forecast(orders), "forecast")
    assert all(10 <= amount <= 12 for (amount,) in forecasts)


def test_outlook_is_flat_for_constant_revenue(spark, tmp_path):
    days = (datetime(2024, 1, 1) + timedelta(n) for n in range(45))
    orders = [
        {"order_ts": day, "channel": "email", "total_amount": "30.00"} for day in days
    ]
    orders += [
        {"order_ts": None},
        {"channel": None},
        {"channel": "refunds", "total_amount": "-9"},
    ]
    outlook = forecast.run_revenue_outlook(
        spark, write_tables(tmp_path, {ORDERS: orders})
    )
    horizon = [date(2024, 2, 15) + timedelta(n) for n in range(28)]
    levels = {"email": 30.0, "refunds": 0.0}
    assert_same_rows(
        outlook, [(name, day, levels[name]) for name in levels for day in horizon]
    )


def get_channel_forecasts(make, *sales: tuple) -> dict[str, list[float]]:
    """Return date-ordered forecasts per channel for (channel, day offset, amount) sales."""
    start = datetime(2024, 1, 1)
    records = (
        (channel, start + timedelta(day), str(amount)) for channel, day, amount in sales
    )
    shop = Shop(lambda _: make.orders("channel order_ts total_amount", *records))
    forecasts = defaultdict(list)
    for channel, _, amount in sorted(
        rows(forecast.run_revenue_outlook(make.spark, shop))
    ):
        forecasts[channel].append(amount)
    return forecasts


def test_short_history_shop_and_channel_are_forecast_at_observed_level(make):
    week = [("new", day, 100) for day in range(93, 100)]
    assert get_channel_forecasts(make, *week)["new"] == [pytest.approx(100)] * 28
    forecasts = get_channel_forecasts(
        make, *week, ("stray", 98, 500), *(("old", day, 5) for day in range(100))
    )
    assert forecasts["new"] == [pytest.approx(100)] * 28
    assert max(forecasts["stray"]) < 20


def test_linear_growth_is_forecast_with_damped_trend(make):
    forecasts = get_channel_forecasts(
        make, *(("x", day, 10 * day) for day in range(1, 85))
    )["x"]
    deltas = np.diff([840, *forecasts])
    assert (
        deltas[0] == pytest.approx(10, abs=1)
        and all(deltas > 0)
        and all(np.diff(deltas) < 0)
    )


@pytest.mark.parametrize("weekend_order", [5, 15])
def test_weekly_seasonality_follows_revenue_not_order_count(make, weekend_order):
    def get_amounts(day: int) -> list[int]:
        return [weekend_order] * 20 if day % 7 >= 5 else [98 + day % 5]

    forecasts = get_channel_forecasts(
        make, *(("x", day, amount) for day in range(98) for amount in get_amounts(day))
    )["x"]
    assert forecasts == pytest.approx(
        [sum(get_amounts(day)) for day in range(98, 126)], abs=4
    )


def test_constant_visitors_give_zero_slope_and_null_goodness_of_fit(make):
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(197)]
    ad_spend = make.ad_spend(
        "spend_date spend_usd", *((d.date(), f"{d.day}.10") for d in days)
    )
    visits = (("visit", day, str(user)) for day in days for user in range(7))
    fit = spend.fit_spend_response(
        ad_spend, make.events("event_type event_ts user_id", *visits)
    )
    assert rows(fit) == [("x", 197, 0.0, 7.0, None)]


RESPONSE_CURVES = {
    "strong": (0.6, 0.6, 12),
    "weak": (0.0, 0.45, 6),
    "useless": (0.0, 0.6, 0),
}


def build_budget_plan(make, strong_days: int = 200, **options):
    """Build a budget plan for the ``RESPONSE_CURVES`` channels plus one with a single spend row."""
    rng = Random(4)
    spend_rows = [("once", date(2024, 1, 1), "3.00"), (None, date(2024, 1, 1), "1")]
    traffic = []
    for channel, (carryover, elasticity, effect) in RESPONSE_CURVES.items():
        adstock = 0
        for offset in range(200):
            day, amount = datetime(2024, 1, 1) + timedelta(offset), rng.choice(
                (0, 5, 40, 150)
            )
            adstock = carryover * adstock + (1 - carryover) * amount
            spend_rows.append((channel, day.date(), str(amount)))
            if channel != "strong" or offset < strong_days:
                traffic.append((channel, day, 3 + round(effect * adstock**elasticity)))
    visits = (
        ("visit", c, day, str(user))
        for c, day, users in traffic
        for user in range(users)
    )
    plan = spend.reallocate_budget(
        make.ad_spend("channel spend_date spend_usd", *spend_rows),
        make.orders(
            "channel order_ts total_amount",
            *((c, day, str(n)) for c, day, n in traffic),
        ),
        make.events("event_type channel event_ts user_id", *visits),
        **options,
    )
    return plan.toPandas().set_index("channel")


@pytest.fixture(scope="module")
def plan(make):
    return build_budget_plan(make)


def test_budget_model_recovers_response_curves_and_reallocates_to_best_channel(plan):
    for channel in ("strong", "weak"):
        assert (
            tuple(plan.loc[channel, ["carryover", "elasticity"]])
            == RESPONSE_CURVES[channel][:2]
        )
        assert plan.holdout_error_pct[channel] < 3 and not plan.is_linear[channel]
    assert plan.proposed_spend.sum() == pytest.approx(plan.current_spend.sum())
    assert plan.proposed_spend["strong"] == pytest.approx(
        2 * plan.current_spend["strong"]
    )
    assert plan.proposed_spend["useless"] == pytest.approx(0, abs=1e-6)
    assert list(plan.at_limit[list(RESPONSE_CURVES)]) == [True, False, False]
    assert plan.proposed_ad_revenue.sum() > plan.current_ad_revenue.sum()


def test_sparse_channel_uses_pooled_response_curve(plan):
    assert plan.own_evidence["once"] == 0 and plan.own_evidence["strong"] > 0.99
    assert 0.3 < plan.elasticity["once"] < 0.7 and plan.current_ad_revenue["once"] > 0


def test_budget_plan_reflects_recent_data_and_spend_cap(make, plan):
    revised_plan = build_budget_plan(make, strong_days=160, max_multiple=2.93)
    assert revised_plan.current_ad_revenue["strong"] != pytest.approx(
        plan.current_ad_revenue["strong"], rel=0.05
    )
    assert revised_plan.proposed_spend["strong"] != pytest.approx(
        plan.proposed_spend["strong"]
    )
    assert revised_plan.proposed_spend.sum() == pytest.approx(plan.current_spend.sum())


def test_recommendations_exclude_past_purchases_and_beat_bestseller_baseline(
    spark, large_dir
):
    query = """
        SELECT DISTINCT user_id, product_id, order_ts::DATE > max(order_ts::DATE) OVER () - 90
        FROM user_orders JOIN shop_order_items USING (order_id) WHERE product_id IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for user, product, is_holdout in sql(large_dir, query).fetchall():
        (holdout if is_holdout else train)[user].add(product)
    recommendations_df = recommendations.run_next_product_recommendations(
        spark, large_dir
    )
    for user, rank, product in rows(recommendations_df):
        recommended[user][rank] = product
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommended.keys() == train.keys()
    hits = bestseller_hits = 0
    for user, ranking in recommended.items():
        products = set(ranking.values())
        assert sorted(ranking) == [1, 2, 3, 4, 5] and len(products) == 5
        assert products.isdisjoint(train[user]) and all(
            product in buyer_counts for product in products
        )
        if user in holdout:
            popular = [
                product for product in bestsellers if product not in train[user]
            ][:5]
            hits += len(holdout[user] & products)
            bestseller_hits += len(holdout[user].intersection(popular))
    assert hits > bestseller_hits


def test_recommends_all_unpurchased_products_when_fewer_than_five_remain(make):
    purchases = {"all": "abcdefgh", "most": "abcdef", "one": "a"}
    pairs = [
        (user, product)
        for user, products in purchases.items()
        for product in products * 2
    ]
    history = make.plain(
        user_id=[user for user, _ in pairs],
        product_id=[product for _, product in pairs],
        category=[
            {"a": "all", "h": "all", "b": None}.get(product, "toys")
            for _, product in pairs
        ],
    )
    actual = sorted(rows(recommendations.recommend(history)))
    expected_ranks = [
        ("most", 1),
        ("most", 2),
        *(("one", rank) for rank in range(1, 6)),
    ]
    assert [row[:2] for row in actual] == expected_ranks
    assert {actual[0][2], actual[1][2]} == {"g", "h"}
    assert actual[2] == ("one", 1, "h")
