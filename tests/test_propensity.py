"""Tests for the three propensity classifiers: examples, holdout performance and data leakage.

Labels containing carriage returns are synthetic test data.
"""

from pathlib import Path

import pandas as pd
import pytest

from storefront.models import propensity
from tests.tables import assert_same_rows, rows, sql

# Each query returns a model's holdout examples, with a heuristic baseline score as the last column.
HOLDOUT_QUERIES = {
    propensity.run_cart_conversion_model: """
        WITH counted AS (SELECT * FROM user_events WHERE session_id IS NOT NULL),
        cases AS (
            SELECT user_id, session_id,
                min(event_ts) FILTER (event_type = 'add_to_cart') AS cart_ts,
                coalesce(max(event_ts) FILTER (event_type = 'purchase') >= cart_ts, false) AS label,
                first(device_type ORDER BY event_ts) FILTER (event_type = 'add_to_cart') AS device,
                cart_ts::DATE <= (SELECT max(event_ts)::DATE - 90 FROM counted) AS early
            FROM counted GROUP BY user_id, session_id HAVING cart_ts IS NOT NULL)
        SELECT user_id, session_id, cart_ts, label, coalesce(
            (SELECT avg(label::INT) FROM cases WHERE early AND device = c.device),
            (SELECT avg(label::INT) FROM cases WHERE early))
        FROM cases AS c WHERE NOT early""",
    propensity.run_week5_churn_model: """
        SELECT user_id, first_visit_date,
            NOT bool_or(visit_date - first_visit_date BETWEEN 35 AND 62),
            -count(*) FILTER (visit_date - first_visit_date <= 27)
        FROM visit_days
        WHERE (SELECT max(visit_date) FROM visit_days) - (first_visit_date + 62) BETWEEN 0 AND 89
        GROUP BY user_id, first_visit_date""",
    propensity.run_repeat_purchase_model: """
        SELECT user_id, first_order_ts,
            bool_or(order_ts > first_order_ts AND order_ts::DATE <= first_order_ts::DATE + 60),
            (SELECT count(*) FROM visit_days
                WHERE user_id = o.user_id AND visit_date < o.first_order_ts::DATE)
        FROM user_orders AS o
        WHERE (SELECT max(order_ts)::DATE FROM user_orders) - (first_order_ts::DATE + 60)
            BETWEEN 0 AND 89
        GROUP BY user_id, first_order_ts""",
}


def compute_roc_auc(examples: list[tuple]) -> float:
    labels, scores = (pd.Series([row[i] for row in examples]) for i in (-2, -1))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", HOLDOUT_QUERIES, ids=lambda model: model.__name__)
def test_holdout_auc_meets_baseline_within_tolerance(spark, large_dir, out, model):
    scored = rows(model(spark, large_dir, out))
    baseline = sql(large_dir, HOLDOUT_QUERIES[model]).fetchall()
    assert_same_rows([row[:-1] for row in scored], [row[:-1] for row in baseline])
    assert all(0 <= row[-1] <= 1 for row in scored)
    assert compute_roc_auc(scored) >= compute_roc_auc(baseline) - 0.02
    assert len(list(Path(out).glob("model-*/metadata"))) == 1


def test_cart_features_exclude_events_after_first_add_to_cart(make):
    events = make.events(
        "session_id event_type event_ts device_type",
        ("s", "product_view", "2024-01-01 10:00", "mobile"),
        ("s", "product_view", "2024-01-01 10:00", "mobile"),
        ("s", "purchase", "2024-01-01 10:00", "mobile"),
        ("s", "add_to_cart", "2024-01-01 10:01", "mobile\r"),
        ("s", "product_view", "2024-01-01 10:02", "desktop"),
        ("s", "add_to_cart", "2024-01-01 10:03", "desktop"),
        (None, "add_to_cart", "2025-01-01", "desktop"),
    )
    examples = propensity.build_cart_examples(events)
    assert rows(examples, "device_type", "views", "purchased", "is_training") == [
        ("mobile", pytest.approx(0.693, abs=0.001), False, False)
    ]


def test_visits_after_day_27_affect_churn_label_but_not_features(make):
    days = {"stays": "2024-02-05", "too_early": "2024-02-04", "too_late": "2024-03-04"}
    visits = [
        ("visit", user, day)
        for user, later in days.items()
        for day in ("2024-01-01", later)
    ]
    examples = propensity.build_churn_examples(
        make.events("event_type user_id event_ts", *visits)
    )
    assert dict(rows(examples, "user_id", "churned")) == {
        user: user != "stays" for user in days
    }
    assert len(set(rows(examples, *propensity.CHURN.features))) == 1


def test_holdout_labels_do_not_leak_into_training(make, out):
    examples = make.plain(
        kind=["a", "a", "b", None],
        won=[True, True, False, False],
        is_training=[False] * 4,
    )
    scored = propensity.PropensityModel("won", ("kind",)).train_and_score(examples, out)
    assert rows(scored, "score") == [(0.5,)] * 4
