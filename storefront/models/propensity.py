"""Propensity models for cart conversion, visitor churn and repeat purchases.

Each model has a function that builds its examples: the features known at prediction time, the
label, and ``is_training``, a time-based train/holdout split. The model is trained on the earlier
examples and saved, and the saved model scores the later ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lit,
    log,
    log1p,
    size,
    transform,
)

from storefront.functions.calendar import to_date
from storefront.functions.stages import (
    ADD_TO_CART,
    PRODUCT_VIEW,
    PURCHASE,
    is_event_type,
)
from storefront.operators.cohorts import active_weeks
from storefront.operators.facts import user_events, user_orders, visit_dates_by_user
from storefront.operators.skew import (
    all_not_null,
    get_first_per_key,
    salted_join,
    union_all,
)
from storefront.session import checkpoint_to_table, new_scratch_dir
from storefront.sources.shop import open_shop

HOLDOUT_DAYS = 90

OBSERVATION_DAYS = 28
CHURN_DAYS = (35, 62)
REORDER_DAYS = 60

HASHED_FEATURES = 4096
# Inverse variance of the normal prior on each weight. Shrinks rare categories towards the mean.
PRIOR_PRECISION = 10.0


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression of ``label`` on ``features``. String features are categorical."""

    label: str
    features: tuple[str, ...]

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit the model, aggregating identical examples into weighted rows to speed up the solver.

        One example with null features is added per class, so that any input produces a model.
        """
        grouped = examples.groupBy(
            *self.features, col(self.label).cast("bigint").alias("label")
        )
        priors = (
            examples.sparkSession.range(0, 2, 1, 1)
            .toDF("label")
            .withColumn("count", lit(1))
        )
        training = checkpoint_to_table(union_all([grouped.count(), priors]))
        total_weight = training.agg(F.sum("count")).first()[0]
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_PRECISION / total_weight,
            standardization=False,
        )
        return Pipeline(stages=[hasher, regression]).fit(training)

    def score(self, examples: DataFrame, model_path: str) -> DataFrame:
        """Score examples with the saved model, replacing the feature columns with ``score``."""
        passthrough_cols = [
            name for name in examples.columns if name not in self.features
        ]
        probability = vector_to_array(col("probability"))[1]
        return (
            PipelineModel.load(model_path)
            .transform(examples)
            .select(*passthrough_cols, probability.alias("score"))
        )

    def train_and_score(self, examples: DataFrame, output_dir: str) -> DataFrame:
        """Train and save a timestamped model in ``output_dir``, then score the holdout set."""
        examples = checkpoint_to_table(examples)
        model_path = f"{output_dir}/model-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        self.fit(examples.where("is_training")).save(model_path)
        return self.score(
            examples.where(~col("is_training")).drop("is_training"), model_path
        )


CART_CONVERSION = PropensityModel("purchased", ("device_type", "channel", "views"))
CHURN = PropensityModel("churned", ("visit_days", "weeks", "last_seen"))
REPEAT_PURCHASE = PropensityModel("reordered", ("visit_days", "with_coupon"))


def build_cart_examples(events: DataFrame) -> DataFrame:
    """Build one example per user session with a cart, as of its first add-to-cart event."""
    session_keys = ["user_id", "session_id"]
    valid_events = events.where(all_not_null(*session_keys))
    cutoff = valid_events.agg(
        date_sub(to_date(F.max("event_ts")), HOLDOUT_DAYS)
    ).scalar()
    carts = get_first_per_key(
        user_events(valid_events, ADD_TO_CART),
        session_keys,
        ["event_ts", asc_nulls_last("device_type"), asc_nulls_last("channel")],
    ).select(*session_keys, col("event_ts").alias("cart_ts"), "device_type", "channel")
    funnel_events = (
        user_events(valid_events, PRODUCT_VIEW, ADD_TO_CART, PURCHASE)
        .select(*session_keys, "event_type", "event_ts")
        .distinct()
    )
    event_ts = col("event_ts")
    cart_ts = col("cart_ts")
    return (
        salted_join(funnel_events, carts, session_keys, ["event_ts"])
        .groupBy(*carts.columns)
        .agg(
            bool_or(is_event_type(PURCHASE) & (event_ts >= cart_ts)).alias("purchased"),
            log1p(count_if(is_event_type(PRODUCT_VIEW) & (event_ts <= cart_ts))).alias(
                "views"
            ),
        )
        .withColumn("is_training", to_date(cart_ts) <= cutoff)
    )


def _split_labeled_examples(
    examples: DataFrame, label_date: Column, end_date: Column
) -> DataFrame:
    """Keep the examples whose label is known by ``end_date`` and add ``is_training``.

    Training examples are those whose label is known at least ``HOLDOUT_DAYS`` before that date.
    """
    return examples.where(label_date <= end_date).withColumn(
        "is_training", label_date <= date_sub(end_date, HOLDOUT_DAYS)
    )


def build_churn_examples(events: DataFrame) -> DataFrame:
    """Build one example per visitor, as of the end of their fourth week."""

    def visits_between(start_day: int, end_day: int) -> Column:
        return F.filter("days", lambda day: day.between(start_day, end_day))

    user_visits = visit_dates_by_user(events)
    observed_days = visits_between(0, OBSERVATION_DAYS - 1)
    examples = user_visits.withColumn(
        "days", transform("visit_dates", lambda day: datediff(day, "first_visit_date"))
    ).select(
        "user_id",
        "first_visit_date",
        (size(visits_between(*CHURN_DAYS)) == 0).alias("churned"),
        log(size(observed_days)).alias("visit_days"),
        log(size(active_weeks(weeks=OBSERVATION_DAYS // 7))).alias("weeks"),
        (array_max(observed_days) / OBSERVATION_DAYS).alias("last_seen"),
    )
    end_date = user_visits.agg(F.max("last_visit_date")).scalar()
    return _split_labeled_examples(
        examples, date_add("first_visit_date", CHURN_DAYS[1]), end_date
    )


def build_repeat_purchase_examples(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Build one example per buyer, as of their first order."""
    valid_orders = user_orders(orders, "coupon_used")
    first_orders = valid_orders.groupBy("user_id").agg(
        F.min("order_ts").alias("first_order_ts")
    )
    first_order_date = to_date("first_order_ts")
    deadline = date_add(first_order_date, REORDER_DAYS)
    is_repeat = col("order_ts") > col("first_order_ts")
    prior_visit_days = array_size(
        F.filter("visit_dates", lambda day: day < first_order_date)
    )
    examples = (
        salted_join(valid_orders, first_orders, ["user_id"], ["order_id"])
        .groupBy("user_id", "first_order_ts")
        .agg(
            bool_or(is_repeat & (to_date("order_ts") <= deadline)).alias("reordered"),
            bool_or(~is_repeat & col("coupon_used").eqNullSafe(1)).alias("with_coupon"),
        )
        .join(
            visit_dates_by_user(events).select("user_id", "visit_dates"),
            "user_id",
            "left",
        )
        .withColumn("visit_days", log1p(coalesce(prior_visit_days, lit(0))))
        .drop("visit_dates")
    )
    return _split_labeled_examples(
        examples, deadline, valid_orders.agg(to_date(F.max("order_ts"))).scalar()
    )


def run_cart_conversion_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the carts of the last 90 days by their probability of conversion."""
    examples = build_cart_examples(open_shop(spark, data_dir).events)
    return CART_CONVERSION.train_and_score(
        examples, output_dir or new_scratch_dir(spark, "cart-model")
    )


def run_week5_churn_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score recent visitors by their probability of not returning in weeks 5 to 8."""
    examples = build_churn_examples(open_shop(spark, data_dir).events)
    return CHURN.train_and_score(
        examples, output_dir or new_scratch_dir(spark, "churn-model")
    )


def run_repeat_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score recent first-time buyers by their probability of a second order within 60 days."""
    shop = open_shop(spark, data_dir)
    examples = build_repeat_purchase_examples(shop.orders, shop.events)
    return REPEAT_PURCHASE.train_and_score(
        examples, output_dir or new_scratch_dir(spark, "repeat-model")
    )
