"""Marketing mix models: visitor response to ad spend, and budget optimization."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    cume_dist,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    sequence,
    var_pop,
    when,
)

from storefront.functions.calendar import to_date
from storefront.functions.numbers import percent, ratio
from storefront.functions.stages import VISIT
from storefront.models.forecast import daily_revenue
from storefront.operators.facts import user_events
from storefront.operators.skew import all_not_null, get_first_per_key
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

# Parameter grid for the response curves. Carryover is the fraction of a day's effect retained the
# next day; elasticity is the diminishing-returns exponent, where 1 is linear.
CARRYOVERS = (0.0, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9)
ELASTICITIES = tuple(i / 20 for i in range(1, 21))

# Weight of the pooled cross-channel estimate, in equivalent days of a channel's own data.
POOLED_DAYS = 7
# Fraction of days used for training when measuring holdout error. The final curves use all days.
TRIAL_SHARE = 0.8

# Spend is allocated in steps of 5% of a channel's budget. By default it can at most double, since
# the curves extrapolate poorly far beyond the observed spend.
STEPS_PER_BUDGET = 20
MAX_BUDGET_MULTIPLE = 2.0

_FITTED_TERMS = 3
_CURVE_KEYS = ["channel", "carryover", "elasticity"]


def daily_spend(ad_spend: DataFrame) -> DataFrame:
    return (
        ad_spend.where(all_not_null("channel", "spend_date", "spend_usd"))
        .groupBy("channel", col("spend_date").alias("day"))
        .agg(F.sum("spend_usd").cast("double").alias("spend"))
    )


def daily_visitors(events: DataFrame) -> DataFrame:
    return (
        user_events(events, VISIT)
        .groupBy("channel", to_date("event_ts").alias("day"))
        .agg(count_distinct("user_id").alias("visitors"))
    )


def _has_variation(value: Column | str) -> Column:
    """Check whether a group's values differ. Variance can be slightly above 0 for constants."""
    return F.min(value) < F.max(value)


def fit_spend_response(ad_spend: DataFrame, events: DataFrame) -> DataFrame:
    """Fit a linear regression of daily visitors on daily spend, for channels whose spend varies."""
    slope = coalesce(ratio("covariance", "spend_variance"), lit(0.0))
    return (
        daily_spend(ad_spend)
        .join(daily_visitors(events), ["channel", "day"], "left")
        .fillna(0, ["visitors"])
        .groupBy("channel")
        .agg(
            count("*").alias("days"),
            _has_variation("spend").alias("varies"),
            avg("spend").alias("mean_spend"),
            avg("visitors").alias("mean_visitors"),
            var_pop("spend").alias("spend_variance"),
            var_pop("visitors").alias("visitor_variance"),
            when(_has_variation("visitors"), covar_pop("spend", "visitors")).alias(
                "covariance"
            ),
        )
        .where("varies")
        .select(
            "channel",
            "days",
            slope.alias("visitors_per_dollar"),
            (col("mean_visitors") - slope * col("mean_spend")).alias("base_visitors"),
            (slope * ratio("covariance", "visitor_variance")).alias("r_squared"),
        )
    )


def daily_channel_metrics(
    ad_spend: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return spend, visitors and revenue for every day from a channel's first to last spend date.

    ``demand`` is that day's visitors on channels with no spend records. It controls for seasonality
    and growth, which would otherwise be attributed to the spend that rises along with them.
    """
    spend = daily_spend(ad_spend)
    visitors = daily_visitors(events)
    periods = spend.groupBy("channel").agg(
        sequence(F.min("day"), F.max("day")).alias("period")
    )
    demand = (
        visitors.join(periods, "channel", "left_anti")
        .groupBy("day")
        .agg(F.sum("visitors").alias("demand"))
    )
    return (
        periods.select("channel", explode("period").alias("day"))
        .join(spend, ["channel", "day"], "left")
        .join(visitors, ["channel", "day"], "left")
        .join(daily_revenue(orders).drop("orders"), ["channel", "day"], "left")
        .join(demand, "day", "left")
        .fillna(0)
    )


def fit_response_curves(daily_metrics: DataFrame) -> DataFrame:
    """Fit ``visitors = base + effect * pressure ** elasticity + tide * demand`` per channel.

    ``pressure`` is the adstock: an exponentially weighted mean of spend with daily decay factor
    ``carryover``. All candidate curves are fitted in parallel on all days and shrunk towards the
    pooled cross-channel estimate; ``own_evidence`` is the weight of the channel's own estimate.
    ``holdout_error_pct`` is the mean absolute error on the later days, as a percentage of their
    mean visitors, when the same model is trained on the earlier days only.
    """
    candidates = checkpoint_to_table(_with_exposures(daily_metrics))
    training_curves = _select_best_curves(candidates.where("is_early"))
    visitors = col("visitors")
    abs_error = F.abs(expr("base + effect * exposure + tide * demand") - visitors)
    holdout_errors = (
        candidates.where(~col("is_early"))
        .join(training_curves, _CURVE_KEYS)
        .groupBy("channel")
        .agg(percent(F.sum(abs_error), F.sum(visitors)).alias("holdout_error_pct"))
    )
    return (
        _select_best_curves(candidates)
        .drop("base", "tide")
        .join(holdout_errors, "channel", "left")
    )


def _select_best_curves(candidates: DataFrame) -> DataFrame:
    """Select each channel's most likely curve. Empty if no channel's spend varies enough to fit."""
    dof = col("evidence")
    own_effect = col("own_effect")

    def pooled_mean(value: Column) -> Column:
        curve_window = Window.partitionBy("carryover", "elasticity")
        return ratio(
            F.sum(value * dof).over(curve_window), F.sum(dof).over(curve_window)
        )

    # The prior assumes that effects vary between channels by roughly their own magnitude.
    own_weight = coalesce(
        ratio(pooled_mean(own_effect**2), pooled_mean(own_effect**2) + col("doubt")),
        lit(0.0),
    )
    effect = pooled_mean(own_effect) + own_weight * (
        own_effect - pooled_mean(own_effect)
    )
    log_likelihood = dof * col("gain") + POOLED_DAYS * pooled_mean(col("gain"))
    fits = _fit_least_squares(candidates).withColumns(
        {"effect": effect, "own_evidence": own_weight, "likelihood": log_likelihood}
    )
    order_by = [desc("likelihood"), "carryover", "elasticity"]
    demand_coef = expr("visitors_by_demand - effect * exposure_by_demand")
    intercept = expr("mean_visitors - effect * mean_exposure") - demand_coef * col(
        "mean_demand"
    )
    return get_first_per_key(
        fits.where(all_not_null("effect")), ["channel"], order_by
    ).select(
        *_CURVE_KEYS,
        "effect",
        "own_evidence",
        intercept.alias("base"),
        demand_coef.alias("tide"),
    )


def _fit_least_squares(candidates: DataFrame) -> DataFrame:
    """Regress visitors on exposure and demand for each curve, with a non-negative exposure effect.

    ``doubt`` is the variance of ``own_effect``, ``gain`` its improvement in log likelihood per
    day, and ``evidence`` the residual degrees of freedom (0 if the effect is not identifiable).
    """
    demand_variance = when(_has_variation("demand"), var_pop("demand"))

    def slope_on_demand(name: str) -> Column:
        return coalesce(ratio(covar_pop(name, "demand"), demand_variance), lit(0.0))

    def partial_covariance(x: str, y: str) -> Column:
        return covar_pop(x, y) - slope_on_demand(x) * covar_pop(y, "demand")

    covariance = partial_covariance("exposure", "visitors")
    exposure_variance = partial_covariance("exposure", "exposure")
    effect = greatest(ratio(covariance, exposure_variance), lit(0.0))
    # Rounding to integer visitor counts contributes a variance of 1/12 on its own.
    visitor_variance = partial_covariance("visitors", "visitors") + 1 / 12
    residual_variance = greatest(visitor_variance - effect * covariance, lit(1 / 12))
    residual_dof = greatest(count("*") - _FITTED_TERMS, lit(0))
    dof = when(
        _has_variation("spend") & (exposure_variance > 0), residual_dof
    ).otherwise(0)
    return candidates.groupBy(*_CURVE_KEYS).agg(
        effect.alias("own_effect"),
        ratio(
            greatest(residual_variance, avg("visitors")), dof * exposure_variance
        ).alias("doubt"),
        (log(visitor_variance / residual_variance) / 2).alias("gain"),
        dof.alias("evidence"),
        *(
            slope_on_demand(name).alias(f"{name}_by_demand")
            for name in ("visitors", "exposure")
        ),
        *(
            avg(name).alias(f"mean_{name}")
            for name in ("visitors", "exposure", "demand")
        ),
    )


def _with_exposures(df: DataFrame) -> DataFrame:
    """Expand each day to one row per candidate curve, adding ``exposure`` (saturated adstock)."""
    carryover = col("carryover")
    adstock = col("pressure")
    day_window = Window.partitionBy("channel", "carryover").orderBy("day")
    df = df.withColumn("carryover", explode(lit(list(CARRYOVERS)))).withColumns(
        {
            "pressure": (1 - carryover) * greatest("spend", lit(0.0)),
            "is_early": cume_dist().over(day_window) <= TRIAL_SHARE,
        }
    )
    # Unroll the adstock recurrence by doubling the lag until the decay weight underflows.
    lag_days = 1
    while max(CARRYOVERS) ** lag_days > sys.float_info.min:
        lagged = lag(adstock, lag_days, 0.0).over(day_window)
        df = df.withColumn("pressure", adstock + carryover**lag_days * lagged)
        lag_days = 2 * lag_days
    return df.withColumn("elasticity", explode(lit(list(ELASTICITIES)))).withColumn(
        "exposure", F.pow("pressure", "elasticity")
    )


def reallocate_budget(
    ad_spend: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    max_multiple: float = MAX_BUDGET_MULTIPLE,
) -> DataFrame:
    """Return each channel's curve, current and proposed spend, and predicted ad revenue for both.

    Spend is a total over the channel's period, and proposed spend sums to the current budget.
    Returns diminish, so greedily funding steps by marginal return is optimal. Each channel is
    capped at ``max_multiple`` times its current spend; ``at_limit`` flags those at the cap.
    ``is_linear`` flags curves with no diminishing returns, whose spend is bounded only by the cap
    and the budget. If no curve can be fitted, every channel keeps its current spend.
    """
    if not 1 <= max_multiple < math.inf:
        raise ValueError(
            "max_multiple must be at least 1, or the budget couldn't be spent."
        )
    daily_metrics = checkpoint_to_table(daily_channel_metrics(ad_spend, orders, events))
    avg_visitor_value = daily_metrics.agg(
        ratio(F.sum("revenue"), F.sum("visitors"))
    ).scalar()
    prior_visitors = daily_metrics.agg(POOLED_DAYS * avg("visitors")).scalar()
    prior_revenue = prior_visitors * avg_visitor_value
    visitor_value = ratio(
        col("revenue") + prior_revenue, col("visitors") + prior_visitors
    )
    channels = (
        daily_metrics.groupBy("channel")
        .agg(
            count("*").alias("days"),
            F.sum("spend").alias("current_spend"),
            *(F.sum(name).alias(name) for name in ("revenue", "visitors")),
        )
        .withColumn("revenue_per_visitor", greatest(visitor_value, lit(0.0)))
        .join(fit_response_curves(daily_metrics), "channel", "left")
    )

    def predict_revenue(spend: Column) -> Column:
        daily_lift = col("effect") * F.pow(
            greatest(spend, lit(0.0)) / col("days"), "elasticity"
        )
        return daily_lift * col("days") * col("revenue_per_visitor")

    current = col("current_spend")
    proposed = col("proposed_spend")
    step = col("step")
    allocatable = when(all_not_null("effect") & (current > 0), current)
    step_start = allocatable * (step - 1) / STEPS_PER_BUDGET
    step_end = allocatable * least(step / STEPS_PER_BUDGET, lit(max_multiple))
    cost = step_end - step_start
    gain = predict_revenue(step_end) - predict_revenue(step_start)
    budget = F.sum(when(step == 1, allocatable)).over(Window.partitionBy())
    cumulative_cost = F.sum(cost).over(
        Window.orderBy(ratio(gain, cost).desc(), "step", "channel")
    )
    allocated = greatest(least(cost, budget - cumulative_cost + cost), lit(0.0))
    steps = sequence(lit(1), lit(math.ceil(STEPS_PER_BUDGET * max_multiple)))
    at_limit = coalesce(
        F.round(allocatable * max_multiple - proposed, 3) <= 0, lit(False)
    )
    return (
        channels.withColumn("step", explode(steps))
        .withColumn("funded", when(cost.isNotNull(), allocated))
        .groupBy(*channels.columns)
        .agg(coalesce(F.sum("funded"), current).alias("proposed_spend"))
        .select(
            "channel",
            "days",
            "carryover",
            "elasticity",
            (col("elasticity") == 1).alias("is_linear"),
            "own_evidence",
            "holdout_error_pct",
            "revenue_per_visitor",
            ratio(col("elasticity") * predict_revenue(current), current).alias(
                "marginal_roas"
            ),
            "current_spend",
            "proposed_spend",
            at_limit.alias("at_limit"),
            predict_revenue(current).alias("current_ad_revenue"),
            predict_revenue(proposed).alias("proposed_ad_revenue"),
        )
    )


def run_spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of daily visitors on daily spend for each paid channel."""
    shop = open_shop(spark, data_dir)
    return fit_spend_response(shop.ad_spend, shop.events)


def run_budget_reallocation_model(
    spark: SparkSession, data_dir: str, max_multiple: float = MAX_BUDGET_MULTIPLE
) -> DataFrame:
    """Fit response curves with carryover and diminishing returns, then reallocate the budget."""
    shop = open_shop(spark, data_dir)
    return reallocate_budget(shop.ad_spend, shop.orders, shop.events, max_multiple)
