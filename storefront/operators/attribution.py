"""Attribute orders to channels based on the buyer's preceding visits.

Orders are never joined to their touches, since that many-to-many join would explode for a shared
account. Instead, both are unioned into one timeline per user and processed with running aggregates.
Orders with no user, timestamp or touch are attributed to the null channel, so totals reconcile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from storefront.functions.calendar import DAY, seconds_interval, time_bucket
from storefront.functions.numbers import to_dollars, ratio, total
from storefront.functions.stages import VISIT
from storefront.operators.facts import deduplicate_orders, user_events
from storefront.operators.skew import (
    RunningAggregate,
    all_not_null,
    running_max,
    running_min,
    running_sum,
    salted_join,
    union_all,
    with_running_aggregates,
)
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

LOOKBACK_DAYS = 30

# Sort order for rows with the same timestamp: window start, then touches, then the order.
_WINDOW_OPENS, _TOUCH, _ORDER = 0, 1, 2

# Credit is added at window start and subtracted at window end; decimals cancel exactly.
_CREDIT_TYPE = "decimal(37,22)"


def touches(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id``, ``moment`` and ``channel`` of visits where none is null."""
    return (
        user_events(events.where(all_not_null("channel")), VISIT)
        .select("user_id", col("event_ts").alias("moment"), "channel")
        .distinct()
    )


def _split_attributable_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated orders into those with a user and timestamp, and those missing either."""
    deduped_orders = deduplicate_orders(
        orders, "user_id", "order_ts", "total_amount"
    ).select(
        "order_id",
        "user_id",
        col("order_ts").alias("moment"),
        lit(_ORDER).alias("kind"),
        coalesce("total_amount", lit(0)).alias("amount"),
    )
    is_attributable = all_not_null("user_id", "moment")
    return deduped_orders.where(is_attributable), deduped_orders.where(~is_attributable)


def _compute_running_measures(
    visits: DataFrame,
    order_events: DataFrame,
    read_at: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates over each user's timeline, returning rows matching ``read_at``."""
    timeline = union_all([visits.withColumn("kind", lit(_TOUCH)), order_events])
    order_by = ["moment", "kind", "channel", "order_id"]
    return with_running_aggregates(
        timeline, ["user_id"], None, order_by, measures, only=read_at
    )


def first_last_touch_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute orders and revenue to the channels of the first and last touch before the order."""
    attributable, unattributable = _split_attributable_orders(orders)
    is_touch = col("kind") == _TOUCH
    touch = when(is_touch, struct("moment", "channel"))
    attributed = _compute_running_measures(
        touches(events),
        attributable,
        read_at=~is_touch,
        first_touch=running_min(touch),
        last_touch=running_max(touch),
    )

    models = ("first_touch", "last_touch")
    credits = array(
        *(struct(lit(m).alias("model"), col(f"{m}.channel")) for m in models)
    )
    agg_exprs = []
    for model in models:
        amount = when(col("model") == model, col("amount"))
        agg_exprs.append(count(amount).alias(f"{model}_orders"))
        agg_exprs.append(to_dollars(total(amount)).alias(f"{model}_revenue"))
    return (
        union_all([attributed, unattributable])
        .select("amount", inline(credits))
        .groupBy("channel")
        .agg(*agg_exprs)
    )


def linear_attribution(
    events: DataFrame, orders: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute orders and revenue to channels, splitting each order equally among recent touches.

    The first pass counts the touches in each order's lookback window. The second pass credits
    each touch with its share of every order whose window contains it.
    """
    attributable, unattributable = _split_attributable_orders(orders)
    visits = checkpoint_to_table(
        _filter_candidate_touches(touches(events), attributable, lookback_days)
    )
    is_touch = col("kind") == _TOUCH
    sign = col("sign")

    boundaries = _window_boundaries(attributable, lookback_days)
    touch_counts = checkpoint_to_table(
        _compute_running_measures(
            visits,
            boundaries,
            read_at=~is_touch,
            seen=running_sum(is_touch.cast("int")),
        )
        .groupBy("order_id", "user_id", "amount")
        .agg(
            F.max("moment").alias("moment"), F.sum(-sign * col("seen")).alias("touches")
        )
    )
    shares = _window_boundaries(
        touch_counts.where(col("touches") > 0), lookback_days
    ).withColumns(
        {
            "order_share": ratio(sign, "touches").cast(_CREDIT_TYPE),
            "revenue_share": ratio(sign * col("amount"), "touches").cast(_CREDIT_TYPE),
        }
    )
    attributed = (
        _compute_running_measures(
            visits,
            shares,
            read_at=is_touch,
            open_windows=running_sum(sign),
            orders=running_sum(col("order_share")),
            revenue=running_sum(col("revenue_share")),
        )
        .where(col("open_windows") > 0)
        .select("channel", "orders", "revenue")
    )
    unattributed = union_all(
        [touch_counts.where(col("touches") == 0), unattributable]
    ).select(lit(1).alias("orders"), col("amount").alias("revenue"))
    return (
        union_all([attributed, unattributed])
        .groupBy("channel")
        .agg(
            F.sum("orders").cast("double").alias("attributed_orders"),
            F.sum("revenue").cast("double").alias("attributed_revenue"),
        )
    )


def _filter_candidate_touches(
    visits: DataFrame, orders: DataFrame, lookback_days: int
) -> DataFrame:
    """Keep touches in weeks that overlap their user's lookback windows; no others can get credit."""
    week_seconds = 7 * DAY
    window_start = col("moment") - seconds_interval(lookback_days * DAY)
    weeks = sequence(
        time_bucket(window_start, week_seconds), time_bucket("moment", week_seconds)
    )
    lookback_weeks = orders.select("user_id", explode(weeks).alias("week")).distinct()
    bucketed_visits = visits.withColumn("week", time_bucket("moment", week_seconds))
    candidates = salted_join(
        bucketed_visits,
        lookback_weeks,
        ["user_id", "week"],
        ["moment", "channel"],
        "left_semi",
    )
    return candidates.drop("week")


def _window_boundaries(orders: DataFrame, lookback_days: int) -> DataFrame:
    """Emit two rows per order: ``sign`` 1 at its lookback window's start, and -1 at order time."""

    def make_boundary(kind: int, timestamp: Column, sign: int) -> Column:
        return struct(
            lit(kind).alias("kind"), timestamp.alias("moment"), lit(sign).alias("sign")
        )

    order_ts = col("moment")
    boundaries = [
        make_boundary(
            _WINDOW_OPENS, order_ts - seconds_interval(lookback_days * DAY), 1
        ),
        make_boundary(_ORDER, order_ts, -1),
    ]
    passthrough_cols = [
        name for name in orders.columns if name not in ("kind", "moment")
    ]
    return orders.select(*passthrough_cols, inline(array(*boundaries)))


def run_first_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue by channel under first-touch and last-touch attribution."""
    shop = open_shop(spark, data_dir)
    return first_last_touch_attribution(shop.events, shop.orders)


def run_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue by channel under linear attribution with a 30-day lookback."""
    shop = open_shop(spark, data_dir)
    return linear_attribution(shop.events, shop.orders)
