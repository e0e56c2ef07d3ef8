"""Conversion, drop-off and cart abandonment metrics for the visit-to-purchase funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from storefront.functions.calendar import period_start, year_month, year_quarter
from storefront.functions.numbers import exact_ratio, mean, percent, ratio, total
from storefront.functions.stages import (
    ADD_TO_CART,
    PURCHASE,
    STAGE_USER_COLUMNS,
    STAGES,
    VISIT,
    is_event_type,
    stage_number,
)
from storefront.operators.facts import deduplicate_orders, clean_events, user_events
from storefront.operators.skew import all_not_null, time_block
from storefront.sources.shop import open_shop

CONVERSION_STAGES = (VISIT, ADD_TO_CART, PURCHASE)

# Each cube task holds up to eight rows per input event, one for each grouping set.
CUBE_EVENTS_PER_TASK = 200_000


def count_stage_users(
    events: DataFrame, group_cols: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    """Count distinct users per group of cleaned events, with one column per stage.

    Multiple distinct counts in one aggregation would expand every event once per count. Computing
    per-user stage flags first shuffles at most one row per task, group and user.
    """
    return _count_flags(_stage_flags(events, group_cols, stages), group_cols, stages)


def _stage_flags(
    events: DataFrame, group_cols: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    return events.groupBy(*group_cols, "user_id").agg(
        *(bool_or(is_event_type(stage)).alias(stage) for stage in stages)
    )


def _count_flags(
    flags: DataFrame, group_cols: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    has_user = all_not_null("user_id")
    return flags.groupBy(*group_cols).agg(
        *(
            count_if(col(stage) & has_user).alias(STAGE_USER_COLUMNS[stage])
            for stage in stages
        )
    )


def conversion_pct() -> Column:
    return percent("purchasers", "visitors", 2)


def abandonment_pct() -> Column:
    """Compute the cart abandonment rate from the cart user and purchaser counts.

    Purchasers without a cart event lower the rate and can make it negative.
    """
    return percent(col("atc_users") - col("purchasers"), "atc_users", 1)


def users_per_stage(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Return ``position``, ``stage`` and ``users`` for each stage with at least one event."""
    has_user = all_not_null("user_id").cast("bigint")
    stage_counts = [
        struct(
            lit(position).alias("position"),
            lit(stage).alias("stage"),
            F.sum(when(col(stage), has_user)).alias("users"),
        )
        for position, stage in enumerate(stages, 1)
    ]
    return (
        _stage_flags(clean_events(events, *stages), [], stages)
        .agg(array(*stage_counts).alias("counts"))
        .select(inline("counts"))
        .where(all_not_null("users"))
    )


def stage_totals(stages: Sequence[str] = CONVERSION_STAGES) -> list[Column]:
    """Return aggregates that pivot ``stage``/``users`` rows into `count_stage_users` columns."""
    user_count = col("users").cast("bigint")
    return [
        total(when(col("stage") == stage, user_count)).alias(STAGE_USER_COLUMNS[stage])
        for stage in stages
    ]


def funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Count users per stage, with conversion from the previous non-empty stage and the first stage.

    This is an open funnel: users count at a stage even if they skipped earlier stages.
    """
    return compute_funnel(users_per_stage(events, stages))


def compute_funnel(stage_counts: DataFrame) -> DataFrame:
    """Build the `funnel` report from ``position``, ``stage`` and ``users`` per non-empty stage."""
    previous_stage_users = lag("users").over(Window.orderBy("position"))
    first_stage_users = F.max(when(col("position") == 1, col("users"))).over(
        Window.orderBy("position")
    )
    return (
        stage_counts.withColumns(
            {
                "stage_cvr_pct": percent("users", previous_stage_users, 1),
                "overall_cvr_pct": percent("users", first_stage_users, 2),
            }
        )
        .orderBy("position")
        .drop("position")
    )


def funnel_dropoff(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Compute drop-off between consecutive stages; the rate is 100% minus stage conversion."""
    stage_window = Window.orderBy("position")
    users_lost = col("users") - col("kept")
    return (
        users_per_stage(events, stages)
        .withColumns(
            {
                "to_stage": lead("stage").over(stage_window),
                "kept": lead("users").over(stage_window),
            }
        )
        .where(all_not_null("to_stage"))
        .withColumn(
            "biggest_leak", users_lost == F.max(users_lost).over(Window.partitionBy())
        )
        .orderBy("position")
        .select(
            col("stage").alias("from_stage"),
            "to_stage",
            users_lost.alias("users_lost"),
            (100 - exact_ratio(col("kept") * 100, "users", 1))
            .cast("double")
            .alias("dropoff_pct"),
            "biggest_leak",
        )
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Compute cart abandonment as the difference between cart user and purchaser counts."""
    stages = (ADD_TO_CART, PURCHASE)
    return compute_cart_abandonment(
        count_stage_users(clean_events(events, *stages), [], stages)
    )


def compute_cart_abandonment(stage_counts: DataFrame) -> DataFrame:
    """Build the `cart_abandonment` report from a row of `count_stage_users` output."""
    return stage_counts.select(
        "atc_users",
        "purchasers",
        (col("atc_users") - col("purchasers")).alias("abandoned"),
        abandonment_pct().alias("abandonment_rate_pct"),
    )


def funnel_by(events: DataFrame, dimension: str) -> DataFrame:
    """Compute conversion and abandonment rates for each ``dimension`` value seen on any event."""
    return compute_conversion_rates(
        count_stage_users(clean_events(events), [dimension], CONVERSION_STAGES),
        dimension,
    )


def compute_conversion_rates(stage_counts: DataFrame, dimension: str) -> DataFrame:
    """Build the `funnel_by` report from `count_stage_users` output grouped by ``dimension``."""
    return stage_counts.select(
        dimension,
        "visitors",
        "purchasers",
        conversion_pct().alias("cvr_pct"),
        abandonment_pct().alias("cart_abandonment_pct"),
    ).orderBy(desc("cvr_pct"), dimension)


def funnel_cube(events: DataFrame) -> DataFrame:
    """Count users per stage by month, channel and device, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 month, 2 channel, 1 device. Stage
    flags are repartitioned by user before being exploded into the eight grouping sets, so, unlike
    with ``cube``, the expanded rows are never shuffled. Spark would size partitions by shuffle
    bytes and ignore the expansion, so the events are counted eagerly to set the partition count.
    """
    dimension_bits = {"month": 4, "channel": 2, "device_type": 1}
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    monthly_events = user_events(events, *STAGES).withColumn(
        "month", period_start("event_ts", "month")
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, events.count() // CUBE_EVENTS_PER_TASK + 1)
    stage_flag_exprs = {
        stage: col("stages").bitwiseAND(2**position) > 0
        for position, stage in enumerate(STAGES, 1)
    }
    flags = (
        monthly_events.groupBy(*dimension_bits, "user_id")
        .agg(bit_or(call_function("shiftleft", lit(1), stage_number())).alias("stages"))
        .repartition(num_partitions, "user_id")
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(dimension_bits))))))
        .withColumns(masked_dimensions)
        .groupBy("user_id", "rolled_up", *dimension_bits)
        .agg(bit_or("stages").alias("stages"))
        .withColumns(stage_flag_exprs)
    )
    return _count_flags(flags, ["rolled_up", *dimension_bits], STAGES).select(
        "rolled_up",
        year_month("month").alias("year_month"),
        "channel",
        "device_type",
        *STAGE_USER_COLUMNS.values(),
    )


def ordered_funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Count users who complete the stages in chronological order, breaking ties by stage order.

    Each user's events are split into short time blocks, and each block is reduced to a state
    transition table from entry stage to exit stage. Applying the tables in order gives the final
    stage. This avoids skew from collecting all of a high-volume user's events in one task.
    """

    def advance_stage(current_stage: Column, step: Column) -> Column:
        return when(step["number"] == current_stage + 1, step["number"]).otherwise(
            current_stage
        )

    step = struct("event_ts", stage_number(stages).alias("number"))
    transitions = transform(
        lit(list(range(len(stages) + 1))),
        lambda entry_stage: aggregate("steps", entry_stage, advance_stage),
    )
    final_stage = aggregate(
        "blocks", lit(0), lambda acc, block: get(block["exits"], acc)
    )
    stage_counts = [
        struct(
            lit(position).alias("stage_order"),
            lit(stage).alias("stage"),
            count_if(col("reached") >= position).alias("users"),
        )
        for position, stage in enumerate(stages, 1)
    ]
    previous_stage_users = lag("users").over(Window.orderBy("stage_order"))
    return (
        user_events(events, *stages)
        .groupBy("user_id", time_block("event_ts").alias("block"))
        .agg(sort_array(collect_set(step)).alias("steps"))
        .select("user_id", struct("block", transitions.alias("exits")).alias("passage"))
        .groupBy("user_id")
        .agg(sort_array(collect_list("passage")).alias("blocks"))
        .select(final_stage.alias("reached"))
        .agg(array(*stage_counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("stage_cvr_pct", percent("users", previous_stage_users))
    )


def strict_cart_abandonment(events: DataFrame) -> DataFrame:
    """Count cart users per device who purchased on that device, only on another, or never."""
    stages = (ADD_TO_CART, PURCHASE)
    identified_events = clean_events(events.where(all_not_null("user_id")), *stages)
    bought_on_device = col(PURCHASE)
    bought_anywhere = col("bought_anywhere")
    return (
        _stage_flags(identified_events, ["device_type"], stages)
        .withColumn(
            "bought_anywhere",
            bool_or(bought_on_device).over(Window.partitionBy("user_id")),
        )
        .where(col(ADD_TO_CART))
        .groupBy("device_type")
        .agg(
            count("*").alias("atc_users"),
            count_if(bought_on_device).alias("bought_same_device"),
            count_if(bought_anywhere & ~bought_on_device).alias("bought_elsewhere"),
            count_if(~bought_anywhere).alias("abandoned"),
        )
        .withColumn("abandonment_rate_pct", percent("abandoned", "atc_users"))
    )


def mobile_gap_uplift(
    events: DataFrame, orders: DataFrame, gap_fraction: float = 0.5
) -> DataFrame:
    """Estimate the quarterly revenue uplift from narrowing the mobile-desktop conversion gap.

    ``gap_fraction`` is the fraction of the gap that mobile is assumed to close.
    """

    def value_for_device(device: str, value: Column) -> Column:
        return F.max(when(col("device_type") == device, value))

    stages = (VISIT, PURCHASE)
    quarterly_events = user_events(events, *stages).withColumn(
        "quarter", period_start("event_ts", "quarter")
    )
    conversion_rates = (
        count_stage_users(quarterly_events, ["quarter", "device_type"], stages)
        .where(col("visitors") > 0)
        .groupBy("quarter")
        .agg(
            coalesce(value_for_device("mobile", col("visitors")), lit(0)).alias(
                "mobile_visitors"
            ),
            value_for_device("mobile", ratio("purchasers", "visitors")).alias(
                "mobile_cvr"
            ),
            value_for_device("desktop", ratio("purchasers", "visitors")).alias(
                "desktop_cvr"
            ),
        )
    )
    mobile_aov = (
        deduplicate_orders(
            orders.where(col("device_type") == "mobile"), "order_ts", "total_amount"
        )
        .groupBy(period_start("order_ts", "quarter").alias("quarter"))
        .agg(mean("total_amount", None).alias("mobile_aov"))
    )
    gap = col("desktop_cvr") - col("mobile_cvr")
    return conversion_rates.join(mobile_aov, "quarter", "left").withColumns(
        {
            "quarter": year_quarter("quarter"),
            "extra_revenue": gap_fraction
            * gap
            * col("mobile_visitors")
            * col("mobile_aov"),
        }
    )


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users at each of the five stages, with step and overall conversion."""
    return funnel(open_shop(spark, data_dir).events)


def run_funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off at each funnel step and flag the step that loses the most users."""
    return funnel_dropoff(open_shop(spark, data_dir).events)


def run_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart abandonment by comparing cart user and purchaser counts."""
    return cart_abandonment(open_shop(spark, data_dir).events)


def run_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and cart abandonment rates by device type."""
    return funnel_by(open_shop(spark, data_dir).events, "device_type")


def run_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per stage for every combination of the month, channel and device filters."""
    return funnel_cube(open_shop(spark, data_dir).events)


def run_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who completed the funnel stages in order."""
    return ordered_funnel(open_shop(spark, data_dir).events)


def run_strict_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart abandonment by device, counting cross-device purchasers separately."""
    return strict_cart_abandonment(open_shop(spark, data_dir).events)


def run_mobile_gap_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quarterly revenue uplift from halving the mobile-desktop conversion gap."""
    shop = open_shop(spark, data_dir)
    return mobile_gap_uplift(shop.events, shop.orders)
