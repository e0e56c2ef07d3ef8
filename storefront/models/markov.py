"""Markov chain attribution by removal effect: the share of conversions lost without a channel.

Journeys are modelled as a first-order Markov chain over the channels. In its fundamental matrix,
``N[i, j]`` is the expected number of visits to channel j starting from i. Then
``visits[c] / N[c, c]`` journeys reach c, and each converts from there with probability
``(N @ convert)[c]``. These are the conversions lost by removing c, so a single matrix gives the
removal effects of all channels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, when

from storefront.functions.numbers import ratio, total
from storefront.functions.stages import PURCHASE
from storefront.operators.attribution import touches
from storefront.operators.facts import user_events
from storefront.operators.skew import (
    all_not_null,
    salted_join,
    union_all,
    with_next_value,
)
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

# Maximum number of channels in a matrix collected to the driver.
MAX_DENSE_CHANNELS = 256
TOLERANCE = 1e-15

# Sparse matrices use coordinate (COO) format: row, column, value.
_MATRIX_COLUMNS = ["channel", "next", "chance"]


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions from ``channel`` to ``next`` across all journeys.

    A journey is a user's visits up to their first purchase. Its final transition has a null
    ``next``, with the outcome in ``converted``.
    """
    first_purchases = (
        user_events(events, PURCHASE)
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("bought"))
    )
    purchase_ts = col("bought")
    journeys = salted_join(
        touches(events), first_purchases, ["user_id"], ["moment"], "left"
    ).where(purchase_ts.isNull() | (col("moment") <= purchase_ts))
    order_by = ["moment", "channel"]
    return (
        with_next_value(journeys, ["user_id"], None, order_by, "channel", "next")
        .withColumn("converted", col("next").isNull() & purchase_ts.isNotNull())
        .groupBy("channel", "next", "converted")
        .count()
    )


def markov_attribution(
    events: DataFrame, max_dense: int = MAX_DENSE_CHANNELS
) -> DataFrame:
    """Compute each channel's removal effect and attribute conversions in proportion to it."""
    chain = checkpoint_to_table(
        count_transitions(events)
        .withColumn("visits", F.sum("count").over(Window.partitionBy("channel")))
        .withColumn("chance", ratio("count", "visits"))
    )
    converted = col("converted")
    channels = chain.groupBy("channel").agg(
        F.max("visits").alias("visits"),
        total(when(converted, col("chance"))).alias("convert"),
    )
    transitions = chain.where(all_not_null("next")).select(*_MATRIX_COLUMNS)
    if channels.count() <= max_dense:
        stats = _absorption_stats(_fundamental_matrix(transitions, channels), channels)
    else:
        hubs = channels.orderBy(desc("visits"), "channel").limit(max_dense)
        stats = _absorption_stats_via_hubs(
            transitions, channels, checkpoint_to_table(hubs)
        )

    conversions = chain.agg(total(when(converted, col("count")))).scalar()
    lost_conversions = col("visits") / col("returns") * col("convert")
    return stats.join(channels.drop("convert"), "channel").select(
        "channel",
        ratio(lost_conversions, conversions).alias("removal_effect"),
        (
            ratio(lost_conversions, F.sum(lost_conversions).over(Window.partitionBy()))
            * conversions
        ).alias("attributed_conversions"),
    )


def _absorption_stats(expected_visits: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each channel's diagonal entry (``returns``) and conversion probability (``convert``)."""
    conversion_probs = channels.select(col("channel").alias("next"), "convert")
    return (
        expected_visits.join(conversion_probs, "next")
        .groupBy("channel")
        .agg(
            total(when(col("channel") == col("next"), col("chance"))).alias("returns"),
            F.sum(col("chance") * col("convert")).alias("convert"),
        )
    )


def _fundamental_matrix(transitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the fundamental matrix ``N`` as the sum of the powers of the transition matrix.

    This runs on the driver, so callers must limit the number of channels. It avoids matrix
    inversion because numpy's implementation can deadlock in a process that has started a JVM.
    """
    labels = pd.Index([row.channel for row in channels.collect()], dtype=object)
    entries = transitions.toArrow().to_pandas()
    expected_visits = np.eye(len(labels))
    power = np.zeros((len(labels), len(labels)))
    power[labels.get_indexer(entries.channel), labels.get_indexer(entries.next)] = (
        entries.chance
    )
    while (power > TOLERANCE).any():
        expected_visits = expected_visits + expected_visits @ power
        power = power @ power
    rows, columns = np.nonzero(expected_visits > 0)
    coords = [pa.array(labels[indices], pa.string()) for indices in (rows, columns)]
    return transitions.sparkSession.createDataFrame(
        pa.table([*coords, expected_visits[rows, columns]], _MATRIX_COLUMNS)
    )


def _absorption_stats_via_hubs(
    transitions: DataFrame, channels: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Compute `_absorption_stats` for a chain with many rare channels, without materializing ``N``.

    ``pre_hub_visits`` holds the expected visits before reaching the next hub, and
    ``next_hub_probs`` the probability that each hub is reached next. Both stay sparse, and
    ``N = pre_hub_visits + next_hub_probs @ N(hubs) @ pre_hub_visits``.
    """

    def filter_by_hubs(
        matrix: DataFrame, join_key: str, how: str = "left_semi"
    ) -> DataFrame:
        return matrix.join(
            broadcast(hubs.select("channel").toDF(join_key)), join_key, how
        ).select(*_MATRIX_COLUMNS)

    pre_hub_visits = channels.select("channel", "channel", lit(1.0)).toDF(
        *_MATRIX_COLUMNS
    )
    power = filter_by_hubs(transitions, "next", "left_anti")
    while not power.where(col("chance") > TOLERANCE).isEmpty():
        pre_hub_visits = checkpoint_to_table(
            _sum_matrix_terms(
                union_all(
                    [pre_hub_visits, _matrix_product_terms(pre_hub_visits, power)]
                )
            )
        )
        power = checkpoint_to_table(
            _sum_matrix_terms(_matrix_product_terms(power, power))
        )
    next_hub_probs = checkpoint_to_table(
        _sum_matrix_terms(
            _matrix_product_terms(pre_hub_visits, filter_by_hubs(transitions, "next"))
        )
    )
    hub_visits = _fundamental_matrix(filter_by_hubs(next_hub_probs, "channel"), hubs)

    pre_hub_stats = checkpoint_to_table(_absorption_stats(pre_hub_visits, channels))
    conversion_via_hubs = _absorption_stats(
        next_hub_probs, _absorption_stats(hub_visits, pre_hub_stats)
    ).drop("returns")
    returns_via_hubs = (
        next_hub_probs.toDF("channel", "entered", "there")
        .join(
            filter_by_hubs(pre_hub_visits, "channel").toDF("left", "channel", "back"),
            "channel",
        )
        .join(
            broadcast(hub_visits.toDF("entered", "left", "between")),
            ["entered", "left"],
        )
        .select(
            "channel", (col("there") * col("between") * col("back")).alias("returns")
        )
    )
    return (
        union_all([pre_hub_stats, conversion_via_hubs, returns_via_hubs])
        .groupBy("channel")
        .agg(F.sum("returns").alias("returns"), F.sum("convert").alias("convert"))
    )


def _matrix_product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unaggregated terms of the product of two sparse matrices."""
    return (
        left.toDF("channel", "via", "first")
        .join(right.toDF("via", "next", "second"), "via")
        .select("channel", "next", (col("first") * col("second")).alias("chance"))
    )


def _sum_matrix_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("channel", "next").agg(F.sum("chance").alias("chance"))


def run_markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by their removal effect."""
    return markov_attribution(open_shop(spark, data_dir).events)
