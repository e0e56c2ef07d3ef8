"""Tests that the skew helpers match plain joins and windows and spread hot keys over partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lead,
    lit,
    spark_partition_id,
    when,
)

from storefront.operators import skew
from storefront.operators.skew import (
    running_max,
    running_min,
    running_sum,
    salted_join,
    value_bucket,
    with_next_value,
    with_running_aggregates,
)
from tests.tables import assert_same_rows, rows


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: a third of the rows share a hot key and a third have null keys."""
    key = when(col("id") < 20_000, 7).when(col("id") >= 40_000, col("id") % 500)
    return spark.range(60_000).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(make):
    return make.plain(key=[7, 7, 8, 9, None, 9999], name=list("abcdef"))


@pytest.fixture(scope="module")
def series(make):
    rng = Random(3)
    return make.plain(
        key=[rng.choice(["hot", "hot", "a", "b", None]) for _ in range(400)],
        time=rng.sample(range(-2000, 2000), 400),
        value=[rng.choice([None, rng.randint(-9, 9)]) for _ in range(400)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    salted = salted_join(facts, lookup, ["key"], ["id"], how)
    assert_same_rows(salted, rows(facts.join(lookup, "key", how)))


def test_salted_join_spreads_hot_and_null_keys(facts, lookup, as_if_large):
    joined = salted_join(facts, lookup.dropDuplicates(["key"]), ["key"], ["id"], "left")
    partition_sizes = [
        size for _, size in rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 12_000


@pytest.mark.parametrize("limit", [100, 1000])
def test_lookup_is_broadcast_only_within_size_limit(
    facts, lookup, limit, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    joined = skew.lookup_join(facts, lookup, ["key"], ["id"])
    joined.explain()
    assert ("_salt" in capsys.readouterr().out) == (limit == 100)
    assert_same_rows(joined, rows(facts.join(lookup, "key", "left")))


@pytest.mark.parametrize("by_time", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window(series, keys, by_time, as_if_large):
    value = col("value")
    aggregates = {
        "sum": running_sum(value),
        "min": running_min(value),
        "max": running_max(value),
    }
    window = (
        Window.partitionBy(*keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = series.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        F.min(value).over(window),
        F.max(value).over(window),
    )
    bucket = floor(col("time") / 100) if by_time else None
    assert_same_rows(
        with_running_aggregates(series, keys, bucket, ["time"], aggregates),
        rows(expected),
    )


def test_rows_with_same_timestamp_are_split_across_partitions(
    facts, as_if_large, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "32"})
    skewed = facts.select("id", lit("guest").alias("key"), lit(0).alias("time"))
    result = with_running_aggregates(
        skewed, ["key"], None, ["time", "id"], {"n": running_sum(lit(1))}
    )
    partition_counts = rows(
        result.groupBy(spark_partition_id()).agg(count_if(col("n") == col("id")))
    )
    assert sum(size for _, size in partition_counts) == 60_000
    assert max(size for _, size in partition_counts) < 15_000


@pytest.mark.parametrize("by_time", [True, False])
def test_with_next_value_matches_lead(series, by_time, as_if_large):
    window = Window.partitionBy("key").orderBy("time")
    expected = series.withColumn("n", lead("value").over(window))
    bucket = floor(col("time") / 100) if by_time else None
    assert_same_rows(
        with_next_value(series, ["key"], bucket, ["time"], "value", "n"), rows(expected)
    )


def test_value_buckets_are_non_decreasing(make):
    values = [-1e12, -5.0, -0.01, 0.0, 0.01, 1.0, 1000.0, 1000.01, 1e15]
    buckets = rows(make.plain(value=values).select(value_bucket("value")))
    assert buckets == sorted(buckets)
