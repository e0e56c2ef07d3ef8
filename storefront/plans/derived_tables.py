"""Derived tables built from the raw tables for downstream queries. Each run is a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators.buyers import customer_profiles
from storefront.operators.sessions import sessionize
from storefront.operators.sketches import (
    active_users_from_sketches,
    daily_visitor_sketches,
)
from storefront.session import new_scratch_dir
from storefront.sources.shop import open_shop
from storefront.sources.store import publish


def run_sessionize_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a session table from the events. Over 30 minutes of inactivity ends a session."""
    output_dir = output_dir or new_scratch_dir(spark, "sessions")
    return publish(
        sessionize(open_shop(spark, data_dir).events), f"{output_dir}/sessions"
    )


def run_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of every registered user: signup, activity, funnel progress and spend."""
    output_dir = output_dir or new_scratch_dir(spark, "profiles")
    return publish(
        customer_profiles(open_shop(spark, data_dir)), f"{output_dir}/profiles"
    )


def run_approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily visitor sketches and estimate active users per period from the sketches alone."""
    output_dir = output_dir or new_scratch_dir(spark, "visitor-sketches")
    sketches = daily_visitor_sketches(open_shop(spark, data_dir).events)
    return active_users_from_sketches(
        publish(sketches, f"{output_dir}/visitor_sketches")
    )
