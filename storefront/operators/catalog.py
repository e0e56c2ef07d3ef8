"""Sales metrics by category and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    row_number,
    when,
)

from storefront.functions.calendar import period_start, year_month
from storefront.functions.numbers import to_dollars, mean, percent_of_total, ratio
from storefront.operators.facts import deduplicate_order_items, deduplicate_orders
from storefront.operators.skew import all_not_null, salted_join
from storefront.sources.shop import open_shop


def _aggregate_sales_by(items: DataFrame, *keys: str) -> DataFrame:
    return (
        deduplicate_order_items(items, *keys)
        .groupBy(*keys)
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("line_total").alias("sales"),
            mean("unit_price").alias("avg_unit_price"),
            F.sum("quantity").alias("units_sold"),
        )
    )


def category_performance(items: DataFrame) -> DataFrame:
    """Return orders, revenue, revenue share, mean unit price per line and units by category."""
    return (
        _aggregate_sales_by(items, "category")
        .select(
            "category",
            "orders",
            to_dollars("sales", 0).alias("revenue"),
            percent_of_total("sales").alias("revenue_share_pct"),
            "avg_unit_price",
            "units_sold",
        )
        .orderBy(desc("revenue"), "category")
    )


def top_products(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue. A product in two categories is ranked once for each."""
    return (
        _aggregate_sales_by(
            items.where(all_not_null("product_id")), "product_id", "category"
        )
        .orderBy(desc_nulls_last("sales"), "product_id", asc_nulls_last("category"))
        .limit(top_n)
        .select(
            "product_id",
            "category",
            col("orders").alias("times_ordered"),
            "units_sold",
            to_dollars("sales").alias("total_revenue"),
            col("avg_unit_price").alias("avg_price"),
        )
    )


def category_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return average order value per category, weighting orders by their lines in that category.

    Line items are aggregated by order and category first, so a large order adds few rows to the join.
    """
    weight = when(all_not_null("total_amount"), col("lines"))
    return (
        deduplicate_order_items(items, "category")
        .groupBy("order_id", "category")
        .agg(
            count("*").alias("lines"),
            F.sum("unit_price").alias("prices"),
            count("unit_price").alias("priced_lines"),
        )
        .join(deduplicate_orders(orders, "total_amount"), "order_id")
        .groupBy("category")
        .agg(
            ratio(F.sum(weight * col("total_amount")), F.sum(weight), 2).alias(
                "avg_order_value"
            ),
            count("*").alias("order_count"),
            ratio(F.sum("prices"), F.sum("priced_lines"), 2).alias("avg_unit_price"),
        )
        .orderBy(desc("avg_order_value"), "category")
    )


def category_monthly_bestsellers(
    orders: DataFrame, items: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue per month and category, breaking ties by smallest id."""
    valid_items = items.where(
        all_not_null("product_id", "category", "quantity", "unit_price")
    )
    order_months = deduplicate_orders(
        orders.where(all_not_null("order_ts")), "order_ts"
    ).select("order_id", period_start("order_ts", "month").alias("month"))
    line_items = deduplicate_order_items(valid_items, "product_id", "category")
    rank_window = Window.partitionBy("month", "category").orderBy(
        desc("sales"), "product_id"
    )
    return (
        salted_join(line_items, order_months, ["order_id"], ["item_id"])
        .groupBy("month", "category", "product_id")
        .agg(F.sum("line_total").alias("sales"), F.sum("quantity").alias("units_sold"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            year_month("month").alias("year_month"),
            "category",
            "place",
            "product_id",
            to_dollars("sales").alias("revenue"),
            "units_sold",
        )
    )


def run_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units sold by category."""
    return category_performance(open_shop(spark, data_dir).order_items)


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue."""
    return top_products(open_shop(spark, data_dir).order_items)


def run_category_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average order value by category."""
    shop = open_shop(spark, data_dir)
    return category_order_value(shop.orders, shop.order_items)


def run_category_monthly_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three products by revenue per category and month."""
    shop = open_shop(spark, data_dir)
    return category_monthly_bestsellers(shop.orders, shop.order_items)
