"""Popularity-based product recommendations, weighted by each buyer's category affinity.

The model assumes a buyer picks a product group (``shelf``), then a product in it by popularity.
Each category is a group weighted by the number of products the buyer purchased from it, and the
full catalogue is an additional group for every buyer. Only the top products in a buyer's groups
are candidates, which avoids a cross join of buyers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_sub,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from storefront.functions.calendar import to_date
from storefront.functions.numbers import ratio
from storefront.functions.text import clean_labels
from storefront.operators.facts import user_orders
from storefront.operators.skew import (
    all_not_null,
    running_sum,
    salted_join,
    with_running_aggregates,
)
from storefront.schema import ORDER_ITEMS
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

NUM_RECOMMENDATIONS = 5
HOLDOUT_DAYS = 90
# Weight of the full catalogue, as an equivalent number of products purchased from a category.
CATALOGUE_WEIGHT = 1

_CATALOGUE = "all"
_TIE_BLOCKS = 1024
_PAGE_SIZE = 1024


def purchase_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``user_id``, ``day``, ``product_id`` and ``category`` for items of known orders."""
    line_items = items.where(all_not_null("product_id")).select(
        "order_id", "product_id", "category"
    )
    distinct_items = clean_labels(line_items, ORDER_ITEMS).distinct()
    return salted_join(
        distinct_items, user_orders(orders), ["order_id"], ["product_id"]
    ).select("user_id", to_date("order_ts").alias("day"), "product_id", "category")


def recommend(history: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """For each buyer in `purchase_history`, return the ``top_k`` products only others bought."""
    purchased = checkpoint_to_table(
        history.groupBy("user_id", "product_id").agg(
            F.min("category").alias("category")
        )
    )
    rankings = checkpoint_to_table(_rank_products_by_popularity(purchased))
    product_groups = rankings.select("product_id", "shelf")
    weight = when(col("shelf") == _CATALOGUE, CATALOGUE_WEIGHT).otherwise(col("count"))
    # Take one extra candidate per product purchased in the group, so enough survive the anti join.
    # Generate positions in pages, since a shared account may have bought most of the catalogue.
    max_position = col("count") + top_k - 1
    page_start = col("page")
    positions = sequence(page_start, least(page_start + _PAGE_SIZE - 1, max_position))
    candidates = (
        salted_join(purchased, product_groups, ["product_id"], ["user_id"])
        .groupBy("user_id", "shelf")
        .count()
        .withColumn("page", explode(sequence(lit(0), max_position, lit(_PAGE_SIZE))))
        .repartition("user_id", "shelf", "page")
        .select(
            "user_id",
            "shelf",
            weight.alias("weight"),
            explode(positions).alias("position"),
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        salted_join(candidates, rankings, ["shelf", "position"], ["user_id"])
        .groupBy("user_id", "product_id")
        .agg(F.max(col("weight") * col("share")).alias("score"))
        .join(purchased, ["user_id", "product_id"], "left_anti")
        .select("user_id", row_number().over(rank_window).alias("place"), "product_id")
        .where(col("place") <= top_k)
    )


def _rank_products_by_popularity(purchased: DataFrame) -> DataFrame:
    """Return each product's 0-based ``position`` and buyer ``share``, by category and overall."""
    category = concat_ws(":", lit("category"), "usual.category")
    buyer_counts = (
        purchased.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("buyers"),
            F.max(struct("count", "category")).alias("usual"),
        )
        .withColumn("shelf", explode(array(category, lit(_CATALOGUE))))
    )
    totals = buyer_counts.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    # Most products tie at a few buyers; a hash breaks the ties and avoids skew when ranking.
    rank_bucket = struct(-col("buyers"), pmod(xxhash64("product_id"), lit(_TIE_BLOCKS)))
    ranked = with_running_aggregates(
        salted_join(buyer_counts, totals, ["shelf"], ["product_id"]),
        ["shelf"],
        rank_bucket,
        ["product_id"],
        {"position": running_sum(lit(1))},
    )
    return ranked.select(
        "shelf",
        "position",
        "product_id",
        ratio("buyers", "shelf_buyers").alias("share"),
    )


def run_next_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per buyer, holding out the last 90 days for evaluation."""
    shop = open_shop(spark, data_dir)
    history = checkpoint_to_table(purchase_history(shop.orders, shop.order_items))
    cutoff = history.agg(date_sub(F.max("day"), HOLDOUT_DAYS)).scalar()
    return recommend(history.where(col("day") <= cutoff))
