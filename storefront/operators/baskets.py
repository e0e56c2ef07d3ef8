"""Market basket analysis: product pairs for cross-selling and product groups for bundles.

Enumerating the product pairs of each order is quadratic in order size, which is too expensive for
wholesale orders. These mostly contain rare products, which have few order pairs, and two products
share two orders if and only if they share an order pair. Rare products are therefore matched on
order pairs, which produces no false candidates. Only common products are paired with the other
products in their orders.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from storefront.functions.numbers import ratio
from storefront.operators.components import connected_components
from storefront.operators.skew import all_not_null, salted_join, union_all
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

TILE_PRODUCTS = 256
MAX_RARE_ORDERS = 11
MIN_BUNDLE_OVERLAP = Fraction(1, 10)


def basket_contents(items: DataFrame) -> DataFrame:
    """Return the distinct, non-null (``order_id``, ``product_id``) pairs."""
    columns = ("order_id", "product_id")
    return checkpoint_to_table(
        items.where(all_not_null(*columns)).select(*columns).distinct()
    )


def find_repeated_pairs(
    baskets: DataFrame,
    tile_products: int = TILE_PRODUCTS,
    rare_orders: int = MAX_RARE_ORDERS,
) -> DataFrame:
    """Return the product pairs that share at least two orders, with exact order counts.

    ``tile_products`` and ``rare_orders`` only tune performance; they don't affect the result.
    """
    order_products = _with_product_stats(baskets)
    rare_cooccurrences = _generate_cooccurrences(
        _explode_order_pairs(order_products, rare_orders), lit(True), tile_products
    )
    # Products that share k orders co-occur in k (k - 1) / 2 order pairs; solve for k.
    shared_orders = (
        F.round((1 + sqrt(1 + 8 * count("*"))) / 2).cast("bigint").alias("orders_both")
    )
    rare_pairs = _flatten_pairs(rare_cooccurrences.groupBy("a", "b").agg(shared_orders))
    return rare_pairs.union(
        _find_common_product_pairs(
            order_products, rare_orders, Fraction(0), tile_products
        )
    )


def _with_product_stats(baskets: DataFrame) -> DataFrame:
    """Return ``order_id`` and a ``product`` struct of ``id``, ``orders`` and ``home``.

    ``orders`` is the product's order count and ``home`` is its largest order. Products with a
    single order are dropped, since they can't share two.
    """
    order_sizes = baskets.groupBy("order_id").count()
    product_stats = struct(
        col("product_id").alias("id"),
        count("*").alias("orders"),
        F.max(struct("count", "order_id")).alias("home"),
    )
    products = (
        salted_join(baskets, order_sizes, ["order_id"], ["product_id"])
        .groupBy("product_id")
        .agg(product_stats.alias("product"))
        .where(col("product.orders") > 1)
    )
    enriched = salted_join(baskets, products, ["product_id"], ["order_id"])
    return checkpoint_to_table(enriched.select("order_id", "product"))


def _explode_order_pairs(order_products: DataFrame, rare_orders: int) -> DataFrame:
    """Return one row per rare product and pair of its orders, with the pair as ``order_id``."""
    return (
        order_products.where(col("product.orders") <= rare_orders)
        .groupBy("product")
        .agg(collect_list("order_id").alias("own"))
        .withColumn("first", explode("own"))
        .withColumn("second", explode("own"))
        .where(col("first") < col("second"))
        .select(struct("first", "second").alias("order_id"), "product")
    )


def _find_common_product_pairs(
    order_products: DataFrame,
    rare_orders: int,
    min_overlap: Fraction,
    tile_products: int = TILE_PRODUCTS,
) -> DataFrame:
    """Return repeated pairs with a common product and Jaccard similarity >= ``min_overlap``.

    Such a pair always shares an order that is neither product's largest (``home``). Candidates
    are therefore generated without each product's largest order, and one lookup per candidate
    corrects the count: only the smaller of the two excluded orders can contain both products.
    Pairs whose order counts can't reach ``min_overlap`` are pruned before the shuffle.
    """
    a, b = col("a"), col("b")

    def meets_thresholds(shared_orders: Column) -> Column:
        union_size = a["orders"] + b["orders"] - shared_orders
        return (shared_orders >= 2) & (
            shared_orders * min_overlap.denominator
            >= union_size * min_overlap.numerator
        )

    without_largest_order = order_products.where(
        col("order_id") != col("product.home.order_id")
    )
    lookup_product_id = when(a["home"] <= b["home"], b["id"]).otherwise(a["id"])
    order_lookup = order_products.select(
        "order_id", col("product.id").alias("visitor"), lit(1).alias("met")
    )
    return _flatten_pairs(
        _generate_cooccurrences(
            without_largest_order, col("product.orders") > rare_orders, tile_products
        )
        .where(meets_thresholds(least(a["orders"], b["orders"])))
        .groupBy("a", "b")
        .count()
        .where(meets_thresholds(col("count") + 1))
        .withColumns(
            {
                "order_id": least(a["home"], b["home"])["order_id"],
                "visitor": lookup_product_id,
            }
        )
        .join(order_lookup, ["order_id", "visitor"], "left")
        .withColumn("orders_both", col("count") + coalesce("met", lit(0)))
        .where(meets_thresholds(col("orders_both")))
    )


def _generate_cooccurrences(
    order_products: DataFrame, is_anchor: Column, tile_products: int
) -> DataFrame:
    """Return pairs ``a`` < ``b``, once per shared order, where either matches ``is_anchor``.

    An order's anchor products (left) and all its products (right) are hashed into buckets of about
    ``tile_products``. Each pair of buckets is a tile, so a large order is spread over many tasks.
    """
    bucket_counts = order_products.groupBy("order_id").agg(
        ceil(count_if(is_anchor) / tile_products).alias("lefts"),
        ceil(count("*") / tile_products).alias("rights"),
        count("*").alias("products"),
    )
    eligible_orders = bucket_counts.where((col("lefts") > 0) & (col("products") > 1))
    is_left, other_bucket, left, right = map(col, ("is_left", "other", "left", "right"))
    num_left_buckets = col("lefts")
    num_right_buckets = col("rights")
    bucket = pmod(
        xxhash64("product.id"),
        when(is_left, num_left_buckets).otherwise(num_right_buckets),
    )
    num_other_buckets = when(is_left, num_right_buckets).otherwise(num_left_buckets)
    flagged_product = struct("product", is_anchor.alias("leads"))
    return (
        salted_join(order_products, eligible_orders, ["order_id"], ["product.id"])
        .withColumn("is_left", explode(lit([False, True])))
        .where(is_anchor | ~is_left)
        .withColumn("other", explode(sequence(lit(0), num_other_buckets - 1)))
        .groupBy(
            "order_id",
            when(is_left, array(bucket, other_bucket)).otherwise(
                array(other_bucket, bucket)
            ),
        )
        .agg(
            collect_list(when(is_left, col("product"))).alias("lefts"),
            collect_list(when(~is_left, flagged_product)).alias("rights"),
        )
        .select(explode("lefts").alias("left"), "rights")
        .select(left, inline("rights").alias("right", "leads"))
        .where(~col("leads") | (left["id"] < right["id"]))
        .select(least(left, right).alias("a"), greatest(left, right).alias("b"))
    )


def _flatten_pairs(pairs: DataFrame) -> DataFrame:
    counts = pairs.select("a.id", "b.id", "orders_both", "a.orders", "b.orders")
    return counts.toDF("product_a", "product_b", "orders_both", "orders_a", "orders_b")


def _build_star_edges(members: DataFrame, group_col: str) -> DataFrame:
    """Link each ``product_id`` to its group's smallest (``first``), avoiding all-pairs edges."""
    min_ids = members.groupBy(group_col).agg(F.min("product_id").alias("first"))
    return salted_join(members, min_ids, [group_col], ["product_id"]).select(
        "product_id", "first"
    )


def _build_bundle_edges(baskets: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Build a reduced edge set with the same connected components as the full product graph.

    Products with identical order sets collapse into one node. Two rare products that share two
    orders always meet ``min_overlap``, so the products of each order pair are linked as a star.
    """
    fingerprint = [
        bit_xor(xxhash64(lit(seed), "order_id")).alias(seed) for seed in "ab"
    ]
    order_sets = baskets.groupBy("product_id").agg(
        struct(count("*").alias("size"), *fingerprint).alias("orders")
    )
    equivalence_edges = checkpoint_to_table(
        _build_star_edges(order_sets.where(col("orders.size") > 1), "orders")
    )
    nodes = equivalence_edges.where(col("product_id") == col("first")).select(
        "product_id"
    )
    order_products = _with_product_stats(
        checkpoint_to_table(salted_join(baskets, nodes, ["product_id"], ["order_id"]))
    )

    rare_orders = (
        min(MAX_RARE_ORDERS, 1 // min_overlap + 1) if min_overlap else MAX_RARE_ORDERS
    )
    rare_order_pairs = _explode_order_pairs(order_products, rare_orders).withColumn(
        "product_id", col("product.id")
    )
    common_edges = _find_common_product_pairs(
        order_products, rare_orders, min_overlap
    ).select("product_a", "product_b")
    return union_all(
        [
            equivalence_edges,
            _build_star_edges(rare_order_pairs, "order_id"),
            common_edges.toDF(*equivalence_edges.columns),
        ]
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Return `find_repeated_pairs` with lift: shared orders over those expected by chance."""
    baskets = basket_contents(items)
    total_orders = baskets.agg(count_distinct("order_id")).scalar()
    observed = col("orders_both").cast("double") * total_orders
    expected = col("orders_a").cast("double") * col("orders_b")
    return find_repeated_pairs(baskets).withColumn("lift", ratio(observed, expected))


def product_bundle_groups(
    items: DataFrame, min_overlap: Fraction = MIN_BUNDLE_OVERLAP
) -> DataFrame:
    """Assign each product to a group: its connected component in the co-purchase graph.

    A repeated pair forms an edge if the Jaccard similarity of its order sets is at least
    ``min_overlap``. The group id is the smallest product id in the group.
    """
    baskets = basket_contents(items)
    roots = connected_components(
        _build_bundle_edges(baskets, min_overlap).distinct()
    ).toDF("product_id", "root")
    product_groups = (
        baskets.select("product_id")
        .distinct()
        .join(roots, "product_id", "left")
        .select("product_id", coalesce("root", "product_id").alias("group_id"))
    )
    group_sizes = product_groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(
        product_groups, group_sizes, ["group_id"], ["product_id"]
    ).select("product_id", "group_id", "group_size")


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs for cross-selling."""
    return products_bought_together(open_shop(spark, data_dir).order_items)


def run_product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are frequently bought together."""
    return product_bundle_groups(open_shop(spark, data_dir).order_items)
