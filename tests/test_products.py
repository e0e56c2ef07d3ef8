"""Tests for catalog reports, co-purchased product pairs and bundle groups."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit

from storefront.operators import baskets, catalog
from storefront.operators.components import connected_components
from tests.tables import assert_same_rows, rows


def test_top_products_breaks_ties_by_product_id_with_nulls_last(make):
    items = make.order_items(
        "product_id category unit_price",
        ("b", "toys", "5"),
        ("a", None, "5"),
        ("a", "toys", "5"),
        ("0", "toys", None),
        (None, "toys", "99"),
    )
    assert rows(catalog.top_products(items, 3), "product_id", "category") == [
        ("a", "toys"),
        ("a", None),
        ("b", "toys"),
    ]


def test_category_order_value_is_weighted_by_line_item_count(make):
    orders = make.orders("order_id total_amount", ("big", "100"), ("small", "20"))
    items = make.order_items(
        "order_id", ("big",), ("big",), ("big",), ("small",), ("unknown",)
    )
    assert rows(catalog.category_order_value(orders, items)) == [("x", 80.0, 2, 10.0)]


@pytest.mark.parametrize("rare_orders", [1, 4, 99])
def test_pairs_match_brute_force_when_orders_span_many_tiles(make, rare_orders):
    rng = Random(5)
    sizes = [40, 40, 25, *(rng.randint(1, 5) for _ in range(60))]
    orders = [sorted(rng.sample(range(60), size)) for size in sizes]
    order_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(pair for order in orders for pair in combinations(order, 2))
    items = make.plain(
        order_id=[order_id for order_id, order in enumerate(orders) for _ in order],
        product_id=[product for order in orders for product in order],
    )
    assert_same_rows(
        baskets.find_repeated_pairs(items, tile_products=4, rare_orders=rare_orders),
        [
            (a, b, n, order_counts[a], order_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def test_full_catalog_order_does_not_cause_pair_explosion(spark):
    products = spark.range(100_000).toDF("product_id")
    wholesale_order = products.withColumn("order_id", lit(-1))
    two_item_orders = products.withColumn("order_id", floor(col("product_id") / 2))
    pairs = baskets.find_repeated_pairs(wholesale_order.union(two_item_orders))
    assert rows(pairs.groupBy("orders_both").count()) == [(2, 50_000)]


def test_overlapping_large_orders_yield_no_spurious_candidates(spark):
    # Any two of these 600 orders share one product: 107 million pairs, none of them repeated.
    grid = spark.range(360_000).selectExpr(
        "id as product_id", "id div 600 as a", "id % 600 as b"
    )
    items = grid.where("a < b").selectExpr(
        "product_id", "explode(array(a, b)) as order_id"
    )
    assert rows(baskets.find_repeated_pairs(items)) == []


@pytest.mark.parametrize("with_other_orders", [False, True])
def test_repeated_wholesale_order_forms_single_bundle(spark, with_other_orders):
    orders = "-1, -2, id div 3" if with_other_orders else "-1, -2"
    items = spark.range(100_000).selectExpr(
        "id product_id", f"explode(array({orders})) order_id"
    )
    groups = (
        baskets.product_bundle_groups(items).groupBy("group_id", "group_size").count()
    )
    assert rows(groups) == [(0, 100_000, 100_000)]


def test_bundles_match_brute_force(make):
    rng = Random(9)
    order_counts = [1, 3, 11, 12, 25]
    product_orders = {
        n: set(rng.sample(range(260), rng.choice(order_counts))) for n in range(90)
    }
    product_orders |= {90 + n: product_orders[n] for n in range(10)}
    group_ids = {product: product for product in product_orders}
    for (a, orders_a), (b, orders_b) in combinations(product_orders.items(), 2):
        if len(orders_a & orders_b) >= 2 and 10 * len(orders_a & orders_b) >= len(
            orders_a | orders_b
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                product: low if old == high else old
                for product, old in group_ids.items()
            }
    sizes = Counter(group_ids.values())
    assert 20 < len(sizes) < 80
    items = make.plain(
        order_id=[order for orders in product_orders.values() for order in orders],
        product_id=[
            product for product, orders in product_orders.items() for _ in orders
        ],
    )
    expected = [
        (product, group_id, sizes[group_id]) for product, group_id in group_ids.items()
    ]
    assert_same_rows(baskets.product_bundle_groups(items), expected)


def test_connected_components_handles_long_unordered_chains(make):
    chain = Random(2).sample(range(100, 1100), 1000)
    edges = [
        *pairwise(chain),
        *((9, leaf) for leaf in range(1, 9)),
        (3, 4),
        (4, 3),
        (50, 50),
    ]
    roots = connected_components(
        make.plain(a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert_same_rows(
        roots,
        [
            *((node, 100) for node in range(101, 1100)),
            *((node, 1) for node in range(2, 10)),
        ],
    )
