"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and the number of edges never increases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from storefront.operators.skew import salted_join
from storefront.session import checkpoint_to_table


def connected_components(
    input_edges: DataFrame, contract_fn: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns, the endpoints of an undirected edge. ``contract_fn`` can
    replace the small-star step to reduce iterations. It must take and return edges (``high``,
    ``low``), preserve the components, and at least connect the smaller neighbours of every node.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).where(col("high") != col("low"))
    edges = checkpoint_to_table(contract_fn(edges) if contract_fn else edges)
    while not _has_converged(edges):
        edges = checkpoint_to_table(
            (contract_fn or _small_star)(checkpoint_to_table(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        salted_join(edges, min_neighbours, ["low"], ["high"], "left")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        salted_join(edges, _min_neighbours(edges), ["high"], ["low"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(count("*").alias("neighbours"), F.sum("is_high").alias("smaller"))
        .where((col("smaller") > 0) & (col("neighbours") > 1))
        .isEmpty()
    )
