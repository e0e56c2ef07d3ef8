"""Group near-duplicates into connected components, first within partitions and then globally."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from storefront.llm.batches import rebatch_by_key
from storefront.operators.components import connected_components

_EDGE_BATCH_SIZE = 1_000_000


class DisjointSets:
    """Union-find over ``0 .. size - 1``; ``root`` maps each element to its set's smallest member.

    Lets a search merge matches incrementally and emit one edge per element, regardless of how
    many pairs matched.
    """

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while (needs_merge := self.root[left] != self.root[right]).any():
            left = self.root[left[needs_merge]]
            right = self.root[right[needs_merge]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


def build_star_edges(edges: DataFrame) -> DataFrame:
    """Reduce each component to a star that links every ``node`` to the smallest, its ``root``."""
    return connected_components(edges, _contract_edges)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``node`` reachable through the two-column ``edges``."""
    return (
        nodes.join(build_star_edges(edges), "node", "left")
        .withColumn("component_id", coalesce("root", "node"))
        .drop("root")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges, batch by batch, into one star per local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, "high", _EDGE_BATCH_SIZE):
            endpoints = np.concatenate(
                [chunk["high"].to_numpy(), chunk["low"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            union_find = DisjointSets(len(nodes))
            union_find.merge(*np.split(node_indices, 2))
            roots = nodes[union_find.root]
            yield pa.record_batch(
                {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
            )

    sorted_edges = edges.repartition("high").sortWithinPartitions("high")
    return sorted_edges.mapInArrow(contract_partition, "high long, low long").distinct()
