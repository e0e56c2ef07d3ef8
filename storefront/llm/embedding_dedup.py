"""Near-duplicate embedding detection using binary codes and exact cosine verification.

1. Identical vectors are deduplicated into one node, which `binary_codes` encodes as codes and
   factors.
2. LSH bands of code bits partition each label into buckets of about ``bucket_rows`` nodes. Larger
   labels use more bits and more bands, so the probability of missing a similar pair is independent
   of label size. Oversized buckets are split into tiles to bound memory per task.
3. Within each tile, a pair is pruned if the upper confidence bound of its estimated similarity is
   below the threshold. Up to this point, tiles hold only codes rather than full vectors.
4. Nodes in the remaining candidate pairs are joined to their vectors, and those pairs are rescored
   in double precision. A tile returns a count and one spanning edge per node, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from storefront.llm.batches import matrix_to_list_column, list_column_to_matrix
from storefront.llm.binary_codes import Codec, bands_needed, unit_rows
from storefront.llm.corpus import read_table
from storefront.llm.groups import DisjointSets, with_component_ids
from storefront.operators.skew import lookup_join, salted_join
from storefront.session import checkpoint_to_table

COSINE_THRESHOLD = 0.93
MISS_RATE = 1e-5
BUCKET_ROWS = 2_048

_BUCKET_KEYS = ["label", "dimensions", "key_bits", "band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "left_block", "right_block"]
_ROW_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-4


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = MISS_RATE,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Group ``embeddings`` (vec_id, embedding, label) by cosine similarity within each label.

    Returns one row per id with ``n_links`` (the number of other vectors it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it is that
    smallest id). Pairs below ``threshold`` never match. The false negative rate is at most
    ``miss_rate`` for pairs at the threshold, and much lower for more similar pairs.

    A vector matches nothing if its id or label is null, or if it is null, empty, all zeros, or
    contains a null or non-finite value. Vectors of different lengths never match. Identical vectors
    all match each other. If an id is duplicated, one of its valid rows is chosen deterministically.
    Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1.")
    search = _SimilaritySearch(threshold, miss_rate / 2, seed)
    vectors = embeddings.select("vec_id", "embedding", _vector_digest().alias("digest"))
    id_digests = checkpoint_to_table(
        vectors.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    nodes = checkpoint_to_table(
        _encode_vectors(_deduplicate_vectors(vectors, id_digests, bucket_rows), search)
    )

    tiles = _assign_tiles(nodes, bucket_rows)
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = checkpoint_to_table(
        tiles.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(lambda tile: search.shortlist(tile), tiles.schema)
        .join(nodes.select("node", "copies", "embedding"), "node")
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(
            lambda tile: search.verify(tile), "node long, linked long, partners long"
        )
    )

    neighbor_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = (
        with_component_ids(
            nodes.select("digest", "node", "copies"), edges.select("node", "linked")
        )
        .join(neighbor_counts, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(id_digests, components, ["digest"], ["vec_id"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def run_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep per group."""
    return group_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


@dataclass
class _SimilaritySearch:
    """Executor-side search steps. ``miss_rate`` applies separately to banding and pruning."""

    threshold: float
    miss_rate: float
    seed: int
    codecs: dict = field(default_factory=dict)

    def codec(self, dimensions: int) -> Codec:
        if dimensions not in self.codecs:
            self.codecs[dimensions] = Codec(dimensions, self.seed)
        return self.codecs[dimensions]

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = np.column_stack([batch["dimensions"], batch["key_bits"]])
            for dimensions, key_bits in np.unique(group_keys, axis=0).tolist():
                group = batch.filter((group_keys == (dimensions, key_bits)).all(axis=1))
                codec = self.codec(dimensions)
                codes, factors = codec.encode(list_column_to_matrix(group["embedding"]))
                bands = range(bands_needed(key_bits, self.threshold, self.miss_rate))
                buckets = np.column_stack(
                    [codec.buckets(codes, band, key_bits) for band in bands]
                )
                packed = pa.array(map(bytes, np.packbits(codes, axis=1)), pa.binary())
                yield (
                    group.append_column("codes", packed)
                    .append_column("factors", matrix_to_list_column(factors))
                    .append_column("buckets", matrix_to_list_column(buckets))
                )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that are in at least one candidate pair after pruning."""
        has_candidate = np.zeros(tile.num_rows, bool)
        for left, right, _ in self._open_pairs(tile):
            has_candidate[left] = has_candidate[right] = True
        return tile.filter(has_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        vectors = unit_rows(list_column_to_matrix(tile["embedding"]))
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        union_find = DisjointSets(len(nodes))
        neighbor_counts = np.zeros(len(nodes), np.int64)
        for left, right, is_candidate in self._open_pairs(tile):
            is_match = is_candidate & (
                vectors[left] @ vectors[right].T >= self.threshold
            )
            neighbor_counts[left] += is_match @ copies[right]
            neighbor_counts[right] += copies[left] @ is_match
            rows, columns = np.nonzero(is_match)
            union_find.merge(left[rows], right[columns])
        edges = pa.table(
            {
                "node": nodes,
                "linked": nodes[union_find.root],
                "partners": neighbor_counts,
            }
        )
        return edges.filter(neighbor_counts > 0)

    def _open_pairs(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of left and right block row indices, with a mask of candidate pairs."""
        tile_key = tile.select(_TILE_KEYS).slice(0, 1).to_pylist()[0]
        codec = self.codec(tile_key["dimensions"])
        packed = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.uint8)
        codes = np.unpackbits(packed).reshape(len(tile), -1)
        factors = list_column_to_matrix(tile["factors"])
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        prev_band_buckets = [
            codec.buckets(codes, band, tile_key["key_bits"])
            for band in range(tile_key["band"])
        ]
        left_approx, right_approx = (
            codec.decode(codes, factors, side) for side in (0, 1)
        )
        z_score = NormalDist().inv_cdf(1 - self.miss_rate)

        node_order = np.argsort(nodes)
        left_rows, right_rows = (
            node_order[blocks[node_order] == tile_key[side]] for side in _TILE_KEYS[-2:]
        )
        is_diagonal = tile_key["left_block"] == tile_key["right_block"]
        for start in range(0, len(left_rows), _ROW_BATCH_SIZE):
            left = left_rows[start : start + _ROW_BATCH_SIZE]
            right = right_rows[start * is_diagonal :]
            std_error = codec.deviation(
                factors[left, :1], factors[right, 1], self.threshold
            )
            is_candidate = (
                left_approx[left] @ right_approx[right].T + z_score * std_error
                >= self.threshold - _ROUNDING_TOLERANCE
            )
            if is_diagonal:
                is_candidate &= nodes[left, None] < nodes[right]
            # Skip pairs that collided in an earlier band so each pair is counted once.
            for buckets in prev_band_buckets:
                is_candidate &= buckets[left, None] != buckets[right]
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            yield left[rows], right[columns], is_candidate[rows][:, columns]


def _vector_digest() -> Column:
    """Build a dedup key from the vector's 128-bit hash, label and length; null for invalid rows."""
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        xxhash64(lit(part), "embedding").alias(part) for part in ("low", "high")
    ]
    return when(
        is_valid, struct(*hash_parts, "label", size("embedding").alias("dimensions"))
    )


def _deduplicate_vectors(
    vectors: DataFrame, id_digests: DataFrame, bucket_rows: int
) -> DataFrame:
    """Return distinct vectors with their ``copies`` count and ``key_bits`` based on label size."""
    nodes = id_digests.groupBy("digest").agg(
        F.min("vec_id").cast("long").alias("node"), count("*").alias("copies")
    )
    nodes = nodes.select("*", "digest.label", "digest.dimensions")
    key_bits = greatest(ceil(log2(count("*") / bucket_rows)), lit(0))
    label_key_bits = nodes.groupBy("label", "dimensions").agg(
        key_bits.alias("key_bits")
    )
    distinct_vectors = (
        vectors.drop("vec_id").dropDuplicates(["digest"]).join(nodes, "digest")
    )
    return lookup_join(
        distinct_vectors, label_key_bits, ["label", "dimensions"], ["node"]
    )


def _encode_vectors(vectors: DataFrame, search: _SimilaritySearch) -> DataFrame:
    return vectors.mapInArrow(
        lambda batches: search.encode(batches),
        f"{vectors.schema.toDDL()}, codes binary, factors array<float>, buckets array<long>",
    )


def _assign_tiles(nodes: DataFrame, bucket_rows: int) -> DataFrame:
    """Replicate each node's codes once per band and per bucket block it must be compared with."""
    bucketed = nodes.select(
        *_BUCKET_KEYS[:3],
        posexplode("buckets").alias("band", "bucket"),
        "node",
        "codes",
        "factors",
    )
    oversized_buckets = (
        bucketed.groupBy(_BUCKET_KEYS)
        .agg(ceil(count("*") / (2 * bucket_rows)).alias("blocks"))
        .where(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        lookup_join(bucketed, oversized_buckets, _BUCKET_KEYS, ["node"])
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("left_block", least("block", "other"))
        .withColumn("right_block", greatest("block", "other"))
        .drop("blocks", "other")
    )
