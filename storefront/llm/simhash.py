"""Near-duplicate detection using SimHash fingerprints and exact search in sharded BK-trees.

1. Identical fingerprints are deduplicated into one node, so any number of copies costs one search.
2. The 64 bits are split into blocks. Fingerprints within radius r differ in at most r blocks, so
   they share a bucket for at least one combination of blocks (Manku et al., 2007).
3. Each bucket is one shard, unless it is oversized and split into runs of similar fingerprints.
   Each shard is indexed in a BK-tree and probed locally with its own fingerprints. Each search
   returns a spanning forest of its matches, and these are merged into connected components.
4. An oversized bucket is usually one group of near-duplicates that step 3 has mostly connected. It
   is resharded by component, and only shards that may still be disconnected are compared. Their
   trees are broadcast, or shuffled if they are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from storefront.llm.batches import iter_strings, rebatch_by_key
from storefront.llm.bk_tree import BKForest, build_forest
from storefront.llm.corpus import read_table, exclude_doc_ids
from storefront.llm.groups import DisjointSets, build_star_edges, with_component_ids
from storefront.operators.skew import get_first_per_key, lookup_join, salted_join
from storefront.session import checkpoint_to_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 2_048

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_ROW_BATCH_SIZE = 50_000
_TARGET_BUCKET_ROWS = 256
_RUN_OVERLAP = 0.125
_EDGE_SCHEMA = "node long, linked long"


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the strict bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle. Returns 0 if the text is null or has no words.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(doc, shingle_words) for doc in iter_strings(texts)], pa.int64()
        )

    return simhash(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row of ``docs`` (doc_id, text).

    Null and empty texts get fingerprint 0 and are matched like any other. Texts are never
    truncated. Duplicate rows are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(checkpoint_to_table(fingerprints), max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Expects materialized input. Two fingerprints are connected if their Hamming distance is at most
    ``max_distance``. The result doesn't depend on ``shard_rows``. A row with a null ID adds no
    edges; it gets the component of an identical fingerprint, or null if there is none.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    nodes = checkpoint_to_table(
        fingerprints.where(col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    edges = _find_edges(_assign_buckets(nodes, max_distance), max_distance, shard_rows)
    components = with_component_ids(nodes, edges).select("fingerprint", "component_id")
    grouped = salted_join(fingerprints, components, ["fingerprint"], ["doc_id"], "left")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, with all its columns.

    Rows sharing an ID are deduplicated by keeping the text that sorts first. Rows with a null ID
    are dropped.
    """
    groups = checkpoint_to_table(
        group_near_duplicates(docs, shingle_words, max_distance)
    )
    deduplicated = exclude_doc_ids(
        docs, groups.where(col("doc_id") != col("component_id"))
    )
    if groups.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return deduplicated
    rows = deduplicated.select("doc_id", "text", struct("*").alias("row"))
    return get_first_per_key(rows, ["doc_id"], ["text"]).select("row.*")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks so that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks to keep the typical bucket small.
    """
    num_blocks, num_buckets = max_distance + 1, num_fingerprints / _TARGET_BUCKET_ROWS
    while num_blocks < 64 and 2 ** (64 - 64 * max_distance / num_blocks) < num_buckets:
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(i, 64, num_blocks)) for i in range(num_blocks)
    ]
    masks = map(sum, combinations(block_masks, num_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    buckets = [
        xxhash64(lit(mask_index), col("fingerprint").bitwiseAND(mask))
        for mask_index, mask in enumerate(
            build_bucket_masks(nodes.count(), max_distance)
        )
    ]
    return nodes.withColumn("bucket", explode(array(*buckets)))


def _find_edges(bucketed: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    bucketed = bucketed.withColumn("shard", lit(0))
    hot_buckets = checkpoint_to_table(
        bucketed.groupBy("bucket").count().where(col("count") > shard_rows)
    )
    if hot_buckets.isEmpty():
        return _find_edges_within_shards(bucketed, radius)
    with_counts = lookup_join(bucketed, hot_buckets, ["bucket"], ["fingerprint"])
    hot_rows = with_counts.where(col("count").isNotNull())
    sharded = with_counts.where(col("count").isNull()).unionByName(
        _split_into_sorted_runs(hot_rows, shard_rows)
    )
    star_edges = build_star_edges(_find_edges_within_shards(sharded, radius))
    hot_rows = hot_rows.join(star_edges, "node", "left").select(
        "bucket", "node", "fingerprint", coalesce("root", "node").alias("root")
    )
    shards = checkpoint_to_table(
        _shard_by_component(checkpoint_to_table(hot_rows), shard_rows)
    )
    return _links_across_shards(shards, radius).union(star_edges)


def _split_into_sorted_runs(hot_rows: DataFrame, shard_rows: int) -> DataFrame:
    """Split oversized buckets into overlapping runs of similar fingerprints.

    Run boundaries affect only performance. Rows are sorted in Gray code order, where neighbours
    differ in few bits. Each bucket rotates the bits by its own offset, so runs from different
    buckets intersect.
    """
    rotated = expr(
        "shiftleft(fingerprint, int(bucket & 63))"
        " | shiftrightunsigned(fingerprint, 64 - int(bucket & 63))"
    )
    ranked = hot_rows.withColumn("rank", rotated)
    rank = col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    run_pos = col("place") / min(shard_rows, _TARGET_BUCKET_ROWS)
    return (
        ranked.repartitionByRange("bucket", "rank")
        .sortWithinPartitions("bucket", "rank")
        .withColumn("place", monotonically_increasing_id())
        .withColumn(
            "shard", explode(sequence(floor(run_pos), floor(run_pos + _RUN_OVERLAP)))
        )
        .drop("rank", "place")
    )


def _shard_by_component(hot_rows: DataFrame, shard_rows: int) -> DataFrame:
    """Reshard buckets by component, returning one row per shard with its members.

    Each shard must be compared with the first ``meet`` shards of its bucket. A component large
    enough to fill a shard forms its own group, which is compared only with earlier groups. The
    remaining rows form the bucket's first group, whose shards are compared with themselves and
    each other.
    """
    large_components = (
        hot_rows.groupBy("bucket", "root").count().where(col("count") >= shard_rows)
    )
    is_large = col("count").isNotNull()
    members = lookup_join(
        hot_rows, large_components, ["bucket", "root"], ["node"]
    ).withColumns(
        {"is_linked": is_large, "root": when(is_large, col("root")).otherwise(0)}
    )
    group_keys = ["bucket", "is_linked", "root"]
    size_window = Window.partitionBy("bucket").orderBy("is_linked", "shards", "root")
    shard_ranges = (
        members.groupBy(group_keys)
        .agg(ceil(count("*") / shard_rows).alias("shards"))
        .withColumn("first", F.sum("shards").over(size_window) - col("shards"))
    )
    num_targets = when(col("is_linked"), col("first")).otherwise(col("shard") + 1)
    return (
        lookup_join(members, shard_ranges, group_keys, ["node"])
        .withColumn("shard", col("first") + pmod(xxhash64("node"), col("shards")))
        .withColumn("meet", num_targets)
        .groupBy("bucket", "shard", "meet")
        .agg(array_sort(collect_list(struct("node", "fingerprint"))).alias("members"))
        .select("bucket", "shard", "meet", "members.node", "members.fingerprint")
    )


def _find_edges_within_shards(sharded: DataFrame, radius: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tree", _ROW_BATCH_SIZE):
            tree_ids = batch["tree"].to_numpy()
            values = batch["fingerprint"].to_numpy()
            roots = np.searchsorted(tree_ids, tree_ids)
            components = DisjointSets(len(values))
            for probe_indices, matches in build_forest(values, roots).search(
                values, roots, radius
            ):
                components.merge(probe_indices, matches)
            yield _build_spanning_edges(batch["node"].to_numpy(), components)

    return (
        sharded.select(xxhash64("bucket", "shard").alias("tree"), "node", "fingerprint")
        .repartition("tree")
        .sortWithinPartitions("tree", "node")
        .mapInArrow(search_partition, _EDGE_SCHEMA)
    )


def _links_across_shards(shards: DataFrame, radius: int) -> DataFrame:
    """Find edges between shards by probing the BK-trees of each shard's target shards."""

    @arrow_udf("values array<long>, edges array<long>, children array<long>")
    def build_trees(shards: pa.Array) -> pa.Array:
        arrays = [shard.values.to_numpy() for shard in shards]
        return pa.array(
            [build_forest(arr, np.zeros(len(arr), int))._asdict() for arr in arrays]
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                probe_nodes, probes, tree_nodes, *tree = (
                    cell.values.to_numpy() for cell in row
                )
                components = DisjointSets(len(tree_nodes) + len(probes))
                roots = np.zeros(len(probes), int)
                for probe_indices, matches in BKForest(*tree).search(
                    probes, roots, radius
                ):
                    components.merge(len(tree_nodes) + probe_indices, matches)
                yield _build_spanning_edges(
                    np.concatenate([tree_nodes, probe_nodes]), components
                )

    target_counts = shards.groupBy("bucket").agg(F.max("meet").alias("visited"))
    targets = lookup_join(shards, target_counts, ["bucket"], ["shard"])
    trees = targets.where(col("shard") < col("visited")).select(
        "bucket",
        col("shard").alias("target"),
        col("node").alias("tree_nodes"),
        build_trees("fingerprint").alias("tree"),
    )
    # Shard pairs are small but slow to compare, so fix the partition count to avoid AQE coalescing.
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_pairs = (
        shards.where(col("meet") > 0)
        .withColumn("target", explode(sequence(lit(0), col("meet") - 1)))
        .repartition(num_partitions, "bucket", "shard", "target")
    )
    return (
        lookup_join(shard_pairs, trees, ["bucket", "target"], ["shard"])
        .select("node", "fingerprint", "tree_nodes", "tree.*")
        .mapInArrow(search_partition, _EDGE_SCHEMA)
    )


def _build_spanning_edges(
    nodes: np.ndarray, components: DisjointSets
) -> pa.RecordBatch:
    roots = nodes[components.root]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "linked": roots[nodes != roots]}
    )
