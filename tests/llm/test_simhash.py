import re
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from storefront.llm import simhash
from storefront.llm.batches import rebatch_by_key
from storefront.llm.bk_tree import build_forest
from storefront.llm.corpus import read_table
from storefront.llm.groups import with_component_ids
from storefront.operators import skew
from tests.llm.corpora import (
    find_connected_components,
    documents,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, rows


def fingerprint_by_hand(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    )
    return find_connected_components(fingerprints, edges)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def generate_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, a third clustered near one value, the rest in short chains."""
    rng = Random(count)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        base = rng.choice([fingerprints[0], fingerprints[-1], rng.getrandbits(64)])
        fingerprints.append(
            base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    texts = dict(rows(read_table(spark, medium_dir, "documents"), "doc_id", "text"))
    fingerprints = {doc_id: fingerprint_by_hand(text) for doc_id, text in texts.items()}
    groups = reference_duplicate_groups(fingerprints)
    assert len(set(groups.values())) < len(groups)
    assert_same_rows(
        simhash.run_simhash_groups(spark, medium_dir),
        [(doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts],
    )


def test_edge_case_fingerprints_match_reference(spark):
    # Five words produce two shingles, so every bit where their hashes differ is a tie.
    texts = [
        None,
        "",
        " \t\x0b\r\n",
        "one",
        "A b C",
        "a\x0cb c",
        "É é\xa0İ\x1c\x85",
        "a b c d e",
    ]
    texts += ["again " * 70_000, "\U0001f600" * 50_000]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = sorted(rows(simhash.group_near_duplicates(docs)))
    assert [value % 2**64 for _, value, _ in actual] == list(
        map(fingerprint_by_hand, texts)
    )
    assert [group for *_, group in actual] == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9]


@pytest.mark.parametrize("radius", [0, 1, 4, 30, 64])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius):
    values = np.array(generate_fingerprints(400))
    roots = np.repeat([0, 250], [250, 150])
    matches = build_forest(values, roots).search(values, roots, radius)
    assert sorted(pair for probes, nodes in matches for pair in zip(probes, nodes)) == [
        (a, b)
        for a in range(400)
        for b in range(400)
        if roots[a] == roots[b]
        and hamming_distance(int(values[a]), int(values[b])) <= radius
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_sharding_skewed_buckets_preserves_components(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    fingerprints = dict(
        zip(Random(1).sample(range(-500, 500), 600), generate_fingerprints(600))
    )
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", fingerprints.items()
    )
    result_df = simhash.group_fingerprints(fingerprints_df, shard_rows=16)
    assert dict(
        rows(result_df, "doc_id", "component_id")
    ) == reference_duplicate_groups(fingerprints)


def test_large_near_duplicate_group_skips_redundant_cross_shard_searches(
    spark, monkeypatch
):
    original_search = simhash._links_across_shards
    probe_counts = []

    def search_spy(shards, radius):
        probe_counts.extend(probe_count for (probe_count,) in rows(shards, "meet"))
        return original_search(shards, radius)

    monkeypatch.setattr(simhash, "_links_across_shards", search_spy)
    fingerprints_df = spark.range(2**11).selectExpr("id as doc_id", "id as fingerprint")
    result_df = simhash.group_fingerprints(fingerprints_df, shard_rows=16)
    assert rows(result_df.groupBy("component_id").count()) == [(0, 2**11)]
    assert len(probe_counts) > 500 and sum(probe_counts) < len(probe_counts)


def test_compares_shards_unless_in_same_component(spark):
    # One bucket with two large components, one small component and singleton nodes.
    roots = [0] * 40 + [40] * 25 + [65] * 3 + list(range(68, 90))
    records = [(7, node, node, root) for node, root in enumerate(roots)]
    bucket_df = create_df(
        spark, "bucket long, node long, fingerprint long, root long", records
    )
    shards = rows(simhash._shard_by_component(bucket_df, 8), "shard", "meet", "node")
    compared_pairs = {
        frozenset(pair)
        for _, probe_count, probes in shards
        for target_shard, _, target_nodes in shards
        if target_shard < probe_count
        for pair in product(probes, target_nodes)
    }
    for a, b in combinations(range(90), 2):
        assert ({a, b} in compared_pairs) == (roots[a] != roots[b] or a >= 65)


@pytest.mark.parametrize("corpus_size", [0, 10**6, 10**8, 10**11])
def test_fingerprints_within_radius_share_a_bucket_at_every_corpus_size(corpus_size):
    masks = simhash.build_bucket_masks(corpus_size, 4)
    rng = Random(0)
    assert corpus_size / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 1000
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_long_chain_across_partitions_forms_one_component(spark, as_if_large):
    chain = Random(2).sample(range(10, 300), 290)
    edges = create_df(
        spark, "a long, b long", [*pairwise(chain), (1, 2), (2, 1), (3, 3)]
    )
    component_ids = dict(rows(with_component_ids(spark.range(300).toDF("node"), edges)))
    assert component_ids == {node: min(node, 10) for node in range(300)} | {2: 1}


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"k": keys})
        for keys in ([1, 1], [1, 2], [2, 2], [3, 4, 4], [4])
    ]
    chunks = [chunk["k"].to_pylist() for chunk in rebatch_by_key(batches, "k", 2)]
    assert chunks == [[1, 1, 1], [2, 2, 2, 3], [4, 4, 4]]


def test_deduplication_retains_one_row_per_group_and_preserves_columns(spark):
    text = generate_random_text(1, 3000)
    other_text = generate_random_text(2, 50)
    records = [(5, text), (3, f"{text} more"), (8, text.upper()), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, [*records, (9, other_text), (9, other_text)])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, rows(docs.where("doc_id in (3, 9)").distinct()))


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash.drop_near_duplicates(documents(spark, []))) == []
