"""Benchmark decontamination with n-gram matching that tolerates word substitutions.

A document overlaps a benchmark item if a 13-word window matches with at most 2 substitutions.
Window positions are split into four interleaved groups, and each pair of groups forms a spaced
seed: a fixed mask whose hash ignores the other positions. Two substitutions affect at most two
groups, so at least one seed always matches and a join on seed hashes has no false negatives. Each
hit is then verified word by word. An item of 8 to 12 words is a single shorter window, which
allows one substitution and is split into three groups.

The corpus has six seeds per word, far too many to shuffle. Tasks prefilter them with a Bloom
filter of the benchmark's seeds, which has a bounded size and no false negatives.

Items generated from one template share seeds, as do the documents that quote them, which skews
the join. These hot seeds are replaced by dense seeds that ignore at most two positions. One item
per dense seed is enough to find the best match, so the number of candidates per window is bounded
regardless of how many items are similar.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lit,
    reverse,
    shiftright,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from storefront.llm.batches import matrix_to_list_column, iter_strings
from storefront.llm.corpus import read_table, exclude_doc_ids
from storefront.operators.skew import lookup_join
from storefront.session import checkpoint_to_table

# A word is a run of letters and digits, or one character of a script written without spaces.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(
    rf"[^\W_{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
_PAD_TOKEN = 0
_WORD_BATCH_SIZE = 32_768

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 2**27
_FILTER_SHIFTS = (37, 25, 13, 1)


@dataclass(frozen=True)
class OverlapRule:
    """Require ``window`` consecutive words to match with at most ``substitutions`` mismatches.

    An item shorter than the window is compared in full, with the substitution limit scaled to its
    length and rounded down. Items with fewer than ``min_item_words`` words are too short to
    indicate leakage and are ignored. Matching ignores case and punctuation, and a window may extend
    past a document boundary by up to the allowed number of substitutions.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions <= self.window - 2 or self.min_item_words < 1:
            raise ValueError("An overlap needs at least two words that agree.")

    def allowed(self, words: int) -> int:
        """Return the maximum number of substitutions for an item window of length ``words``."""
        return min(self.substitutions * words // self.window, max(words - 2, 0))

    def masks(self, words: int) -> list[tuple[int, ...]]:
        """Return the positions each spaced seed hashes in an item window of length ``words``."""
        num_groups = self.allowed(words) + 2
        return [
            tuple(pos for pos in range(words) if pos % num_groups in pair)
            for pair in combinations(range(num_groups), 2)
        ]

    def gaps(self, words: int) -> list[tuple[int, ...]]:
        """Return every allowed set of substituted positions; each dense seed ignores one set."""
        sizes = range(self.allowed(words) + 1)
        return [
            positions
            for size in sizes
            for positions in combinations(range(words), size)
        ]

    @property
    def gap_count(self) -> int:
        return sum(
            math.comb(self.window, size) for size in range(self.substitutions + 1)
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find the passages of ``docs`` (doc_id, text) that overlap ``benchmark`` (item_id, text).

    Returns doc_id, item_id, the character offsets ``start`` (0-based) and ``end`` (exclusive), and
    the word count ``words``. A window that matches several items is assigned to the one with the
    fewest substitutions, with ties broken by the smallest id.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    rows count once, and rows with the same id, including null, are treated as one document.
    Empty input returns no rows, and other columns are ignored.
    """
    seeds = checkpoint_to_table(_benchmark_seeds(benchmark, rule))
    hits = checkpoint_to_table(_find_seed_hits(docs, seeds, rule))
    # Deduplicate windows so a passage shared by many documents is joined and verified once.
    windows = hits.select("tokens", "seeds").distinct()
    best_matches = _verified(_find_candidate_pairs(windows, seeds, rule), rule)
    matches = lookup_join(hits, best_matches, ["tokens"], ["doc_id", "position"])
    return _merge_overlapping_windows(matches.where(col("first").isNotNull()))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a ``contaminated`` flag and the `find_benchmark_overlaps` results per ``doc_id``."""
    overlaps = find_benchmark_overlaps(docs, benchmark, rule).select(
        "doc_id", struct("start", "end", "words", "item_id").alias("overlap")
    )
    return (
        overlaps.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("overlap") > 0).alias("contaminated"),
            coalesce(F.max("overlap.words"), lit(0)).alias("longest_overlap"),
            array_sort(collect_list("overlap")).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap a benchmark item, keeping all columns; see `exclude_doc_ids`."""
    return exclude_doc_ids(docs, find_benchmark_overlaps(docs, benchmark, rule))


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matching spans."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def _hash_tokens(text: str) -> np.ndarray:
    words = map(str.casefold, _WORD_PATTERN.findall(text))
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64).view(np.int64) | 1


def _hash_windows(
    tokens: np.ndarray, window_size: int, masks: list[tuple[int, ...]]
) -> np.ndarray:
    """Return a matrix of seed hashes with one row per mask and one column per window."""
    num_windows = len(tokens) - window_size + 1
    seeds = np.zeros((len(masks), num_windows), np.int64)
    for pos in range(window_size):
        weighted = tokens[pos : pos + num_windows] * (
            xxhash.xxh64_intdigest(b"", pos) >> 1 | 1
        )
        for seed, mask in zip(seeds, masks):
            if pos in mask:
                seed += weighted
    return seeds


def _benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct window's seeds, with its ``item_tokens`` and smallest ``item_id``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, tokens in zip(
                batch["item_id"], map(_hash_tokens, iter_strings(batch["text"]))
            ):
                if len(tokens) >= min(rule.min_item_words, rule.window):
                    words = min(len(tokens), rule.window)
                    windows = sliding_window_view(tokens, words)
                    yield pa.record_batch(
                        {
                            "item_id": pa.repeat(item_id, len(windows)),
                            "item_tokens": matrix_to_list_column(windows),
                            "seeds": matrix_to_list_column(
                                _hash_windows(tokens, words, rule.masks(words)).T
                            ),
                        }
                    )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select("item_id", "text")
        .mapInArrow(
            extract_windows,
            f"item_id {id_type}, item_tokens array<long>, seeds array<long>",
        )
        .groupBy("item_tokens", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .select(explode("seeds").alias("seed"), "item_tokens", "item_id")
    )


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a Bloom filter of the seeds, capped at ``_MAX_FILTER_BITS`` bits.

    Beyond the cap, a larger benchmark only increases the false positive rate.
    """
    num_bits = min(
        _MAX_FILTER_BITS, 64 << (num_seeds * _FILTER_BITS_PER_SEED // 64).bit_length()
    )
    bit_indices = [
        shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in _FILTER_SHIFTS
    ]
    nonzero_cells = (
        seeds.select(explode(array(*bit_indices)).alias("place"))
        .groupBy(shiftright("place", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(place & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(seeds: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    hit_indices = np.arange(len(seeds))
    for shift in _FILTER_SHIFTS:
        bit_indices = (seeds >> shift) & (len(bitset) * 64 - 1)
        matched = np.flatnonzero(
            (bitset.take(bit_indices >> 6) >> (bit_indices & 63)) & 1 == 1
        )
        hit_indices = hit_indices[matched]
        seeds = seeds[matched]
    return hit_indices


def _find_seed_hits(docs: DataFrame, seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Find the document windows that may share a seed with the benchmark."""
    seed_counts = dict(seeds.groupBy(F.size("item_tokens")).count().collect())
    masks = sorted(
        {mask for words in {rule.window, *seed_counts} for mask in rule.masks(words)}
    )
    bloom_filter = _build_bloom_filter(seeds, sum(seed_counts.values()))
    padding = np.full(rule.window, _PAD_TOKEN)

    def scan_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_tokenized_batches(batches):
            # Concatenate the documents with padding so that no window spans two of them.
            tokens = np.concatenate(
                [
                    padding,
                    *(
                        part
                        for *_, doc_tokens in batch
                        for part in (doc_tokens, padding)
                    ),
                ]
            )
            doc_ends = np.cumsum(
                [rule.window + len(doc_tokens) for *_, doc_tokens in batch]
            )
            hashes = _hash_windows(tokens, rule.window, masks)[:, :-1]
            hits = np.unique(
                np.concatenate(
                    [_probe_bloom_filter(row, bloom_filter) for row in hashes]
                )
            )
            doc_indices = np.searchsorted(doc_ends, hits, side="right")
            for doc_idx in np.unique(doc_indices):
                (doc_id, text, doc_tokens), doc_hits = (
                    batch[doc_idx],
                    hits[doc_indices == doc_idx],
                )
                positions = doc_hits - (doc_ends[doc_idx] - len(doc_tokens))
                token_indices = np.clip(
                    positions[:, None] + np.arange(rule.window), 0, len(doc_tokens) - 1
                )
                spans = np.array(
                    [word.span() for word in _WORD_PATTERN.finditer(text)], np.int32
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.repeat(doc_id, len(doc_hits)),
                        "position": positions,
                        "tokens": matrix_to_list_column(
                            sliding_window_view(tokens, rule.window)[doc_hits]
                        ),
                        "seeds": matrix_to_list_column(hashes[:, doc_hits].T),
                        "starts": matrix_to_list_column(spans[token_indices, 0]),
                        "ends": matrix_to_list_column(spans[token_indices, 1]),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        scan_documents,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, position long, "
        "tokens array<long>, seeds array<long>, starts array<int>, ends array<int>",
    )


def _iter_tokenized_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Scalar, str, np.ndarray]]]:
    """Yield (doc_id, text, tokens) tuples batched by word count, skipping texts with no words."""
    buffer, num_words = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], iter_strings(batch["text"])):
            if len(tokens := _hash_tokens(text)):
                buffer.append((doc_id, text, tokens))
                num_words += len(tokens)
            if num_words >= _WORD_BATCH_SIZE:
                yield buffer
                buffer, num_words = [], 0
    if buffer:
        yield buffer


def _find_candidate_pairs(
    windows: DataFrame, seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join each document window to candidate benchmark windows that include its best match.

    A seed is a hot key if joining to all its windows costs more than probing every dense seed.
    """
    probes = windows.select("tokens", explode("seeds").alias("seed"))
    num_words = F.size("item_tokens")
    hot_seeds = checkpoint_to_table(
        seeds.groupBy("seed")
        .agg(count("*").alias("count"), collect_set(num_words).alias("lengths"))
        .where(col("count") > rule.gap_count)
    )
    if not hot_seeds.isEmpty():
        is_hot = col("count").isNotNull()
        hot_probes = lookup_join(probes, hot_seeds, ["seed"], ["tokens"]).where(is_hot)
        hot_probes = hot_probes.select("tokens", explode("lengths").alias("words"))
        probes = probes.unionByName(_with_dense_seeds(hot_probes, "tokens", rule))

        seeds_with_counts = lookup_join(seeds, hot_seeds, ["seed"], ["item_tokens"])
        item_cols = ["item_id", "item_tokens"]
        hot_items = seeds_with_counts.where(is_hot).select(
            *item_cols, num_words.alias("words")
        )
        dense_seeds = (
            _with_dense_seeds(hot_items, "item_tokens", rule)
            .groupBy("seed")
            .agg(F.min(struct(item_cols)).alias("first"))
            .select("seed", "first.*")
        )
        seeds = (
            seeds_with_counts.where(~is_hot)
            .drop("count", "lengths")
            .unionByName(dense_seeds)
        )
    return lookup_join(probes, seeds, ["seed"], ["tokens"])


def _with_dense_seeds(windows: DataFrame, tokens: str, rule: OverlapRule) -> DataFrame:
    """Explode each window into one row per dense ``seed`` of its first ``words`` tokens."""

    def hash_dense_seed(gaps: Column) -> Column:
        window = F.slice(tokens, 1, col("words"))
        return xxhash64(
            gaps, F.filter(window, lambda _, pos: ~array_contains(gaps, pos))
        )

    gaps_by_length = json.dumps([rule.gaps(words) for words in range(rule.window + 1)])
    all_gaps = from_json(lit(gaps_by_length), "array<array<array<int>>>")[col("words")]
    seeds = explode(transform(all_gaps, hash_dense_seed))
    return windows.distinct().withColumn("seed", seeds).drop("words")


def _verified(pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify candidates and return each window's best item and first and last matching position."""
    token_matches = zip_with("tokens", "item_tokens", lambda x, y: x == y)
    num_mismatches = array_size(F.filter("agree", lambda is_match: ~is_match))
    limits_by_length = lit([rule.allowed(words) for words in range(rule.window + 1)])
    max_mismatches = get(limits_by_length, F.size("item_tokens"))
    candidate = struct(
        num_mismatches.alias("replaced"),
        "item_id",
        (array_position("agree", True) - 1).cast("int").alias("first"),
        (rule.window - array_position(reverse("agree"), True))
        .cast("int")
        .alias("last"),
    )
    return (
        pairs.withColumn("agree", token_matches)
        .where(num_mismatches <= max_mismatches)
        .groupBy("tokens")
        .agg(F.min(candidate).alias("fit"))
        .select("tokens", "fit.item_id", "fit.first", "fit.last")
    )


def _merge_overlapping_windows(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows for each document and benchmark item."""
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy(
        "first_word", "last_word"
    )
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select(
            "doc_id",
            "item_id",
            (col("position") + col("first")).alias("first_word"),
            (col("position") + col("last")).alias("last_word"),
            col("starts")[col("first")].alias("start"),
            col("ends")[col("last")].alias("end"),
        )
        .distinct()
        .withColumn("opens", col("first_word") > prev_max_end + 1)
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy("doc_id", "item_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last_word") - F.min("first_word") + 1).alias("words"),
        )
        .drop("passage")
    )
