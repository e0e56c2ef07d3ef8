"""Tests for the key Bloom filter, which allows false positives but no false negatives."""

import pytest

from storefront.operators import key_filter
from storefront.operators.key_filter import KeyBloomFilter
from tests.tables import assert_same_rows, rows


@pytest.mark.parametrize(
    "words, most_picked", [(1, 601), (key_filter.FILTER_WORDS, 201)]
)
def test_split_matches_duplicate_and_null_keys_without_loss(
    make, monkeypatch, words, most_picked
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    expected_keys = [None, *(f"twice-{i}" for i in range(100))]
    df = make.plain(
        key=[*expected_keys, *expected_keys[1:], *(f"once-{i}" for i in range(400))]
    )
    bloom_filter = KeyBloomFilter.of_repeats(df, "key")
    matched, unmatched = map(rows, bloom_filter.split(df))
    assert_same_rows(matched + unmatched, rows(df))
    assert not set(zip(expected_keys)) & set(unmatched)
    assert len(matched) <= most_picked and bloom_filter.words.count() <= words
