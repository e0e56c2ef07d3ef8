from itertools import combinations
from random import Random

import pytest

from storefront.llm import decontamination
from storefront.llm.corpus import read_table
from storefront.llm.decontamination import OverlapRule, find_benchmark_overlaps
from storefront.operators import skew
from tests.llm.corpora import (
    documents,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, rows


def items(spark, *records):
    return create_df(spark, "item_id long, text string", records)


def reference_has_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    padded = [None, None, *doc_words, None, None]
    return any(
        sum(a != b for a, b in zip(padded[i : i + 13], item_words[j : j + 13])) <= 2
        for i in range(len(padded) - 12)
        for j in range(len(item_words) - 12)
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(8, 0), OverlapRule(20, 4)])
def test_masks_cover_all_allowed_substitutions(rule):
    for positions in combinations(range(rule.window), rule.substitutions):
        assert any(set(mask).isdisjoint(positions) for mask in rule.masks(rule.window))


@pytest.mark.parametrize("is_large", [False, True])
def test_flags_for_edited_passages_match_brute_force(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rng = Random(3)
    benchmark = [generate_random_text(n, 20).split() for n in range(4)]
    texts = []
    for n in range(150):
        excerpt = rng.choice(benchmark)[rng.randrange(6) :][: rng.randint(10, 20)]
        edited = ["other" if rng.random() < 0.18 else word for word in excerpt]
        texts.append(
            generate_random_text(-n, n % 3).split()
            + edited
            + generate_random_text((n, n), n % 4).split()
        )
    expected = [
        any(reference_has_overlap(words, item) for item in benchmark) for words in texts
    ]
    assert 30 < sum(expected) < 120

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = decontamination.flag_contamination(
        docs_df, items(spark, *enumerate(map(" ".join, benchmark)))
    )
    assert sorted(rows(result_df, "doc_id", "contaminated")) == list(
        enumerate(expected)
    )


def test_templated_items_do_not_cause_join_explosion(spark, monkeypatch):
    rng = Random(5)
    template = generate_random_text("template", 13).split()
    original_verify = decontamination._verified

    def fill_template(*positions: int) -> list[str]:
        return [
            f"w{rng.randrange(40)}" if n in positions else w
            for n, w in enumerate(template)
        ]

    benchmark = [fill_template(4, 8) for _ in range(1200)]
    texts = [fill_template(4, 8, *rng.sample(range(13), n % 3)) for n in range(300)]
    expected = []
    for doc_id, words in enumerate(texts):
        distances = (sum(map(str.__ne__, words, item)) for item in benchmark)
        min_distance, item_id = min(zip(distances, range(len(benchmark))))
        expected += [(doc_id, item_id)] * (min_distance <= 2)
    assert 200 < len(expected) < 300

    pair_counts = []

    def spy(pairs_df, rule):
        pair_counts.append(pairs_df.dropna(subset="item_tokens").count())
        return original_verify(pairs_df, rule)

    monkeypatch.setattr(decontamination, "_verified", spy)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = find_benchmark_overlaps(
        docs_df, items(spark, *enumerate(map(" ".join, benchmark)))
    )
    assert_same_rows(rows(result_df, "doc_id", "item_id"), expected)
    assert sum(pair_counts) <= len(texts) * OverlapRule().gap_count


def test_short_items_match_with_at_most_one_substitution(spark):
    benchmark = {n: generate_random_text(n, n) for n in range(8, 13)}
    texts = []
    expected = []
    for length, item in benchmark.items():
        for positions in (
            positions
            for size in range(3)
            for positions in combinations(range(length), size)
        ):
            expected += [(len(texts), length)] * (len(positions) <= 1)
            edited = [
                "other" if n in positions else word
                for n, word in enumerate(item.split())
            ]
            texts.append(
                " ".join(
                    [
                        generate_random_text(0, len(texts) % 3),
                        *edited,
                        generate_random_text(1, len(texts) % 2),
                    ]
                )
            )
    result_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), items(spark, *benchmark.items())
    )
    assert_same_rows(rows(result_df, "doc_id", "item_id"), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_short_templated_items_match_brute_force_with_bounded_candidate_pairs(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rng = Random(7)
    template = generate_random_text("template", 13).split()
    original_verify = decontamination._verified

    def fill_template(*positions: int) -> list[str]:
        return [
            f"w{rng.randrange(400)}" if n in positions else w
            for n, w in enumerate(template)
        ]

    benchmark = [fill_template(1, 4)[: rng.randint(8, 13)] for _ in range(900)]
    texts = [fill_template(1, 4, *rng.sample(range(13), n % 3)) for n in range(200)]
    expected, pair_counts = [], []
    for doc_id, words in enumerate(texts):
        matches = [
            (sum(map(str.__ne__, words, item)), n) for n, item in enumerate(benchmark)
        ]
        matches = [
            (distance, n)
            for distance, n in matches
            if distance <= (2 if len(benchmark[n]) == 13 else 1)
        ]
        expected += [(doc_id, min(matches)[1])] if matches else []
    assert 50 < len(expected) < 200

    def spy(pairs_df, rule):
        pair_counts.append(pairs_df.dropna(subset="item_tokens").count())
        return original_verify(pairs_df, rule)

    monkeypatch.setattr(decontamination, "_verified", spy)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = find_benchmark_overlaps(
        docs_df, items(spark, *enumerate(map(" ".join, benchmark)))
    )
    assert_same_rows(rows(result_df, "doc_id", "item_id"), expected)
    assert sum(pair_counts) <= len(texts) * OverlapRule().gap_count


def test_lower_min_item_words_finds_exact_matches_of_very_short_items(spark):
    tiny_text = generate_random_text(3, 4)
    docs_df = documents(spark, [(1, f"a {tiny_text} b"), (2, f"a {tiny_text}x b")])
    result_df = find_benchmark_overlaps(
        docs_df, items(spark, (5, tiny_text)), OverlapRule(min_item_words=1)
    )
    assert rows(result_df, "doc_id", "item_id", "words") == [(1, 5, 4)]


def test_flags_all_exact_matches_and_few_others_in_sample_corpus(spark, medium_dir):
    benchmark = rows(read_table(spark, medium_dir, "benchmark"), "text")
    texts = rows(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for (item,) in benchmark)
    }
    result_df = decontamination.run_benchmark_contamination(spark, medium_dir)
    flagged_ids = {
        doc_id for (doc_id,) in rows(result_df.where("contaminated"), "doc_id")
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_spans_cover_passage_regardless_of_case_and_punctuation(spark):
    passage = generate_random_text("item", 30)
    filler = generate_random_text("filler", 60_000)
    reformatted = passage.upper().replace(" ", ",\n")
    text = f"İ \U0001f600 {reformatted} {filler} {passage}"
    result_df = find_benchmark_overlaps(
        documents(spark, [(1, text)]), items(spark, (7, passage))
    )
    assert_same_rows(
        [
            (item_id, text[start:end], num_words)
            for _, item_id, start, end, num_words in rows(result_df)
        ],
        [(7, reformatted, 30), (7, passage, 30)],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(1, 20)
    short_text = generate_random_text(2, 9)
    tiny_text = generate_random_text(3, 4)
    benchmark_df = items(
        spark,
        (9, long_text),
        (4, long_text),
        (4, long_text),
        (None, short_text),
        (5, tiny_text),
        (6, None),
    )
    records = [
        (1, None),
        (2, ""),
        (3, tiny_text),
        (4, f"{short_text}x"),
        (5, f"a {short_text}"),
        (6, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*records, (6, long_text), (None, long_text)])
    )
    result_df = find_benchmark_overlaps(docs_df, with_conflicting_columns(benchmark_df))
    assert_same_rows(
        rows(result_df, "doc_id", "item_id", "words"),
        [(4, None, 8), (5, None, 9), (6, 4, 20), (None, 4, 20)],
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df), rows(docs_df)[:3]
    )


def test_empty_inputs_produce_no_overlaps(spark):
    text = generate_random_text(1, 20)
    assert (
        rows(find_benchmark_overlaps(documents(spark, []), items(spark, (1, text))))
        == []
    )
    result_df = decontamination.flag_contamination(
        documents(spark, [(1, text)]), items(spark)
    )
    assert rows(result_df) == [(1, False, 0, [])]
