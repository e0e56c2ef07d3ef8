import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, log, when

from storefront.llm import mixing
from storefront.llm.corpus import read_table, deterministic_uniform
from tests.llm.corpora import (
    documents,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, rows


def reference_mixing_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, cap sources at three epochs and redistribute the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def weights(spark, **by_source):
    return create_df(spark, "source string, weight double", by_source.items())


def test_samples_corpus_in_key_order_up_to_each_source_target(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    sampling_key = -log(
        deterministic_uniform(lit(0), "doc_id", "text")
    ) / mixing.lexical_diversity("text")
    docs_pdf = docs.withColumn("key", sampling_key).toPandas().sort_values("key")
    docs_pdf["size"] = [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in docs_pdf.text
    ]
    sizes = docs_pdf.groupby("source")["size"].sum().to_dict()
    cyclic_weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = reference_mixing_targets(sizes, cyclic_weights, sum(sizes.values()))

    expected = []
    for source, source_pdf in docs_pdf.groupby("source"):
        epochs, remainder = divmod(targets[source], sizes[source])
        copies = int(epochs) + (
            source_pdf["size"].cumsum() - source_pdf["size"] / 2 <= remainder
        )
        for doc_id, size, count in zip(source_pdf.doc_id, source_pdf["size"], copies):
            expected.append(
                (doc_id, size, sizes[source], float(targets[source]), size * count)
            )
    result_df = mixing.run_source_mix(spark, medium_dir)
    assert_same_rows(
        rows(result_df, "doc_id", "size", "source_size", "target", "taken"), expected
    )


def test_caps_small_sources_at_three_epochs_and_redistributes_excess(spark):
    counts = {"B": 300, "a": 2, "b": 50, "é": 200, "\U0001f600": 1, None: 30}
    sources = Counter(counts).elements()
    docs = documents(
        spark,
        (
            (n, generate_random_text(n, 10), "en", source)
            for n, source in enumerate(sources)
        ),
    )
    sizes = {source: 10 * count for source, count in counts.items()}
    expected = reference_mixing_targets(
        sizes, dict(zip(counts, (1, 2, 3) * 2)), sum(sizes.values())
    )
    assert expected["b"] == 1500

    decisions = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).decisions()
    totals = rows(decisions.groupBy("source", "target").sum("taken"))
    assert {source: target for source, target, _ in totals} == pytest.approx(expected)
    assert all(abs(sampled_size - target) <= 5 for _, target, sampled_size in totals)
    assert decisions.where("taken > 3 * size").isEmpty()
    repartitioned_df = docs.repartition(7)
    rerun_decisions = mixing.plan_mix(
        repartitioned_df, mixing.assign_cyclic_weights(repartitioned_df)
    ).decisions()
    assert_same_rows(rerun_decisions, rows(decisions))


def test_targets_match_reference_for_many_skewed_sources_across_partitions(
    spark, as_if_large
):
    sizes = {f"site-{n:04d}": int(1.01 ** (n * 7 % 1500)) for n in range(1500)}
    records = [(n, "", source, size) for n, (source, size) in enumerate(sizes.items())]
    docs = create_df(
        spark, "doc_id long, text string, source string, tokens long", records
    )
    cyclic_weights = {source: i % 3 + 1 for i, source in enumerate(sizes)}
    mix = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), share=2.5, size=col("tokens")
    )
    expected = reference_mixing_targets(
        sizes, cyclic_weights, 2.5 * sum(sizes.values())
    )
    assert dict(rows(mix.plan, "source", "target")) == pytest.approx(expected)


def test_samples_documents_in_proportion_to_quality(spark):
    docs = documents(spark, ((n, "word", "en", "a") for n in range(20_000)))
    quality = when(col("doc_id") % 2 == 0, 4).otherwise(1)
    mix = mixing.plan_mix(docs, weights(spark, a=1), share=0.05, quality=quality)
    sample_counts = Counter(doc_id % 2 for (doc_id,) in rows(mix.corpus(), "doc_id"))
    assert sample_counts.total() == 1000
    assert 3.2 < sample_counts[0] / sample_counts[1] < 4.8


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, None, "a"),
        (2, " \n", None, "a"),
        (3, "long " * 100_000, None, "a"),
    ]
    records += [(4, "x y", None, "a")] * 2 + [
        (None, "z", None, "a"),
        (5, "", None, "blank"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*records, (6, "w", None, "unweighted")])
    )
    mix = mixing.plan_mix(
        docs, weights(spark, a=1, blank=5), share=9, quality=lit(None)
    )
    sampled = [(3, 100_000, 3), (4, 2, 3), (4, 2, 3), (None, 1, 3)]
    excluded = [(1, 0, 0), (2, 0, 0), (5, 0, 0), (6, 1, 0)]
    assert_same_rows(
        rows(mix.decisions(), "doc_id", "size", "copies"), sampled + excluded
    )
    corpus = mix.corpus()
    assert corpus.columns == [*docs.columns, "epoch"]
    assert Counter(rows(corpus, "epoch", "key")) == {
        (epoch, "own key"): 4 for epoch in range(3)
    }


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    assert rows(mix.decisions()) == rows(mix.corpus()) == []
