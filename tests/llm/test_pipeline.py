"""End-to-end tests for the corpus pipeline, using sample documents and synthetic rows."""

import pytest

import corpus_pipeline
from storefront.llm.corpus import read_table
from storefront.session import checkpoint_to_table
from tests.llm.corpora import documents, with_conflicting_columns
from tests.tables import rows


def collect_doc_ids(docs) -> list[int]:
    return sorted(doc_id for (doc_id,) in rows(docs, "doc_id"))


def test_run_writes_one_table_per_stage_and_retains_clean_documents(
    spark, medium_dir, out
):
    mix = corpus_pipeline.run(spark, medium_dir, out)
    docs = read_table(spark, medium_dir, "documents")
    *filtered_dfs, _ = (
        read_table(spark, out, name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    quality_ids, readable_ids, deduplicated_ids, clean_ids = (
        set(collect_doc_ids(df)) for df in filtered_dfs
    )
    assert (
        set(collect_doc_ids(docs))
        > quality_ids
        >= readable_ids
        > deduplicated_ids
        > clean_ids
        > set(collect_doc_ids(mix))
    )

    positive_ids = set(
        collect_doc_ids(read_table(spark, medium_dir, "labels").where("quality = 1"))
    )
    assert len(positive_ids & readable_ids) > 0.99 * len(positive_ids)
    words_before, words_after = (
        sum(len(t.split()) for (t,) in rows(df, "text"))
        for df in (filtered_dfs[-1], mix)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)


def test_each_stage_filters_out_expected_documents(spark, medium_dir):
    sample_df = read_table(spark, medium_dir, "documents").where(
        "lang = 'en' and n_chars > 2000"
    )
    high_quality_df = sample_df.join(
        read_table(spark, medium_dir, "labels").where("quality = 1"), "doc_id"
    )
    passages = [
        text for (text,) in rows(read_table(spark, medium_dir, "benchmark"), "text")
    ]
    texts = sorted(
        {
            t
            for (t,) in rows(high_quality_df, "text")
            if not any(p in t for p in passages)
        }
    )
    cyrillic_text = texts[1].translate(str.maketrans("aeinorst", "аеинорст"))
    records = [(1, texts[0]), (1, texts[0]), (2, "\n".join(texts[3:]))]
    records += [
        (3, f"{texts[2]}\n{passages[0]}"),
        (4, f" {texts[0]}"),
        (5, cyrillic_text),
    ]
    records += [(6, "buy " * 500), (7, None), (8, ""), (None, texts[1])]

    docs = with_conflicting_columns(documents(spark, records))
    ids_by_stage = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_table(stage(spark, docs, medium_dir))
        ids_by_stage.append(collect_doc_ids(docs))
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, 5],
        [1, 1, 2, 3, 4],
        [1, 2, 3],
        [1, 2],
        [1, 2],
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, small_dir, stage):
    assert rows(stage(spark, documents(spark, []), small_dir)) == []
