import zlib

import pytest
from pyspark.sql.functions import avg, col, collect_list, concat_ws, substring, when

from storefront.llm import language
from storefront.llm.corpus import read_table
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_random_text,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, rows


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return language.train_language_model(corpus.where("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def sample_of(corpus):
    return dict(rows(corpus.groupBy("lang").agg(concat_ws(" ", collect_list("text")))))


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus, medium_dir, out
):
    result_df = language.run_language_id(spark, medium_dir)
    pdf = result_df.join(corpus, "doc_id").toPandas()
    assert list(pdf.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in pdf.doc_id]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.98
    assert pdf.accepted.mean() > 0.99 and pdf.score.between(0, 1).all()

    is_held_out = col("doc_id").isin(pdf.doc_id[pdf.held_out].tolist())
    relabelled_df = corpus.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(f"{out}/documents.parquet")
    assert_same_rows(language.run_language_id(spark, out), rows(result_df))


def test_short_text_scores_are_calibrated(corpus, model):
    snippets_df = corpus.where("doc_id % 2 = 1 and n_chars > 400").select(
        "lang", model.predict(substring("text", 300, 6)).alias("found")
    )
    pdf = snippets_df.select("lang", "found.*").where("lang_pred != 'und'").toPandas()
    assert pdf.score.mean() == pytest.approx(
        (pdf.lang == pdf.lang_pred).mean(), abs=0.08
    )
    assert pdf.score.mean() < 0.97


def test_rejects_unknown_languages(spark, model):
    texts = [
        generate_random_text(1, 80, "абвгдежзиклмнопрст"),
        generate_random_text(2, 80, "kqvwxyzaiu"),
        "汉字" * 40,
    ]
    result_df = language.identify_languages(documents(spark, enumerate(texts)), model)
    assert rows(result_df, "accepted") == [(False,)] * 3
    assert {lang for (lang,) in rows(result_df, "lang_pred")} <= set(model.languages)


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_rejects_held_out_language_and_accepts_training_languages(corpus, left_out):
    is_training_language = col("lang") != left_out
    model = language.train_language_model(
        corpus.where("doc_id % 2 = 0").where(is_training_language)
    )
    acceptance_rate = avg(model.predict("text")["accepted"].cast("int"))
    rates = dict(
        rows(
            corpus.where("doc_id % 2 = 1")
            .groupBy(is_training_language)
            .agg(acceptance_rate)
        )
    )
    assert rates[False] < 0.03 and rates[True] > 0.99


def test_acceptance_threshold_adapts_to_low_resource_language(corpus):
    train_df = corpus.where("doc_id % 2 = 0")
    low_resource_df = train_df.where("lang = 'es'").orderBy("doc_id").limit(5)
    model = language.train_language_model(
        train_df.where("lang != 'es'").union(low_resource_df)
    )
    held_out_df = corpus.where("doc_id % 2 = 1 and lang = 'es'")
    assert (
        language.filter_by_language(held_out_df, model).count()
        > 0.95 * held_out_df.count()
    )


def test_acceptance_threshold_adapts_to_short_texts(corpus, model):
    snippets_df = corpus.where("doc_id % 2 = 1 and n_chars > 400").select(
        substring("text", 300, 12).alias("text")
    )
    assert (
        language.filter_by_language(snippets_df, model).count()
        > 0.95 * snippets_df.count()
    )


def test_low_confidence_rejects_short_text_but_not_long_multilingual_text(
    spark, model, sample_of
):
    multilingual_text = " ".join(text[:3000] for text in sample_of.values())
    result_df = documents(spark, [(1, "e"), (2, multilingual_text)]).select(
        model.predict("text", 0.99).alias("it")
    )
    assert rows(result_df, col("it.score") < 0.99, "it.accepted") == [
        (True, False),
        (True, True),
    ]


def test_handles_edge_case_rows(spark, model, sample_of):
    # The long text starts in French, so it is classified as English only if read in full.
    long_text = sample_of["fr"][:80_000] + sample_of["en"][:900_000]
    german_record = (None, sample_of["de"][:2000], "fr")
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ́"),
        (4, long_text),
        german_record,
        german_record,
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    result_df = language.identify_languages(docs_df, model)
    assert rows(result_df, "lang_pred") == list(zip(["und"] * 3 + ["en", "de", "de"]))
    assert rows(result_df, "score", "accepted")[:3] == [(0.0, False)] * 3
    assert rows(language.filter_by_language(docs_df, model)) == rows(docs_df)[3:]
    assert (
        rows(language.filter_by_language(docs_df, model, ["de"])) == rows(docs_df)[4:]
    )


def test_filter_evaluates_udf_once_without_shuffle(corpus, model):
    plan = get_executed_plan(language.filter_by_language(corpus, model))
    assert plan.count("identify(") == 1 and "Exchange" not in plan


def test_handles_tiny_and_empty_training_sets(spark):
    records = [(1, "aaa aa", "a"), (2, "bbb bb", "b"), (3, "ccc", None), (4, "1", "d")]
    docs_df = documents(spark, records)
    result_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert rows(result_df, "lang_pred")[:2] == [("a",), ("b",)]
    # With no evidence for either language, the scores tie.
    assert rows(result_df, "lang_pred", "score")[2] == ("a", 0.5)

    untrained_model = language.train_language_model(documents(spark, []))
    assert set(
        rows(language.identify_languages(docs_df, untrained_model), "lang_pred")
    ) == {("und",)}
    assert (
        rows(language.filter_by_language(documents(spark, []), untrained_model)) == []
    )
