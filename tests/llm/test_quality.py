import pytest
from pyspark.sql.functions import avg, lit

from storefront.llm import quality, urls
from storefront.llm.corpus import read_table
from tests.llm.corpora import documents, create_df, with_conflicting_columns
from tests.tables import assert_same_rows, rows

EVIDENCE_SCHEMA = "doc_id long, host string, path string, logit double"


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return read_table(spark, medium_dir, "labels")


@pytest.fixture(scope="module")
def model(corpus, labels):
    return quality.train_quality_model(corpus, labels.where("doc_id % 3 > 0"))


@pytest.fixture(scope="module")
def good_texts(corpus, labels):
    high_quality_df = corpus.join(labels.where("quality = 1"), "doc_id").where(
        "n_chars > 1000"
    )
    return [text for (text,) in rows(high_quality_df.orderBy("doc_id"), "text")]


def site(host, path, n_positive: int, n_negative: int) -> list[tuple]:
    return [(0, host, path, 6.0)] * n_positive + [(0, host, path, -6.0)] * n_negative


def test_predicts_held_out_labels(corpus, labels, model):
    scores = quality.score_quality(corpus, model)
    holdout_pdf = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert holdout_pdf.kept[holdout_pdf.quality == 1].mean() > 0.98
    assert holdout_pdf.kept[holdout_pdf.quality == 0].mean() < 0.1


def test_site_priors_shift_borderline_scores_in_proportion_to_evidence(spark):
    records = [
        row for n in range(8) for path in "ab" for row in site(f"good{n}", path, 36, 4)
    ]
    records += (
        site("farm", "a", 3, 37) + site("farm", "b", 5, 35) + site("tiny", "a", 0, 1)
    )
    records += site("good0", "forum", 6, 34)
    host_paths = [
        ("good1", "a"),
        ("farm", "a"),
        ("farm", "new"),
        ("tiny", "a"),
        ("new", "a"),
    ]
    records += [
        (n, *host_path, 0.0)
        for n, host_path in enumerate([*host_paths, ("good0", "forum")], 1)
    ]
    records.append((7, "farm", "a", 6.0))
    scores = quality.with_site_priors(create_df(spark, EVIDENCE_SCHEMA, records), 0.5)
    scored_rows = sorted(rows(scores.where("doc_id > 0"), "doc_id", "score", "kept"))
    good, farm, new_path, tiny, unseen, forum, _ = (
        score for _, score, _ in scored_rows
    )

    assert farm < new_path < tiny < unseen < good
    assert unseen == pytest.approx(scores.agg(avg("text_score")).first()[0])
    assert forum < 0.3
    assert [is_kept for *_, is_kept in scored_rows] == [
        True,
        False,
        False,
        tiny >= 0.5,
        True,
        False,
        True,
    ]


def test_site_priors_have_no_effect_without_between_site_variance(spark):
    records = [
        row for host in "abc" for path in (None, "x") for row in site(host, path, 5, 5)
    ]
    evidence = create_df(spark, EVIDENCE_SCHEMA, [*records, (1, None, None, 0.0)])
    scores = quality.with_site_priors(evidence, 0.5, min_score=0.4999)
    assert all(
        text_score == pytest.approx(score)
        for text_score, score in rows(scores, "text_score", "score")
    )


def test_handles_edge_case_rows(spark, model, good_texts):
    good_text = good_texts[0]
    long_text = "\n".join(dict.fromkeys(good_texts))
    records = [(1, None), (2, ""), (3, " \n"), (4, "spam " * 200_000)]
    records += [(5, long_text), (6, good_text), (6, good_text)]
    docs = with_conflicting_columns(documents(spark, [*records, (None, good_text)]))
    scores = quality.score_quality(docs, model)
    assert_same_rows(
        rows(scores, "doc_id", "kept"),
        [(None, True), *((n, n >= 5) for n, _ in records)],
    )
    assert rows(scores.where("doc_id <= 3"), "score") == [(0.0,)] * 3
    assert_same_rows(
        quality.filter_by_quality(docs, model), rows(docs.where("doc_id >= 5"))
    )


def test_accepts_hosts_and_paths_extracted_from_urls(spark, model, good_texts):
    pages = [(n, good_texts[n], "https://a.example/news/1") for n in range(10)]
    pages += [(n, "buy " * 300, "http://A.example/tags/2") for n in range(10, 20)]
    docs = create_df(spark, "doc_id long, text string, url string", pages)
    scores = quality.score_quality(
        docs, model, urls.extract_host("url"), urls.extract_section("url")
    )
    assert all(
        (prior > 0.5) == (n < 10) for n, prior in rows(scores, "doc_id", "path_score")
    )


def test_model_without_labels_scores_documents_equally_and_retains_all(spark, labels):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "text"), (2, "$$$")])
    untrained_model = quality.train_quality_model(
        empty_df, labels.withColumn("quality", lit(None) + 0)
    )
    assert (
        rows(quality.score_quality(docs, untrained_model), "score", "kept")
        == [(0.5, True)] * 2
    )
    assert rows(quality.filter_by_quality(empty_df, untrained_model)) == []
