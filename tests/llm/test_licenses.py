import re

import pytest

from storefront.llm import licenses
from storefront.llm.corpus import read_table
from storefront.llm.license_notices import NOTICES
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_random_text,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, rows

# Notices worded differently from the templates. All names in them are fictional.
PARAPHRASED_NOTICES = {
    "This library is released under the MIT licence; see the file COPYING.": "mit",
    "Copyright 2021 Example Ltd. All rights reserved. Released under the MIT License.": "mit",
    "Widget is licensed under the Apache License 2.0": "apache",
    "// SPDX-License-Identifier: GPL-3.0-only": "gpl",
    "Distributed under the terms of the GNU General\nPublic License, version 2.": "gpl",
    "Available under the GNU Lesser General Public License.": "lgpl",
    "The server is under the GNU Affero General Public License.": "agpl",
    "Photo by A. Nobody, licensed under CC BY-SA 3.0": "cc-by-sa",
    "Our data is licensed under CC BY 4.0": "cc-by",
    "LICENSED UNDER CC BY-NC 2.0": "cc-by-nc",
    "© 2019 Example Press. All Rights Reserved": "proprietary",
}
TEXTS_WITHOUT_NOTICES = [
    "My fishing license ran out under the old rules.",
    "An Apache helicopter flew over MIT.",
    "The general public may use this software.",
    "Two tables are reserved for the rights holders.",
    "This work is licensed under the Example Corp Agreement.",
]


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return licenses.train_license_model(corpus)


def detect_license_families(spark, model, texts) -> list[str]:
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts)), model)
    return [family for _, family in sorted(rows(result_df, "doc_id", "license"))]


def test_detects_every_known_notice_embedded_in_text(spark, model):
    templates = [(family, text) for family, texts in NOTICES.items() for text in texts]
    texts = [
        f"{generate_random_text(1, 40)}.\n{text}\n\n{generate_random_text(2, 40)}"
        for _, text in templates
    ]
    assert detect_license_families(spark, model, texts) == [
        family for family, _ in templates
    ]


def test_classifies_paraphrased_notices_and_ignores_keyword_mentions(spark, model):
    expected = [
        *PARAPHRASED_NOTICES.values(),
        *["unknown"] * len(TEXTS_WITHOUT_NOTICES),
    ]
    assert (
        detect_license_families(
            spark, model, [*PARAPHRASED_NOTICES, *TEXTS_WITHOUT_NOTICES]
        )
        == expected
    )


def test_license_is_unknown_when_no_template_confirms_prediction(spark, model):
    scrambled_text = "reserved, mozilla subject: public form terms of the source mpl, mozilla public code"
    result = licenses.scan_licenses(
        documents(spark, [(1, scrambled_text)]), model
    ).first()
    assert (result.license, result.confidence, result.families) == ("unknown", None, [])
    assert [(notice.family, notice.confirmed) for notice in result.notices] == [
        ("mpl", False)
    ]


def test_sample_corpus_licenses_match_substring_search(corpus, model):
    expected = [
        (
            doc_id,
            sorted(
                family
                for family, templates in NOTICES.items()
                if any(t in text for t in templates)
            ),
        )
        for doc_id, text in rows(corpus, "doc_id", "text")
    ]
    assert any(families for _, families in expected)
    result_df = licenses.scan_licenses(corpus, model)
    assert_same_rows(rows(result_df, "doc_id", "families"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_executed_plan(result_df)
    )


def test_handles_edge_case_rows(spark, model):
    mit = NOTICES["mit"][0]
    apache = NOTICES["apache"][0]
    long_text = f"{mit}\r\n{generate_random_text(1, 100_000)}.\r\n{apache}"
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, mit),
        (5, mit),
        (5, mit),
        (None, apache),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    rows_by_id = {
        row.doc_id: row for row in licenses.scan_licenses(docs, model).collect()
    }
    assert rows_by_id[1][1:] == rows_by_id[2][1:] == ("unknown", None, [], [])
    assert [(n.paragraph, n.family) for n in rows_by_id[3].notices] == [
        (0, "mit"),
        (2, "apache"),
    ]
    assert rows_by_id[4][1:] == rows_by_id[5][1:]
    assert rows_by_id[None].license == "apache"


def test_empty_input_trains_usable_model_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = licenses.train_license_model(empty_df)
    assert rows(licenses.scan_licenses(empty_df, model)) == []
    assert detect_license_families(spark, model, [NOTICES["bsd"][0]]) == ["bsd"]
