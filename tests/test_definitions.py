"""Check that every query with a SQL definition returns exactly the same result as that SQL.

Every query must also handle empty tables, since a new shop has no data yet.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from storefront.definitions import load_sql_definitions
from storefront.registry import discover_queries
from tests.tables import LARGE_DATA_CONF, assert_same_rows, rows, sql

DEFINITIONS = load_sql_definitions()
QUERIES = discover_queries()

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

EMPTY_INPUT_ROW_COUNTS = {
    "analysis_export": 15,
    "cart_abandonment": 1,
    "case_blind_dashboard": 11,
    "date_range": 1,
    "executive_kpis": 1,
    "files_to_dashboard": 1,
    "one_time_buyer_share": 1,
    "ordered_funnel": 5,
    "overview_incremental_refresh": 11,
    "required_value_check": 31,
    "revenue_summary": 1,
    "row_counts": 6,
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run the queries for all selected tests concurrently, since each spends most of its time waiting.

    The edge-case dataset uses the large-data Spark config so that its rows are split across tasks.
    """
    sessions = {
        dataset: spark.newSession()
        for dataset in ("awkward_dir", "small_dir", "empty_dir")
    }
    for dataset, session in sessions.items():
        session.conf.set(
            "spark.sql.shuffle.partitions", "3" if dataset == "awkward_dir" else "1"
        )
    for key, value in LARGE_DATA_CONF.items():
        sessions["awkward_dir"].conf.set(key, value)

    def run_query(name: str, dataset: str, data_dir: str):
        result_df = QUERIES[name](sessions[dataset], data_dir)
        return result_df.dtypes, rows(result_df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (name, dataset): pool.submit(
            run_query, name, dataset, request.getfixturevalue(dataset)
        )
        for name, dataset in cases
    }
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_query_matches_sql_definition(request, result_of, name, folder):
    expected = sql(request.getfixturevalue(folder), DEFINITIONS[name])
    expected_types = [
        SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    actual_dtypes, actual_rows = result_of(name, folder)
    assert actual_dtypes == list(zip(expected.columns, expected_types))
    assert actual_rows
    assert_same_rows(actual_rows, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_empty_input_returns_expected_row_count(result_of, name, folder):
    _, actual_rows = result_of(name, folder)
    assert len(actual_rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
