"""Compare each built-in query with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.plans import jobs, jobs_sql
from marketlens.plans.catalog import all_queries
from tests.support import assert_same_rows, collect_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
CAPTURE_FIXTURES = ["awkward_capture", "sample_capture"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures of each selected query's columns and rows. Small queries mostly wait, so run them concurrently."""

    def run_query(name, capture_dir):
        result_df = QUERIES_WITH_SQL[name](spark, capture_dir)
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["capture"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["capture"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("capture", CAPTURE_FIXTURES)
def test_query_matches_reference_sql(request, results, capture, name):
    expected = run_sql(
        get_reference_sql(QUERIES_WITH_SQL[name]), request.getfixturevalue(capture)
    )

    columns, rows = results[name, capture].result()

    assert expected, "the capture should give the query something to find"
    assert columns == list(expected[0])
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("capture", CAPTURE_FIXTURES)
def test_ingest_publishes_first_messages_and_tags_quotes(request, spark, capture):
    capture_dir = request.getfixturevalue(capture)

    published = collect_rows(jobs.feed_ingest_job(spark, capture_dir))

    for message in published:
        tag = message.pop("random")
        assert 0 <= tag <= 100 if message["topic"] == "symbol_topic" else tag is None
    assert_same_rows(published, run_sql(jobs_sql.PUBLISHED_MESSAGES, capture_dir))
