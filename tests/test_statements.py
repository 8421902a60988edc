"""Test that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from farelake.catalog import discover_jobs
from farelake.sql_text import load_statement, list_statement_names
from tests import odd_rows
from tests.builders import write_data_folder
from tests.comparison import assert_same_table, run_sql, running

QUERIES = discover_jobs()


@pytest.fixture(scope="module")
def folder(spark, samples, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows added and return their folder."""
    path = tmp_path_factory.mktemp("odd")
    write_data_folder(
        path,
        samples / "sf0.001",
        staged_trips=odd_rows.EDGE_CASE_TRIPS,
        trip_loads=odd_rows.EDGE_CASE_LOADS,
        raw_trips=odd_rows.EDGE_CASE_RAW_TRIPS,
        trip_file_lines=odd_rows.EDGE_CASE_FILE_LINES,
        page_requests=odd_rows.EDGE_CASE_PAGE_REQUESTS,
        **odd_rows.EDGE_CASE_CODES,
    )
    return path


@pytest.fixture(scope="module")
def result_of(request, spark, folder):
    selected = (item for item in request.session.items if item.module is request.module)
    with running(
        spark, (QUERIES[item.callspec.id] for item in selected), folder
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(name, folder, result_of):
    assert_same_table(result_of(QUERIES[name]), run_sql(folder, load_statement(name)))
