"""Test each query that has reference SQL against that SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardiolake.catalog import get_all_queries
from cardiolake.plain_sql import has_plain_sql, load_plain_sql
from cardiolake.session import session_settings
from tests.support import DATA_FOLDERS, assert_same_rows, collect_rows, sql_table

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_plain_sql(name)
}


def compare(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = sql_table(data_dir, load_plain_sql(name))
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), expected.to_pylist())


@pytest.fixture(scope="module", params=DATA_FOLDERS)
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, since a small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with session_settings(spark, DATA_FOLDERS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(compare, spark, data_dir, name) for name in names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
