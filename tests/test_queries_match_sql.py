"""Every query with reference SQL matches DuckDB's result on both regular and edge-case datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from skyledger.queries.catalog import discover_queries
from tests.comparison import assert_matches_sql, connect

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if query.sql
}

# Output schema contracts: the exact columns and types that downstream consumers rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

# The sample tables intentionally fail the data quality checks.
pytestmark = pytest.mark.filterwarnings(
    "ignore::skyledger.operators.checks.DataCheckWarning"
)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, small_dir
) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since queries on tables this small spend most of their time waiting."""
    input_dirs = {"awkward": awkward_dir, "ordinary": small_dir}

    def compare(tables: str, name: str) -> None:
        result_df = QUERIES_WITH_SQL[name].run(spark.newSession(), input_dirs[tables])
        assert_matches_sql(result_df, QUERIES_WITH_SQL[name].sql, input_dirs[tables])
        assert (
            name not in EXPECTED_COLUMNS
            or ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward", "ordinary"])
def test_query_matches_its_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_query_returns_rows_on_edge_case_dataset(awkward_dir):
    connection = connect(awkward_dir)
    assert [
        name
        for name, query in QUERIES_WITH_SQL.items()
        if not connection.execute(query.sql).fetchmany(1)
    ] == []
