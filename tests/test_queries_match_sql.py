"""Tests that every query with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from barbwatch.queries.catalog import all_queries, get_reference_sql
from tests.comparison import assert_tables_equal, run_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def compare_with_sql(spark, name: str, data_dir: str) -> None:
    query = WITH_SQL[name]
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(get_reference_sql(query), data_dir)
    )


@pytest.fixture(scope="module")
def outcomes(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since each uses only one or two cores."""
    selected = (
        item for item in request.session.items if item.obj is test_query_matches_sql
    )
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (tables, name): pool.submit(
                compare_with_sql, spark, name, request.getfixturevalue(tables)
            )
            for tables, name in cases
        }


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "toxicity_by_community",
        "toxicity_daily_trend",
        "stream_hourly_toxicity",
        "stream_daily_metrics",
        "sample_file_validation",
        "classification_report",
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, configure, awkward_dir, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        }
    )
    compare_with_sql(spark, name, awkward_dir)


def test_queries_leave_no_persisted_rdds(spark, outcomes):
    assert not spark.sparkContext._jsc.getPersistentRDDs()
