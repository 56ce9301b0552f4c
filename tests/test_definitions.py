"""Check that every query with an exact result matches its reference SQL definition."""

import pytest

from foliolake.definitions import list_query_definitions
from foliolake.registry import get_all_queries
from foliolake.schemas import INPUT_SCHEMAS
from tests.builders import write_table
from tests.comparing import assert_same_table, run_reference_query

QUERIES = get_all_queries()
APPROXIMATE_QUERIES = {
    "approx_distinct_tickers",
    "approx_weight_quantiles",
    "index_exit_risk",
    "ticker_risk_clusters",
    "volatility_forecast",
    "weight_change_factors",
}


@pytest.mark.thorough
@pytest.mark.parametrize("name", list_query_definitions())
def test_query_matches_reference_on_sample_tables(spark, test_data, name):
    data_dir = str(test_data / "sf0.01")
    assert_same_table(
        QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    for table in INPUT_SCHEMAS:
        write_table(tmp_path, table, [])
    result_df = QUERIES[name](spark, str(tmp_path))
    if name in APPROXIMATE_QUERIES:
        assert result_df.isEmpty()
    else:
        assert_same_table(result_df, run_reference_query(name, tmp_path))
