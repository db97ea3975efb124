"""Check that every plan with a reference SQL statement exactly matches the DuckDB result."""

import pytest

from chaintally.plans import statements
from chaintally.plans.catalog import all_plans
from tests import untidy
from tests.support import assert_rows_equal, run_duckdb

PLANS = all_plans()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return untidy.write_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.mark.parametrize("name", statements.names())
def test_matches_duckdb_on_sample_data(spark, sample_dir, name):
    assert_rows_equal(
        PLANS[name](spark, sample_dir),
        run_duckdb(sample_dir, statements.statement(name)),
    )


@pytest.mark.parametrize("name", statements.names())
def test_matches_duckdb_on_dirty_data_without_broadcasts(
    spark, untidy_dir, as_if_large, name
):
    expected = run_duckdb(untidy_dir, statements.statement(name))
    assert expected.num_rows > 0
    assert_rows_equal(PLANS[name](spark, untidy_dir), expected)


@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in statements.names():
        assert_rows_equal(result_df, run_duckdb(empty_dir, statements.statement(name)))
    else:
        assert result_df.collect() == []
