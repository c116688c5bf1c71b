"""Tests that each job with a SQL definition matches the result of that SQL in DuckDB."""

import pytest

from skyledger.definitions import load_sql_definitions
from tests.support import assert_same_rows, run_duckdb_query, run_selected_jobs

DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


class TestDefinitions:
    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_job_matches_sql_definition(self, results, data_dir, name):
        actual = results[name].result()
        expected = run_duckdb_query(data_dir, DEFINITIONS[name])
        assert expected.num_rows > 0
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)
