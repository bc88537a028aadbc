"""Tests that every query with an exact result matches its reference SQL definition."""

import re

import pytest

from signalsieve.queries.catalog import all_queries
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    get_query_plan,
)

QUERIES = all_queries()

# These queries only copy or parse values, so they are compared with zero tolerance.
LOSSLESS_QUERIES = {
    "assemble_vectors",
    "csv_export_round_trip",
    "csv_to_parquet",
    "delivery_merge",
    "features_long",
    "hash_sample",
    "head_sample",
    "run_log_coerce",
    "stream_csv_ingest",
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql_definition(name, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(actual)
    )
    assert_same_rows(
        actual.toArrow(), expected, 0 if name in LOSSLESS_QUERIES else 1e-9
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
