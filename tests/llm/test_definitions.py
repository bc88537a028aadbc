"""Tests that the exact text queries match their reference SQL definitions."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalsieve.llm import definitions, queries
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

TEXT_COLUMNS = {"documents": "text", "benchmark": "text", "pages": "html"}


@pytest.fixture(scope="module")
def folder(tiny_dir, tmp_path_factory):
    """Return a directory of the smallest tables, with each edge-case text appended three times."""
    output_dir = tmp_path_factory.mktemp("texts")
    for name, column in TEXT_COLUMNS.items():
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        ids = range(10**6, 10**6 + 3 * len(EDGE_CASE_TEXTS))
        edge_cases = pa.table({table.column_names[0]: ids, column: 3 * EDGE_CASE_TEXTS})
        combined = pa.concat_tables([table, edge_cases], promote_options="permissive")
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return output_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLUSTERS_SQL),
        (queries.shared_lines_removed, definitions.LINE_DEDUP_SQL),
        (queries.repeated_words_removed, definitions.SUBSTRING_DEDUP_SQL),
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in TEXT_COLUMNS:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = pa.table(connection.sql(statement))

    assert_same_rows(query(spark, str(folder)).toArrow(), expected)
