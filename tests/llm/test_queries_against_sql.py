"""Test that each corpus query with reference SQL returns exactly the same result as DuckDB."""

import duckdb
import pytest

from mastline.llm import queries
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    "file", sorted(queries.SQL_FOLDER.glob("*.sql")), ids=lambda file: file.stem
)
def test_query_matches_reference_sql(spark, sample_dir, file):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.execute(file.read_text())
    result = getattr(queries, file.stem)(spark, sample_dir)
    assert result.columns == [name for name, *details in expected.description]
    assert_same_rows(rows(result), expected.fetchall())
