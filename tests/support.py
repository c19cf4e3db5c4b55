"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastline.cli import discover_plans
from mastline.plans import examples
from mastline.runtime import BROADCAST_ROWS, CORES, HOT_KEY_ROWS
from mastline.sources.schemas import SCHEMAS

# All plans by name. Plans that need more than a session and a data directory use their example wrapper.
PLANS = {name: getattr(examples, name, plan) for name, plan in discover_plans().items()}

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Low thresholds make tiny inputs exercise the large-data code paths, in a time zone that observes DST.
STRESS_CONFIG = {
    HOT_KEY_ROWS.key: "3",
    CORES.key: "32",
    BROADCAST_ROWS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def at(time_of_day: str = "00:00:00", day: int = 1, seconds: int = 0) -> datetime:
    """Build a timestamp on the given day of February 2024, offset by ``seconds``."""
    return datetime.fromisoformat(f"2024-02-01 {time_of_day}") + timedelta(
        days=day - 1, seconds=seconds
    )


def run_selected_cases(
    request: pytest.FixtureRequest, func: Callable[[str], object], **filters: str
) -> dict[str, Future]:
    """Run ``func`` for each selected test that uses the calling fixture and matches ``filters``.

    Returns futures keyed by the test's ``name`` parameter. Cases run concurrently because small
    inputs leave most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            case["name"]: pool.submit(func, case["name"])
            for case in cases
            if filters.items() <= case.items()
        }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(target: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method so that call number ``call`` raises :class:`Stopped` instead of running."""
    original = getattr(target, method)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with patch.object(target, method, wrapper):
        yield


def create_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    Omitted columns are null, except IDs, which auto-increment, and ``loaded_at``, which defaults to ``at()``.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    filled = []
    for row_id, record in enumerate(records, 1):
        assert set(record) <= set(schema.names), set(record) - set(schema.names)
        filled.append(
            {
                "record_id": row_id,
                "inquiry_id": row_id,
                "entry_id": row_id,
                "loaded_at": at(),
                **record,
            }
        )
    return pa.Table.from_pylist(filled, schema)


def create_dataframe(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, records), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or only the given columns, as sorted tuples with nulls first."""
    return _sort_rows(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def query(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(statement)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that ``result`` matches the SQL output's schema and rows, in any row order. Return the row count."""
    expected = query(data_dir, statement)
    dtypes = [
        (name, DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *rest in expected.description
    ]
    assert result.dtypes == dtypes, (result.dtypes, dtypes)
    expected_rows = expected.fetchall()
    assert_same_rows(map(tuple, result.collect()), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
