"""Helpers for comparing results."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dqstream.plans import sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def expected_table(data_dir: str, query_name: str) -> pa.Table:
    """Return the result of the named reference SQL query."""
    return run_sql(data_dir, sql.statement(query_name))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timezone-aware timestamps to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in to_records(data)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls and NaN."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert_same_tuples(to_sorted_tuples(actual), to_sorted_tuples(expected))


def assert_same_tuples(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and treating NaNs as equal."""
    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return to_records(pq.read_table(f"{data_dir}/{table}.parquet"))


@contextmanager
def side_by_side(request: pytest.FixtureRequest, run: Callable) -> Iterator[Callable]:
    """Call ``run`` concurrently with the parameters of each selected test using the requesting fixture.

    Yields a function that returns the result for a given set of parameters. Query planning dominates
    the runtime of Spark jobs on tiny tables, so running a few concurrently saves minutes.
    """
    cases = [
        tuple(test.callspec.params[name] for name in inspect.signature(run).parameters)
        for test in request.session.items
        if test.path == request.path and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {case: pool.submit(run, *case) for case in dict.fromkeys(cases)}
    try:
        yield lambda *case: futures[case].result()
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(value):
    if value is None:
        return 0, 0
    if isinstance(value, float) and math.isnan(value):
        return 2, 0
    return 1, repr(value) if isinstance(value, list) else value


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11)
    return type(actual) is type(expected) and actual == expected
