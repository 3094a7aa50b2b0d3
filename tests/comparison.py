"""Helpers for comparing Spark results with DuckDB query results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from decimal import Context, Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from tillbook import catalog, schemas
from tillbook.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class Result(NamedTuple):
    """The column types and collected rows of a DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect())


def to_decimal_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, converting each money struct to a ``Decimal``."""

    def money_to_decimal(value):
        if isinstance(value, Row) and value.__fields__ == schemas.MONEY.names:
            return Context(prec=700).add(value.exact, Decimal(repr(value.rest)))
        return value

    return [
        tuple(map(money_to_decimal, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run ``sql`` against the tables and the package's shared CTEs, and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(catalog.with_shared_ctes(sql)).fetchall()


def expected_rows(
    query: catalog.Query, data_dir: str | Path, columns: Sequence[str]
) -> list[tuple]:
    """Run the query's equivalent SQL and return the selected columns."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"SELECT {', '.join(columns)} FROM ({catalog.equivalent_sql(query)})"
        ).fetchall()


def assert_matches_sql(result: Result, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same column names, types and rows as the output of ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(result.rows, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and allowing a small floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    normalized = (
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in to_decimal_rows(rows)
    )
    return sorted(normalized, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
