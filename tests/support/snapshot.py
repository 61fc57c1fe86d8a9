"""Helpers for querying a snapshot with Spark, DuckDB or plain Python and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricewright.schemas import INPUT_SCHEMAS, column_names
from pricewright.session import create_local_dataframe

Rows = list[dict]


class Snapshot:
    """A directory of input tables stored as Parquet."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self._duckdb = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self._duckdb.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        self.sql = cache(self._sql)

    def table(self, name: str) -> Rows:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def run(self, query: Callable[..., DataFrame], **options: object) -> Rows:
        return collect_rows(query(self.spark, str(self.folder), **options))

    def _sql(self, query: str) -> Rows:
        return self._duckdb.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    columns = column_names(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return create_local_dataframe(spark, records, schema)


def select_columns(rows: Iterable[Mapping], *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def mask_new_ids(rows: Rows, existing_rows: Rows) -> Rows:
    """Assert that IDs are unique and replace those above the maximum existing ID with None."""
    assert len({row["id"] for row in rows}) == len(rows)
    max_id = max((row["id"] for row in existing_rows), default=0)
    return [row | {"id": None} if row["id"] > max_id else row for row in rows]


def _sort_key(row: Mapping) -> tuple:
    exact_values, float_values = [], []
    for _, value in sorted(row.items()):
        if isinstance(value, float):
            float_values.append(value)
        elif value is not None:
            exact_values.append(
                str(value.timestamp() if isinstance(value, datetime) else value)
            )
    return (
        exact_values,
        [value is None for _, value in sorted(row.items())],
        float_values,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
