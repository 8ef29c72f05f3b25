"""Helpers shared by the tests."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float scalars and then by the full row with floats rounded."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | list | None)
        ]
        return repr(exact_values), repr(
            [round(value, 6) if isinstance(value, float) else value for value in row]
        )

    return sorted(rows, key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance)
            for pair in zip(actual, expected, strict=True)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same column names and rows, ignoring row order."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == expected_row or _values_match(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"


def evaluate(spark: SparkSession, expression: Column, **columns: list) -> list:
    """Evaluate an expression over the given columns and return the results in row order."""
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def random_texts(
    fragments: Sequence[str], count: int = 2000, longest: int = 14, seed: int = 0
) -> list[str]:
    """Generate strings by concatenating random fragments, to exercise the edge cases they can form."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def accuracy_gain_over_baseline(predictions: pd.DataFrame) -> float:
    """Return the accuracy minus that of the majority-class baseline."""
    return (
        predictions.label == predictions.predicted
    ).mean() - predictions.label.value_counts(normalize=True).max()
