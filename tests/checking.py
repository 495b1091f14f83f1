"""Naive reference implementations and order-independent table assertions."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert result.dtypes == [
        (name, _spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(result.collect(), expected.fetchall())


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type.lower(), duckdb_type.lower())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{tuple(row)} instead of {tuple(expected_row)}"


def sort_key(value: object) -> tuple:
    """Return a sortable, hashable key for rows that may contain nulls, NaN and arrays."""
    if isinstance(value, list | tuple):
        return 1, tuple(map(sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_near_expectation(
    count: int, expected: float, variance: float | None = None
) -> None:
    """Assert that a random count is within five standard deviations of its expected value."""
    max_deviation = 5 * math.sqrt(expected if variance is None else variance)
    assert abs(count - expected) <= max_deviation, f"{count} is too far from {expected}"


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC over all positive-negative pairs, or return ``None`` if either class is missing."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    if not positive.size or not negative.size:
        return None
    return float((positive > negative).mean() + (positive == negative).mean() / 2)


def fit_newton_logistic(
    features: Sequence[Sequence[float]],
    labels: Sequence[int],
    penalty: float = 0.01,
    *,
    weighted: bool = False,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Newton's method; return original-scale coefficients and intercept."""
    x = np.asarray(features, float)
    y = np.asarray(labels)
    weights = len(y) / (2 * np.bincount(y)[y]) if weighted else np.ones(len(y))
    non_constant = np.ptp(x, axis=0) > 0
    mean = np.average(x[:, non_constant], axis=0, weights=weights)
    std = np.sqrt(
        np.diag(np.atleast_2d(np.cov(x[:, non_constant].T, aweights=weights)))
    )
    design = np.column_stack([(x[:, non_constant] - mean) / std, np.ones(len(y))])
    ridge = np.diag([penalty] * non_constant.sum() + [0])
    beta = np.zeros(design.shape[1])
    for _ in range(40):
        p = (1 + np.tanh(design @ beta / 2)) / 2
        gradient = design.T @ (weights * (p - y)) / len(y) + ridge @ beta
        beta -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design / len(y) + ridge, gradient
        )
    assert np.abs(gradient).max() < 1e-12
    coefficients = np.zeros(x.shape[1])
    coefficients[non_constant] = beta[:-1] / std
    return coefficients, beta[-1] - coefficients[non_constant] @ mean


def read_csv_records(directory: str) -> list[list[list[str]]]:
    """Return the records of each CSV file in a directory, parsed with Python's ``csv`` module."""
    records_per_file = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records_per_file.append(list(csv.reader(csv_file)))
    return records_per_file


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
