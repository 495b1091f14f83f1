"""Column expressions for flags, labels and value cleaning."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null categorical values.
MISSING_CATEGORY = "NONE"


def quoted(name: str) -> str:
    """Quote a column name in backticks so that dots and hyphens from file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return F.col(quoted(name))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal from JSON, which is sent to Spark in one call and parsed once at planning time."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_present(column_names: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(column(name).isNotNull() for name in column_names)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. The result is never null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def all_finite(column_names: Iterable[str]) -> Column:
    """Return true where all the given columns are finite."""
    return all_of(is_finite(column(name)) for name in column_names)


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value.cast("double")).otherwise(0.0)


def category_or_missing(value: Column) -> Column:
    """Cast to string, replacing null with ``MISSING_CATEGORY``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_CATEGORY))


def unsigned_zero(value: Column) -> Column:
    """Cast to double, normalizing -0.0 to 0.0."""
    return value.cast("double") + 0.0


def equality_flag(left: Column, right: Column) -> Column:
    """Return 1 where both values are non-null and equal, else 0. Two nulls do not match."""
    return F.when(left == right, 1).otherwise(0)


def presence_flag(value: Column) -> Column:
    """Return 1 for any non-null value, including ``'N'`` and the empty string, else 0."""
    return value.isNotNull().cast("int")


def binary_label(value: Column, negative: object = 0, positive: object = 1) -> Column:
    """Map ``negative`` to 0, ``positive`` to 1 and any other value to null."""
    return F.when(value == negative, 0).when(value == positive, 1)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))
