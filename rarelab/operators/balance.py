"""Class counts, sampling rates and weights for handling class imbalance."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.sources.tables import create_local_df

CLASSES = (0, 1)


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for label 0, label 1, and all other labels including null."""

    n_negative: int = 0
    n_positive: int = 0
    n_unlabelled: int = 0

    @classmethod
    def from_row(cls, row: Row) -> ClassCounts:
        """Build counts from a row returned by :func:`class_balance`."""
        return cls(row.n_negative, row.n_positive, row.n_unlabelled)

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(*map(operator.add, astuple(self), astuple(other)))

    @property
    def n_labelled(self) -> int:
        return self.n_negative + self.n_positive

    @property
    def has_both(self) -> bool:
        return self.n_negative > 0 and self.n_positive > 0

    def size(self, label: int) -> int:
        """Return the number of rows in a class."""
        return self.n_positive if label else self.n_negative

    def share(self, label: int) -> float | None:
        """Return the fraction of labelled rows in a class, or None if no rows are labelled."""
        return self.size(label) / self.n_labelled if self.n_labelled else None

    def keep_rate(self, label: int) -> float | None:
        """Return a class's sampling rate: the other class's share, which equalizes the expected class sizes."""
        return self.share(1 - label)

    @property
    def expected_kept(self) -> float | None:
        """The expected number of rows per class in a balanced sample."""
        return (
            self.n_positive * self.n_negative / self.n_labelled
            if self.n_labelled
            else None
        )

    def weight(self, label: int) -> float | None:
        """Return the row weight that gives a class half of the total weight, or None if the class is empty."""
        return self.n_labelled / (2 * self.size(label)) if self.size(label) else None


def class_balance(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group class counts and the percentage of labelled rows that are positive. Supports streaming."""
    n_positive = F.count_if(column(label_col) == 1)
    n_negative = F.count_if(column(label_col) == 0)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        (F.count("*") - n_positive - n_negative).alias("n_unlabelled"),
        F.try_divide(100.0 * n_positive, n_positive + n_negative).alias(
            "positive_percent"
        ),
    )


def class_counts_agg(label_col: str, condition: Column) -> Column:
    """Build an aggregate that counts rows matching ``condition``, as a struct in :class:`ClassCounts` field order."""
    n_negative, n_positive = (
        F.count_if(condition & (column(label_col) == value)) for value in CLASSES
    )
    return F.struct(
        n_negative, n_positive, F.count_if(condition) - n_negative - n_positive
    )


def count_classes(df: DataFrame, label_col: str) -> ClassCounts:
    """Count the rows in each class in a single pass."""
    return ClassCounts.from_row(class_balance(df, label_col).first())


def count_classes_by(
    df: DataFrame, label_col: str, by: str
) -> dict[object, ClassCounts]:
    """Return class counts for each value of a low-cardinality column, such as a split or a month."""
    return {
        row[by]: ClassCounts.from_row(row)
        for row in class_balance(df, label_col, [by]).collect()
    }


def most_frequent_labels(df: DataFrame, label_col: str) -> list[tuple[object, int]]:
    """Return the two most frequent non-null labels and their counts, padded with (None, 0). Ties use string order."""
    label_counts = (
        df.filter(column(label_col).isNotNull())
        .groupBy(column(label_col).alias("value"))
        .count()
    )
    top_labels = label_counts.orderBy(
        F.desc("count"), F.col("value").cast("string")
    ).take(2)
    return [*map(tuple, top_labels), (None, 0), (None, 0)][:2]


def classes_by_frequency(df: DataFrame, label_col: str) -> tuple[object, object]:
    """Infer the negative class as the most frequent label and the positive class as the second most frequent.

    Either class may rank first in a balanced sample, so specify the classes explicitly when they are known.
    """
    (negative, _), (positive, _) = most_frequent_labels(df, label_col)
    return negative, positive


def value_by_class(
    label_col: str, negative: float | None, positive: float | None
) -> Column:
    """Map label 0 to ``negative``, label 1 to ``positive``, and anything else to null."""
    return (
        F.when(column(label_col) == 0, negative)
        .when(column(label_col) == 1, positive)
        .cast("double")
    )


def class_weight(label_col: str, counts: ClassCounts) -> Column:
    """Return each row's balanced class weight, ``N / (2 * class size)``."""
    return value_by_class(label_col, *map(counts.weight, CLASSES))


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows with a ``weight`` column that balances the classes without downsampling."""
    labelled_df = df.filter(column(label_col).isin(*CLASSES))
    return labelled_df.withColumn(
        "weight", class_weight(label_col, count_classes(labelled_df, label_col))
    )


def class_subsets(df: DataFrame, label_col: str) -> dict[str, DataFrame]:
    """Split the rows into ``'positive'`` and ``'negative'`` DataFrames, keeping all columns."""
    return {
        "positive": df.filter(column(label_col) == 1),
        "negative": df.filter(column(label_col) == 0),
    }


def balance_report(spark: SparkSession, counts: ClassCounts) -> DataFrame:
    """Return one row per class with its size and share, and the sampling rate and weight that balance it."""
    rows = [
        (
            label,
            counts.size(label),
            counts.keep_rate(label),
            counts.expected_kept,
            counts.weight(label),
        )
        for label in CLASSES
    ]
    schema = "label int, n_rows bigint, keep_rate double, expected_kept double, weight double"
    share = F.try_divide(100.0 * F.col("n_rows"), F.lit(counts.n_labelled)).alias(
        "share_percent"
    )
    return create_local_df(spark, rows, schema).select(
        "label", "n_rows", share, "keep_rate", "expected_kept", "weight"
    )
