"""Feature column selection and missing value imputation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from rarelab.functions.columns import (
    MISSING_CATEGORY,
    category_or_missing,
    column,
    finite_or_zero,
    quoted,
)
from rarelab.operators.rows import require_columns
from rarelab.sources.csv_files import MALFORMED_COLUMN
from rarelab.sources.tables import create_local_df

# Conventional suffix for an indexed categorical column in Spark ML pipelines.
ENCODED_SUFFIX = "Index"

_RESERVED_NAMES = frozenset({"label", "split"})


@dataclass(frozen=True)
class FeatureRoles:
    """The names of a table's categorical and numeric feature columns."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        conflicts = _RESERVED_NAMES.intersection(self.names)
        if conflicts:
            raise ValueError(
                f"rename the feature {', '.join(sorted(conflicts))}: training sets use that name"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names in feature vector order: categorical first, with one entry per column."""
        return self.categorical + self.numeric

    @classmethod
    def infer(
        cls, df: DataFrame, label_col: str, excluded: Iterable[str] = ()
    ) -> FeatureRoles:
        """Treat strings as categorical, and numbers and booleans as numeric. Skip other types, such as dates."""
        require_columns(df, [label_col], "label")
        skipped_cols = {label_col, MALFORMED_COLUMN, *excluded}

        def get_columns_by_type(*types: type) -> tuple[str, ...]:
            return tuple(
                f.name
                for f in df.schema
                if f.name not in skipped_cols and isinstance(f.dataType, types)
            )

        return cls(
            get_columns_by_type(StringType),
            get_columns_by_type(NumericType, BooleanType),
        )


def role_report(
    df: DataFrame, label_col: str, excluded: Iterable[str] = ()
) -> DataFrame:
    """Report each column's role and, for features, the vector index and encoded column name."""
    roles = FeatureRoles.infer(df, label_col, excluded)

    def describe_column(name: str) -> tuple[str, str, int | None, str | None]:
        if name in roles.categorical:
            return name, "categorical", roles.names.index(name), name + ENCODED_SUFFIX
        if name in roles.numeric:
            return name, "numeric", roles.names.index(name), name
        return name, "label" if name == label_col else "excluded", None, None

    schema = "column_name string, role string, slot int, encoded_name string"
    return create_local_df(df.sparkSession, map(describe_column, df.columns), schema)


def fill_features(df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Fill null categories with ``'NONE'`` and null or NaN numeric features with 0. Labels and IDs are unchanged."""
    filled_df = df.fillna(
        MISSING_CATEGORY, [quoted(name) for name in roles.categorical]
    )
    return filled_df.fillna(0, [quoted(name) for name in roles.numeric])


def model_inputs(df: DataFrame, roles: FeatureRoles) -> list[Column]:
    """Build model input columns, imputing null categories with ``'NONE'`` and null or non-finite numbers with 0."""
    require_columns(df, roles.names, "feature")

    def impute(name: str) -> Column:
        if name in roles.categorical:
            return category_or_missing(column(name))
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            return finite_or_zero(column(name))
        return F.coalesce(column(name).cast("double"), F.lit(0.0))

    return [impute(name).alias(name) for name in roles.names]


def feature_array(input_cols: Sequence[str], output_col: str = "features") -> Column:
    """Assemble numeric columns into an array of doubles, with ``feature_names`` in its metadata."""
    values = F.array(*(column(name).cast("double") for name in input_cols))
    return values.alias(output_col, metadata={"feature_names": list(input_cols)})
