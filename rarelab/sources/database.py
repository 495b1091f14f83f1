"""Read database tables over JDBC, using a single connection or balanced parallel partitions."""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rarelab.functions.columns import column
from rarelab.sources.folders import exists, publishing

log = logging.getLogger(__name__)

DEFAULT_SLICES = 8

_IDENTIFIER = r'(?:[^\W\d][\w$#]*|"[^"]+")'
_TABLE_NAME = re.compile(rf"{_IDENTIFIER}(?:\.{_IDENTIFIER}){{0,2}}")
# Some databases default to a fetch size of ten rows, and their timestamps have no time zone.
_READ_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_NULL_KEY = -math.inf


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Fields that may contain secrets are excluded from ``repr``.

    ``driver`` is the JDBC driver class; if it is None, Java resolves the class from the URL.
    ``options`` holds additional options for Spark's JDBC source.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def properties(self) -> dict[str, str]:
        """Return the connection properties for Spark's JDBC source."""
        connection_props = {
            "user": self.user,
            "password": self.password,
            "driver": self.driver,
        }
        non_null_props = {
            name: value for name, value in connection_props.items() if value is not None
        }
        return {**_READ_DEFAULTS, **self.options, **non_null_props}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table or view, with an optionally schema-qualified name."""

    spark: SparkSession = field(repr=False)
    database: Database
    name: str

    def __post_init__(self) -> None:
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"{self.name!r} is not a table name")

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(self._summary("COUNT(*) AS n_rows")[0])

    def read(
        self, slice_by: str | None = None, slices: int = DEFAULT_SLICES
    ) -> DataFrame:
        """Read the table with predicate pushdown and column pruning.

        Uses a single connection unless ``slice_by`` names a uniformly distributed numeric column,
        such as a row id, whose range is then split into ``slices`` equal-width partitions.
        """
        return self._load(
            self.name, self._equal_ranges(slice_by, slices) if slice_by else None
        )

    def first_numeric(self, names: Sequence[str]) -> str | None:
        """Return the first of ``names`` that is numeric and so can be a partition column, or None."""
        numeric_columns = {
            f.name.lower()
            for f in self.read().schema
            if isinstance(f.dataType, NumericType)
        }
        return next((name for name in names if name.lower() in numeric_columns), None)

    def read_balanced(
        self, key: str, row_id: str, slices: int = DEFAULT_SLICES
    ) -> DataFrame:
        """Read the table in about ``slices`` similarly sized partitions, split on the numeric column ``key``.

        Equal-width ranges would put nearly all rows in one partition if the key has an outlier, so
        the boundaries are the key's quantiles, estimated in an initial scan of that column alone.
        Hot keys that span several partitions, including null, are split further on ``row_id``.
        """
        if slices <= 1:
            return self.read()
        quoted_key = self._numeric_column(key)
        keys_df = self.read(row_id, slices).select(
            F.coalesce(column(key).cast("double"), F.lit(_NULL_KEY)).alias("key")
        )
        probabilities = [i / slices for i in range(1, slices)]
        quantile_counts = Counter(
            keys_df.approxQuantile("key", probabilities, 0.05 / slices)
        )
        boundary_counts = {
            int(value): count
            for value, count in quantile_counts.items()
            if abs(value) < 2**63
        }

        hot_key_counts = {
            f"{quoted_key} = {value}": count
            for value, count in boundary_counts.items()
            if count > 1
        }
        hot_key_exclusion = "".join(
            f" AND NOT ({predicate})" for predicate in hot_key_counts
        )
        predicates = [
            predicate + hot_key_exclusion
            for predicate in _build_range_predicates(
                quoted_key, sorted(boundary_counts)
            )
        ]
        hot_key_counts[f"{quoted_key} IS NULL"] = quantile_counts[_NULL_KEY]
        for predicate, count in hot_key_counts.items():
            predicates += self._equal_ranges(row_id, count + 1, predicate)
        return self._load(self.name, predicates)

    def _equal_ranges(
        self, name: str, n_partitions: int, base_predicate: str = "1 = 1"
    ) -> list[str]:
        """Build predicates that split the rows matching ``base_predicate`` into equal-width ranges of a column."""
        if n_partitions <= 1:
            return [base_predicate]
        quoted_column = self._numeric_column(name)
        low, high = self._summary(
            f"MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest",
            base_predicate,
        )
        if low == high:
            return [base_predicate]
        low, span = int(low), int(high) - int(low)
        first, *rest = _build_range_predicates(
            quoted_column,
            sorted({low + span * i // n_partitions for i in range(1, n_partitions)}),
        )
        return [
            f"{base_predicate} AND ({predicate})"
            for predicate in (f"{first} OR {quoted_column} IS NULL", *rest)
        ]

    def _numeric_column(self, name: str) -> str:
        """Resolve a numeric column case-insensitively and return its quoted database identifier."""
        for schema_field in self.read().schema:
            if schema_field.name.lower() == name.lower() and isinstance(
                schema_field.dataType, NumericType
            ):
                return '"' + schema_field.name.replace('"', '""') + '"'
        raise ValueError(f"{self.name} has no numeric column {name!r} to slice by")

    def _summary(self, aggregates: str, predicate: str = "1 = 1") -> Row:
        return self._load(
            f"(SELECT {aggregates} FROM {self.name} WHERE {predicate}) summary"
        ).first()

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            relation,
            predicates=predicates,
            properties=self.database.properties(),
        )


def _build_range_predicates(quoted_column: str, boundaries: Sequence[int]) -> list[str]:
    """Build non-overlapping range predicates that cover all non-null values."""
    if not boundaries:
        return [f"{quoted_column} IS NOT NULL"]
    inner_predicates = [
        f"{quoted_column} > {low} AND {quoted_column} <= {high}"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"{quoted_column} <= {boundaries[0]}",
        *inner_predicates,
        f"{quoted_column} > {boundaries[-1]}",
    ]


def open_source(
    spark: SparkSession,
    source: str,
    database: Database | None = None,
    *,
    rename: Mapping[str, str] | None = None,
    slice_by: Sequence[str] = (),
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Read a Parquet path or a table in ``database``, lowercasing column names and applying ``rename``.

    A database table is partitioned on the first numeric column in ``slice_by`` (using the renamed names),
    falling back to the table's first numeric column. No row id is required; a table without numeric
    columns is read as a single partition.
    """
    new_names = {old.lower(): new for old, new in (rename or {}).items()}
    if database is None:
        df = spark.read.parquet(source)
    else:
        table = DatabaseTable(spark, database, source)
        old_names = {new: old for old, new in new_names.items()}
        candidate_columns = [
            *(old_names.get(name, name) for name in slice_by),
            *table.read().columns,
        ]
        df = table.read(table.first_numeric(candidate_columns), slices)
    return df.toDF(*(new_names.get(name.lower(), name.lower()) for name in df.columns))


def extract_table(
    spark: SparkSession,
    database: Database,
    table: str,
    output: str,
    key: str,
    row_id: str,
    *,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Copy a database table to Parquet over parallel connections, and return the copy.

    The read is partitioned on the numeric column ``key``, with hot keys split further on ``row_id``.
    The copy is published to ``output`` only if its row count matches the source. A rerun returns an
    existing copy without querying the database, and otherwise restarts the extract.
    """
    if exists(spark, output):
        log.warning("%s exists, so %s is not copied again", output, table)
        return spark.read.parquet(output)
    source_table = DatabaseTable(spark, database, table)
    df = source_table.read_balanced(key, row_id, slices)
    reader = spark.read.schema(df.schema)
    with publishing(spark, output) as staging_path:
        df.write.parquet(staging_path)
        n_copied = reader.parquet(staging_path).count()
        n_source = source_table.count()
        if n_copied != n_source:
            raise RuntimeError(f"copied {n_copied} rows, but {table} has {n_source}")
    log.info("Copied all %d rows of %s to %s", n_copied, table, output)
    return reader.parquet(output)
