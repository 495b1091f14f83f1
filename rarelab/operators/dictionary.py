"""Dictionary-encode categorical columns: 0 for the most frequent value, 1 for the next, and so on.

The codes match Spark's ``StringIndexer``, but the dictionary is kept as a DataFrame, so a column can
have more distinct values than fit in the memory of a single process.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelab.functions.columns import (
    category_or_missing,
    column,
    constant_array,
    quoted,
)
from rarelab.operators.joins import JoinKeyPair, left_join
from rarelab.operators.ordering import with_position
from rarelab.operators.rows import require_columns, with_opaque_columns
from rarelab.runtime import fits_broadcast
from rarelab.sources.folders import materialize, publishing
from rarelab.sources.tables import create_local_df

# Columns with at most this many categories are encoded with an array literal; larger ones use a join.
MAX_INLINE_CATEGORIES = 256

_SCHEMA = "feature string, category string, n_rows bigint, code int"


def unpivot_categories(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``category`` columns, replacing nulls with ``'NONE'``."""
    filled = df.select(
        *keep, *(category_or_missing(column(name)).alias(name) for name in features)
    )
    return filled.unpivot(
        list(keep), [quoted(name) for name in features], "feature", "category"
    )


@dataclass(frozen=True)
class CategoryDictionary:
    """A lookup table of ``entries`` (feature, category, n_rows, code), with per-feature cardinalities in ``sizes``."""

    entries: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> CategoryDictionary:
        """Fit a dictionary, counting all columns in one pass. Strings match exactly; ties use code point order."""
        spark = df.sparkSession
        require_columns(df, features, "category")
        top_rows = (
            _most_frequent(df, features, MAX_INLINE_CATEGORIES + 1).collect()
            if features
            else []
        )
        category_counts = Counter(row.feature for row in top_rows)
        sizes = {name: category_counts[name] for name in features}
        high_cardinality = [
            name for name, size in sizes.items() if size > MAX_INLINE_CATEGORIES
        ]
        entries = create_local_df(
            spark,
            [row for row in top_rows if row.feature not in high_cardinality],
            _SCHEMA,
        )
        if not high_cardinality:
            return cls(entries, sizes)
        remaining = cls._learn_by_sorting(df, high_cardinality)
        return cls(entries.union(remaining.entries), {**sizes, **remaining.sizes})

    @classmethod
    def _learn_by_sorting(
        cls, df: DataFrame, features: Sequence[str]
    ) -> CategoryDictionary:
        """Rank values with one distributed sort, since a window would process each column in a single task."""
        ranked = with_position(
            _value_counts(df, features), ["feature", F.desc("n_rows"), "category"]
        )
        ranges = (
            ranked.groupBy("feature").agg(F.min("position"), F.count("*")).collect()
        )
        offsets = F.create_map(
            *(F.lit(item) for name, start, _ in ranges for item in (name, start))
        )
        code = (F.col("position") - offsets[F.col("feature")]).cast("int").alias("code")
        return cls(
            ranked.select("feature", "category", "n_rows", code),
            {name: n for name, _, n in ranges},
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str] = ()
    ) -> CategoryDictionary:
        """Load a saved dictionary for ``features``, defaulting to all features that have entries."""
        entries = spark.read.schema(_SCHEMA).parquet(path)
        sizes = dict(entries.groupBy("feature").count().collect())
        return cls(
            entries, {name: sizes.get(name, 0) for name in features or sorted(sizes)}
        )

    def save(self, path: str) -> None:
        """Write the entries as a Parquet table, failing if ``path`` exists."""
        is_small = all(size <= MAX_INLINE_CATEGORIES for size in self.sizes.values())
        with publishing(self.entries.sparkSession, path) as staging_path:
            (self.entries.coalesce(1) if is_small else self.entries).write.parquet(
                staging_path
            )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each column covered by the dictionary with its integer codes.

        Unseen values get the next unused code, which equals the column's number of known categories.
        """
        require_columns(df, self.sizes, "category")
        inline_cols = [
            name for name, size in self.sizes.items() if size <= MAX_INLINE_CATEGORIES
        ]
        lookups = defaultdict(list)
        for entry in sorted(
            self.entries.filter(F.col("feature").isin(inline_cols)).collect(),
            key=lambda e: e.code,
        ):
            lookups[entry.feature].append(entry.category)
        encoded = with_opaque_columns(
            df,
            {
                name: _category_index(lookups[name], column(name))
                for name in inline_cols
            },
        )
        for name in self.sizes:
            if name not in inline_cols:
                encoded = self._encode_by_join(encoded, name)
        return encoded

    def _encode_by_join(self, df: DataFrame, name: str) -> DataFrame:
        lookup_df = self.entries.filter(F.col("feature") == name).select(
            F.col("category").alias(name), F.col("code").alias("_code")
        )
        filled = df.withColumn(name, category_or_missing(column(name)))
        joined = left_join(filled, lookup_df, [JoinKeyPair(name, name)], unique=True)
        encoded = joined.withColumn(
            name, F.coalesce("_code", F.lit(self.sizes[name]))
        ).select(*map(quoted, df.columns))
        # The result is read several times, so materialize it after a shuffle join to avoid repeating the shuffle.
        return encoded if fits_broadcast(lookup_df) else materialize(encoded)

    def count_unseen(self) -> Column:
        """Return the number of unseen category values in each encoded row."""
        return sum(
            ((column(name) == size).cast("int") for name, size in self.sizes.items()),
            F.lit(0),
        )


def _value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        unpivot_categories(df, features)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n_rows"))
    )


def _most_frequent(df: DataFrame, features: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` entries per feature. Spark applies the limit in each task before the window shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("n_rows"), "category")
    )
    top_df = (
        _value_counts(df, features).withColumn("code", rank).filter(F.col("code") <= n)
    )
    return top_df.withColumn("code", F.col("code") - 1)


def _category_index(categories: Sequence[str], value: Column) -> Column:
    """Return the index of ``value``, or ``len(categories)`` if it is absent. Frequent values are checked first."""
    position = F.array_position(
        constant_array(categories, "string"), category_or_missing(value)
    )
    return F.pmod(position - 1, F.lit(len(categories) + 1)).cast("int")
