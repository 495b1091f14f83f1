"""Training set preparation: row filtering, train/test splitting and feature vector assembly."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rarelab.functions.columns import all_finite, binary_label, column, quoted
from rarelab.operators.balance import (
    CLASSES,
    ClassCounts,
    class_counts_agg,
    class_weight,
    most_frequent_labels,
)
from rarelab.operators.dictionary import CategoryDictionary
from rarelab.operators.features import FeatureRoles, feature_array, model_inputs
from rarelab.operators.rows import require_columns, with_duplicate_index
from rarelab.operators.sampling import SPLITS, TEST, TRAIN, with_split
from rarelab.sources.csv_files import MALFORMED_COLUMN, get_malformed_flag_columns
from rarelab.sources.folders import materialize

log = logging.getLogger(__name__)

COPIES_PER_DRAW = 4


@dataclass(frozen=True)
class RandomSplit:
    """Train/test split configuration. Rows with equal ``keys`` are assigned to the same split.

    Without keys, a row is assigned by its values and its duplicate index, in groups of
    ``COPIES_PER_DRAW``. This keeps occasional duplicates from leaking between train and test, preserves
    the split ratio for heavily duplicated rows, and is independent of row order and partitioning.
    """

    train_share: float
    seed: int
    keys: Sequence[str] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        if self.keys:
            return with_split(df, self.train_share, self.seed, self.keys)
        indexed_df = with_duplicate_index(df, "_copy").withColumn(
            "_copy", F.floor(F.col("_copy") / COPIES_PER_DRAW)
        )
        return with_split(indexed_df, self.train_share, self.seed).drop("_copy")


@dataclass(frozen=True)
class TrainingSet:
    """Rows with a ``label`` of 0 or 1 and one column per feature, with no missing values.

    Features keep their source names, so column names are consistent across models, reports and saved
    files. ``counts.n_unlabelled`` is the number of input rows that were dropped, and
    ``dictionary`` is set once the categorical features are encoded.
    """

    rows: DataFrame
    roles: FeatureRoles
    counts: ClassCounts
    split_counts: Mapping[str, ClassCounts] = field(default_factory=dict)
    dictionary: CategoryDictionary | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: FeatureRoles,
        split: RandomSplit | Column | None = None,
        *,
        store: bool = False,
    ) -> TrainingSet:
        """Build a training set from rows that have a ``label`` and are not flagged as malformed, counting the rest.

        ``split`` adds a ``split`` column, either randomly or from a predicate that selects the train rows.
        Training takes several passes, so ``store`` materializes the rows first, partitioned by split, and
        counts them during the write. This is worthwhile after a join, CSV parsing or a random split.
        """
        if isinstance(split, RandomSplit):
            df = split.assign(df)
        elif split is not None:
            df = df.withColumn("split", F.when(split, TRAIN).otherwise(TEST))
        split_names = SPLITS if "split" in df.columns else ()
        is_malformed = _malformed_condition(df)
        df = df.withColumn("label", F.when(~is_malformed, F.col("label")))

        count_aggs = [
            F.count_if(is_malformed).alias("n_malformed"),
            class_counts_agg("label", F.lit(True)).alias("all"),
        ]
        count_aggs += [
            class_counts_agg("label", F.col("split") == name).alias(name)
            for name in split_names
        ]
        if store:
            observation = Observation()
            df = materialize(
                df.observe(observation, *count_aggs).drop(MALFORMED_COLUMN),
                ["split"] if split_names else [],
            )
            metrics = observation.get
        else:
            metrics = df.agg(*count_aggs).first()
        counts = ClassCounts(*metrics["all"])
        _log_malformed_rows(metrics["n_malformed"])
        labelled_df = df.drop(MALFORMED_COLUMN).filter(F.col("label").isNotNull())
        return cls(
            labelled_df,
            roles,
            counts,
            {name: ClassCounts(*metrics[name]) for name in split_names},
        )

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The source column names, in feature vector order."""
        return self.roles.names

    def learn_dictionary(self) -> CategoryDictionary:
        """Fit a category dictionary on these rows, assigning codes by frequency."""
        return CategoryDictionary.learn(self.rows, self.roles.categorical)

    def encode(self, dictionary: CategoryDictionary | None = None) -> TrainingSet:
        """Encode categorical features as numeric codes, fitting a dictionary on these rows if none is given."""
        dictionary = dictionary or self.learn_dictionary()
        return replace(self, rows=dictionary.encode(self.rows), dictionary=dictionary)

    def divide(self, split: RandomSplit) -> TrainingSet:
        """Split and materialize the rows. Call after :meth:`encode` to avoid re-encoding on later passes."""
        materialized_set = TrainingSet.of(self.rows, self.roles, split, store=True)
        return replace(
            self, rows=materialized_set.rows, split_counts=materialized_set.split_counts
        )

    def side(self, split: str) -> TrainingSet:
        """Return the ``'train'`` or ``'test'`` subset of a training set that has been split."""
        split_df = self.rows.filter(F.col("split") == split)
        return replace(
            self, rows=split_df, counts=self.split_counts[split], split_counts={}
        )

    def assemble(
        self, *keep: str, weighted: bool = False, features: str = "features"
    ) -> DataFrame:
        """Return the ``keep`` columns, a ``features`` array, ``label`` and optionally a class-balancing ``weight``."""
        unencoded_cols = [
            name
            for name, data_type in self.rows.dtypes
            if data_type == "string" and name in self.feature_names
        ]
        if unencoded_cols:
            raise ValueError(
                f"encode the categories first: {', '.join(unencoded_cols)}"
            )
        assembled_df = self.rows.select(
            *keep, feature_array(self.feature_names, features), "label"
        )
        return (
            assembled_df.withColumn("weight", class_weight("label", self.counts))
            if weighted
            else assembled_df
        )

    def for_estimator(
        self, *, weighted: bool = False, features: str = "features"
    ) -> DataFrame:
        """Return the input DataFrame for ``pyspark.ml`` estimators: a ``features`` vector and ``label``."""
        return self.assemble(weighted=weighted, features=features).withColumn(
            features, array_to_vector(features)
        )


def numeric_training_set(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    split: RandomSplit | Column | None = None,
    store: bool = False,
) -> TrainingSet:
    """Build a training set from rows whose label is 0 or 1 and whose features are all finite, without imputation."""
    require_columns(df, [label], "label")
    _require_numeric(df, features)
    valid_label = F.when(
        all_finite(features), binary_label(column(label).try_cast("double"))
    )
    labelled_df = df.select(
        *map(quoted, features),
        valid_label.alias("label"),
        *get_malformed_flag_columns(df),
    )
    return _log_row_counts(
        TrainingSet.of(
            labelled_df, FeatureRoles(numeric=tuple(features)), split, store=store
        )
    )


def mixed_training_set(
    df: DataFrame,
    roles: FeatureRoles,
    label: str,
    *,
    classes: tuple[object, object] = CLASSES,
    keep: Sequence[str] = (),
    split: RandomSplit | Column | None = None,
    store: bool = False,
) -> TrainingSet:
    """Build a training set from rows whose label exactly matches one of ``classes`` (negative, positive).

    Missing feature values are imputed. ``keep`` lists passthrough columns, such as IDs.
    """
    require_columns(df, [label], "label")
    encoded_label = binary_label(column(label), *classes).alias("label")
    labelled_df = df.select(
        *keep, *model_inputs(df, roles), encoded_label, *get_malformed_flag_columns(df)
    )
    return _log_row_counts(TrainingSet.of(labelled_df, roles, split, store=store))


def minority_training_set(
    df: DataFrame,
    roles: FeatureRoles,
    label: str,
    *,
    known_classes: Sequence[tuple[object, object]] = (),
) -> tuple[TrainingSet, object]:
    """Return a materialized :func:`mixed_training_set` with inferred classes, and the label value of class 1.

    The classes are the two most frequent label values. The less frequent is class 1, unless
    ``known_classes`` lists the pair in reverse order. The source is scanned only once.
    """
    require_columns(df, [label], "label")
    is_malformed = _malformed_condition(df)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.count_if(is_malformed).alias("n_malformed"),
    )
    raw_label = F.when(~is_malformed, column(label)).alias("label")
    materialized_df = materialize(
        observed_df.select(*model_inputs(df, roles), raw_label)
    )
    classes, class_sizes = zip(*most_frequent_labels(materialized_df, "label"))
    if classes[::-1] in known_classes:
        classes = classes[::-1]
        class_sizes = class_sizes[::-1]
    _log_malformed_rows(observation.get["n_malformed"])
    labelled_df = materialized_df.withColumn(
        "label", binary_label(F.col("label"), *classes)
    ).filter(F.col("label").isNotNull())
    counts = ClassCounts(*class_sizes, observation.get["n_rows"] - sum(class_sizes))
    return _log_row_counts(TrainingSet(labelled_df, roles, counts)), classes[1]


def assemble_by_position(df: DataFrame) -> DataFrame:
    """Assemble an all-numeric DataFrame, using the last column as ``label`` and the rest as ``features``.

    Rows with a null or non-finite value are dropped, and their count is logged.
    """
    *features, label = df.columns
    _require_numeric(df, df.columns)
    is_valid = all_finite(df.columns)
    _log_dropped_rows(*df.agg(F.count_if(~is_valid), F.count_if(is_valid)).first())
    return df.filter(is_valid).select(
        feature_array(features), column(label).cast("double").alias("label")
    )


def _malformed_condition(df: DataFrame) -> Column:
    return F.col(MALFORMED_COLUMN) if get_malformed_flag_columns(df) else F.lit(False)


def _log_malformed_rows(n_malformed: int) -> None:
    if n_malformed:
        log.warning("%d CSV records are malformed and left out", n_malformed)


def _log_row_counts(training_set: TrainingSet) -> TrainingSet:
    _log_dropped_rows(training_set.counts.n_unlabelled, training_set.counts.n_labelled)
    return training_set


def _log_dropped_rows(n_dropped: int, n_valid: int) -> None:
    level = logging.WARNING if n_dropped else logging.INFO
    log.log(
        level,
        "%d of %d rows are not usable for training",
        n_dropped,
        n_dropped + n_valid,
    )


def _require_numeric(df: DataFrame, names: Sequence[str]) -> None:
    require_columns(df, names, "feature")
    for name in names:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise TypeError(f"column {name} is {data_type.simpleString()}, not numeric")
