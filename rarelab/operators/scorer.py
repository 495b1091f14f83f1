"""A logistic regression model bundled with the category dictionary used to train it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.dictionary import CategoryDictionary
from rarelab.operators.features import FeatureRoles, model_inputs
from rarelab.operators.linear import LinearModel, fit_logistic, with_scores
from rarelab.operators.training import TrainingSet
from rarelab.sources.folders import publishing


@dataclass(frozen=True)
class Scorer:
    """Scores raw rows with categorical and numeric features.

    The model and dictionary are bundled because the coefficients are only valid for the training encoding.
    """

    dictionary: CategoryDictionary
    model: LinearModel

    @classmethod
    def fit(cls, training_set: TrainingSet) -> Scorer | None:
        """Fit the dictionary and the model on the same data, or return None if a class is absent."""
        dictionary = training_set.learn_dictionary()
        model = fit_logistic(training_set.encode(dictionary))
        return cls(dictionary, model) if model else None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a scorer written by :meth:`save`."""
        return cls(
            CategoryDictionary.load(spark, f"{path}/dictionary"),
            LinearModel.load(spark, f"{path}/model"),
        )

    def save(self, path: str) -> None:
        """Atomically write the dictionary and the model to one directory."""
        spark = self.dictionary.entries.sparkSession
        with publishing(spark, path) as staging_path:
            self.dictionary.save(f"{staging_path}/dictionary")
            self.model.save(spark, f"{staging_path}/model")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` to every row, leaving the input columns unchanged.

        Missing values are imputed as in training, and unseen categories get the next unused code.
        """
        categorical_cols = tuple(self.dictionary.sizes)
        roles = FeatureRoles(
            categorical_cols,
            tuple(
                name for name in self.model.coefficients if name not in categorical_cols
            ),
        )
        inputs_df = df.select(F.struct("*").alias("_row"), *model_inputs(df, roles))
        scored_df = with_scores(self.dictionary.encode(inputs_df), self.model.margin())
        return scored_df.select("_row.*", "margin", "probability", "prediction")
