"""Encode the categorical and numeric columns of claims as model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.balance import classes_by_frequency
from rarelab.operators.dictionary import CategoryDictionary, unpivot_categories
from rarelab.operators.features import FeatureRoles, fill_features, role_report
from rarelab.operators.training import RandomSplit, TrainingSet, mixed_training_set
from rarelab.plans.claims.schema import (
    CUTOFF_DATE,
    EXCLUDED_COLUMNS,
    FRAUD,
    HONEST,
    LABEL,
    UNNAMED_COLUMN,
)
from rarelab.sources.folders import resolve_output_path
from rarelab.sources.tables import read_table


def get_claim_feature_roles(claims_df: DataFrame) -> FeatureRoles:
    """Infer which claim columns are categorical features and which are numeric."""
    return FeatureRoles.infer(claims_df, LABEL, EXCLUDED_COLUMNS)


def build_claim_training_set(
    claims_df: DataFrame,
    keep: Sequence[str] = (),
    split: RandomSplit | None = None,
    *,
    store: bool = False,
) -> TrainingSet:
    """Build a training set from claims labelled exactly ``'Y'`` or ``'N'``, imputed but not yet encoded.

    ``store`` materializes the rows first, which is worthwhile if the source is expensive to read.
    """
    roles = get_claim_feature_roles(claims_df)
    return mixed_training_set(
        claims_df,
        roles,
        LABEL,
        classes=(HONEST, FRAUD),
        keep=keep,
        split=split,
        store=store,
    )


def split_claims_by_cutoff(
    claims_df: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split claims into incidents before the cutoff date and all others, including those with a null date."""
    incident_date = F.col("incident_date")
    is_before_cutoff = incident_date < F.lit(cutoff).cast("date")
    return claims_df.filter(is_before_cutoff), claims_df.filter(
        incident_date.isNull() | ~is_before_cutoff
    )


def prepare_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all claims, drop the unnamed column, impute missing feature values and cast dates to strings."""
    claims_df = read_table(spark, data_dir, "claims").drop(UNNAMED_COLUMN)
    date_casts = {
        name: F.col(name).cast("string")
        for name, data_type in claims_df.dtypes
        if data_type == "date"
    }
    return fill_features(claims_df, get_claim_feature_roles(claims_df)).withColumns(
        date_casts
    )


def claim_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which claim columns are features, and each one's index in the feature vector."""
    return role_report(read_table(spark, data_dir, "claims"), LABEL, EXCLUDED_COLUMNS)


def claim_category_dictionary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit a category dictionary on all claims and save it for use by other jobs."""
    output = resolve_output_path(spark, output, "claim-dictionary")
    claims_df = read_table(spark, data_dir, "claims")
    dictionary = CategoryDictionary.learn(
        claims_df, get_claim_feature_roles(claims_df).categorical
    )
    dictionary.save(output)
    return dictionary.entries


def claim_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index label values by frequency to show the majority class and any inconsistent spellings."""
    entries_df = CategoryDictionary.learn(
        read_table(spark, data_dir, "claims"), [LABEL]
    ).entries
    return entries_df.select(
        F.col("category").alias("label_text"), "n_rows", F.col("code").alias("label")
    )


def encode_newer_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF_DATE,
    output: str | None = None,
) -> DataFrame:
    """Encode newer claims with a saved dictionary fitted on older claims, counting unseen categories per row."""
    output = resolve_output_path(spark, output, "claim-dictionary")
    older_df, newer_df = split_claims_by_cutoff(
        read_table(spark, data_dir, "claims"), cutoff
    )
    categorical_cols = get_claim_feature_roles(older_df).categorical
    CategoryDictionary.learn(older_df, categorical_cols).save(output)

    dictionary = CategoryDictionary.load(spark, output, categorical_cols)
    return dictionary.encode(newer_df).select(
        "policy_number",
        "incident_date",
        F.array(*categorical_cols).alias("codes"),
        dictionary.count_unseen().alias("n_unseen"),
    )


def claim_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature array and 0/1 label for each labelled claim. The array's metadata holds the feature names."""
    return (
        build_claim_training_set(
            read_table(spark, data_dir, "claims"), ["policy_number"]
        )
        .encode()
        .assemble("policy_number")
    )


def claim_minority_training_set(
    spark: SparkSession, data_dir: str, *, label: str = LABEL
) -> DataFrame:
    """Build a weighted training set with inferred classes: the second most frequent label value is class 1."""
    claims_df = read_table(spark, data_dir, "claims")
    roles = FeatureRoles.infer(claims_df, label, EXCLUDED_COLUMNS)
    classes = classes_by_frequency(claims_df, label)
    training_set = mixed_training_set(
        claims_df, roles, label, classes=classes, keep=["policy_number"]
    )
    return training_set.encode().assemble("policy_number", weighted=True)


def claim_category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled claim count and fraud rate for each category value.

    A categorical feature's coefficient only indicates whether rarer values are riskier; this shows which ones are.
    """
    claims_df = read_table(spark, data_dir, "claims").filter(
        F.col(LABEL).isin(FRAUD, HONEST)
    )
    return (
        unpivot_categories(
            claims_df, get_claim_feature_roles(claims_df).categorical, keep=[LABEL]
        )
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(LABEL) == FRAUD).alias("n_positive"),
        )
        .withColumn("fraud_rate", F.col("n_positive") / F.col("n_rows"))
    )
