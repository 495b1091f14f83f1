"""Policyholder-level fraud and churn models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.evaluation import split_report
from rarelab.operators.linear import fit_logistic, margin_or_null
from rarelab.operators.sampling import TRAIN
from rarelab.operators.training import RandomSplit
from rarelab.plans.claims.encoding import (
    get_claim_feature_roles,
    build_claim_training_set,
)
from rarelab.plans.claims.schema import FRAUD, HONEST, LABEL, SPLIT_SEED, TRAIN_FRACTION
from rarelab.plans.estimator import train_event_model
from rarelab.sources.folders import freeing_intermediates
from rarelab.sources.tables import read_table

STANDING_COLUMN = "standing"
# IDs, names, dates and notes are not useful features, and the fraud finding is a separate label.
HOLDER_NON_FEATURE_COLUMNS = (
    "holder_id",
    "policy_number",
    "holder_name",
    "joined_on",
    "holder_note",
    "fraud_found",
)
# Agency codes are strings even when they look numeric.
HOLDER_SCHEMA = (
    "holder_id bigint, policy_number bigint, holder_name string, joined_on date, sex string, marital_status string, "
    "home_area string, cover string, vehicle_class string, sales_channel string, last_move string, agency string, "
    "age int, driver_rating int, vehicle_age int, n_vehicles int, earlier_insurers int, payment_reminders int, "
    "annual_premium double, holder_note string, standing int, fraud_found string"
)


def build_holder_profiles(claims_df: DataFrame) -> DataFrame:
    """Aggregate labelled claims to one row per policy, with the latest claim's features and the claim history.

    A policyholder is labelled as fraud if any of their claims is. Exact duplicate claims are
    deduplicated, and claims with a null policy number are dropped.
    """
    feature_names = get_claim_feature_roles(claims_df).names
    valid_df = claims_df.filter(
        F.col("policy_number").isNotNull() & F.col(LABEL).isin(FRAUD, HONEST)
    )
    amount = F.col("total_claim_amount")
    history_aggs = {
        "n_claims": F.count("*"),
        "sum_claimed": F.sum(amount),
        "largest_claim": F.max(amount),
        "days_to_first_claim": F.min(F.datediff("incident_date", "policy_bind_date")),
        LABEL: F.when(F.bool_or(F.col(LABEL) == FRAUD), FRAUD).otherwise(HONEST),
    }
    # Structs compare field by field, so the features break ties between claims with the same date.
    latest_claim = F.max(F.struct("incident_date", *feature_names)).alias("latest")
    return (
        valid_df.distinct()
        .groupBy("policy_number")
        .agg(latest_claim, *(expr.alias(name) for name, expr in history_aggs.items()))
        .select(
            "policy_number",
            *(F.col("latest")[name].alias(name) for name in feature_names),
            *history_aggs,
        )
    )


@freeing_intermediates()
def policyholder_fraud_model(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Fit a policyholder fraud model on a 70% training split and report train and test ROC AUC.

    Each policyholder appears in only one split, and the category encoding is fitted on the training split.
    """
    profiles_df = build_holder_profiles(read_table(spark, data_dir, "claims"))
    policy_split = RandomSplit(TRAIN_FRACTION, seed, keys=["policy_number"])
    dataset = build_claim_training_set(
        profiles_df, ["policy_number"], policy_split, store=True
    )
    encoded_dataset = dataset.encode(dataset.side(TRAIN).learn_dictionary())
    report_df = split_report(
        encoded_dataset, margin_or_null(fit_logistic(encoded_dataset.side(TRAIN)))
    )
    return report_df.withColumnsRenamed(
        {"n_rows": "n_holders", "n_positive": "n_fraudulent"}
    )


def train_holder_churn_model(
    spark: SparkSession,
    csv: str,
    *,
    top_n: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read policyholders from CSV, fit a class-weighted logistic churn model, and return its coefficients."""
    options = {
        "drop": HOLDER_NON_FEATURE_COLUMNS,
        "strict": True,
        "types": HOLDER_SCHEMA,
        "weighted": True,
    }
    return train_event_model(
        spark, csv, STANDING_COLUMN, top_n=top_n, output=output, **options
    )
