"""Training and evaluation of the logistic regression mortality model for the pension portfolio."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import sigmoid
from rarelab.operators.balance import ClassCounts, count_classes_by
from rarelab.operators.coefficients import coefficient_stability, signed_coefficients
from rarelab.operators.dictionary import CategoryDictionary
from rarelab.operators.evaluation import cross_validate, sliding_backtest, split_report
from rarelab.operators.linear import LinearModel, fit_logistic, margin_or_null
from rarelab.operators.rows import with_opaque_columns
from rarelab.operators.sampling import (
    SAMPLE_ID,
    TRAIN,
    balanced_samples,
    sample_memberships,
)
from rarelab.operators.training import RandomSplit, TrainingSet
from rarelab.plans.estimator import train_event_model
from rarelab.plans.pensions.datasets import build_cohort_features
from rarelab.plans.pensions.schema import (
    CLIENT_KEY,
    EXPORT_SCHEMA,
    FEATURES,
    LABEL,
    MARKER,
    N_SAMPLES,
    NON_FEATURE_COLUMNS,
    PAYROLL_ID,
    PRIVATE_COLUMNS,
    ROW_IDS,
    SPLIT_SEED,
    TRAIN_FRACTION,
)
from rarelab.runtime import run_in_parallel
from rarelab.sources.csv_files import write_report
from rarelab.sources.folders import (
    exists,
    freeing_intermediates,
    materialize,
    new_scratch_path,
    write_tables,
)

log = logging.getLogger(__name__)

RISK_BANDS = (0.0, 0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64)


def train_death_model(
    spark: SparkSession,
    csv: str,
    *,
    label: str = LABEL,
    drop: Sequence[str] = (),
    strict: bool = False,
    weighted: bool = False,
    seed: int = SPLIT_SEED,
    multiline: bool = False,
    top_n: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read a labelled cohort or sample from CSV and fit the mortality model on a 70% training split.

    Ids, dates, names, free text and the sample id are dropped, as are the columns in ``drop``; every
    other string or numeric column is a feature. A 0/1 label is used as is; for any other label the
    minority class is the positive class. Returns the signed coefficients with the test set ROC AUC.
    See ``train_event_model`` for the remaining options.
    """
    report = train_event_model(
        spark,
        csv,
        label,
        drop=drop,
        strict=strict,
        never_features=[*NON_FEATURE_COLUMNS, *PRIVATE_COLUMNS, MARKER],
        types=f"{EXPORT_SCHEMA}, {SAMPLE_ID} int",
        keep_zero_one=True,
        weighted=weighted,
        seed=seed,
        multiline=multiline,
        top_n=top_n,
        output=output,
    )
    return report.drop("positive_value", "test_recall")


def train_on_balanced_samples(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save four stacked balanced samples, train the mortality model on them, and report ROC AUC per split.

    The split is keyed on payroll row id to prevent train/test leakage, since nearly every death appears
    in all four samples. The samples and the full cohort's category dictionary are written to
    ``<output>/samples`` and reused on reruns. The signed coefficients are written to ``<output>/coefficients``.
    """
    output = output or new_scratch_path(spark, "sample-model")
    samples_dir = f"{output}/samples"
    report_dir = f"{output}/coefficients"
    if exists(spark, samples_dir):
        log.info("Training from the samples already saved in %s", samples_dir)
    else:
        cohort = build_cohort_features(spark, data_dir)
        tables = {
            "rows": _stack_balanced_samples(cohort),
            "dictionary": cohort.learn_dictionary().entries,
        }
        write_tables(spark, tables, samples_dir)

    payroll_id_split = RandomSplit(TRAIN_FRACTION, SPLIT_SEED, keys=[PAYROLL_ID])
    samples = TrainingSet.of(
        spark.read.parquet(f"{samples_dir}/rows"), FEATURES, payroll_id_split
    )
    encoded = samples.encode(
        CategoryDictionary.load(
            spark, f"{samples_dir}/dictionary", FEATURES.categorical
        )
    )
    model = fit_logistic(encoded.side(TRAIN))
    if not exists(spark, report_dir):
        write_report(signed_coefficients(spark, model), report_dir, "position")
    return split_report(encoded, margin_or_null(model))


def _stack_balanced_samples(cohort: TrainingSet) -> DataFrame:
    return balanced_samples(cohort.rows, "label", cohort.counts, N_SAMPLES, ROW_IDS)


def _fit_per_sample(cohort: TrainingSet) -> list[LinearModel]:
    """Fit one model per balanced sample that contains both classes, scanning the cohort only once."""
    samples = materialize(
        _stack_balanced_samples(cohort).drop(*ROW_IDS), partition_by=[SAMPLE_ID]
    )
    counts = count_classes_by(samples, "label", SAMPLE_ID)

    def fit_sample(sample_id: int) -> LinearModel | None:
        sample = samples.filter(F.col(SAMPLE_ID) == sample_id)
        return fit_logistic(
            TrainingSet(sample, cohort.roles, counts.get(sample_id, ClassCounts()))
        )

    return [
        model
        for model in run_in_parallel(samples.sparkSession, fit_sample, range(N_SAMPLES))
        if model
    ]


def _mean_probability(
    models: Sequence[LinearModel], logit_offset: float = 0.0
) -> Column:
    total = sum(
        (sigmoid(model.margin() + logit_offset) for model in models), F.lit(0.0)
    )
    return F.try_divide(total, F.lit(len(models)))


def pension_sample_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full cohort by averaging the probabilities from one model per balanced sample.

    ``g_ids`` lists the samples that contain each row, so out-of-sample rows can be evaluated separately.
    """
    cohort = build_cohort_features(spark, data_dir).encode()
    return cohort.rows.select(
        *ROW_IDS,
        "label",
        sample_memberships("label", cohort.counts, N_SAMPLES, ROW_IDS).alias("g_ids"),
        _mean_probability(_fit_per_sample(cohort)).alias("probability"),
    )


def pension_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual deaths per risk band, after applying prior correction to the ensemble.

    A model trained on a balanced sample assumes equal class priors. Adding the cohort's log-odds to the
    margin corrects for that. ``risk_from`` is a band's lower bound; the bands double in width.
    """
    cohort = build_cohort_features(spark, data_dir).encode()
    counts = cohort.counts
    models = _fit_per_sample(cohort)
    prior_log_odds = math.log(counts.n_positive / counts.n_negative) if models else 0.0
    scored = with_opaque_columns(
        cohort.rows, {"risk": _mean_probability(models, prior_log_odds)}
    )
    band = F.greatest(
        *(F.when(F.col("risk") >= bound, bound) for bound in RISK_BANDS)
    ).alias("risk_from")
    return scored.groupBy(band).agg(
        F.count("*").alias("n_rows"),
        F.sum("risk").alias("expected_deaths"),
        F.sum("label").alias("n_deaths"),
    )


def pension_coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's coefficient across the four balanced samples to separate stable effects from noise."""
    cohort = build_cohort_features(spark, data_dir).encode()
    return coefficient_stability(_fit_per_sample(cohort), cohort)


@freeing_intermediates()
def pension_sliding_backtest(
    spark: SparkSession, data_dir: str, *, train_months: int = 3
) -> DataFrame:
    """Report ROC AUC per payroll month for a mortality model trained on the preceding ``train_months`` months."""
    cohort = build_cohort_features(spark, data_dir, keep=["processed_at"]).encode()
    return sliding_backtest(cohort, "processed_at", train_months)


@freeing_intermediates()
def pension_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_SAMPLES,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Report the mortality model's ROC AUC using k-fold cross-validation grouped by client.

    A client's monthly rows are nearly identical, so a row-level split would overestimate performance.
    """
    return cross_validate(
        build_cohort_features(spark, data_dir, keep=[CLIENT_KEY]).encode(),
        n_folds,
        seed,
        [CLIENT_KEY],
    )
