"""Tests for payment jobs that sample data, fit models or write files."""

import logging
from collections import Counter

import numpy as np
import pytest

from rarelab.operators.linear import LinearModel
from rarelab.plans.payments import datasets, loading, models, scoring, sql
from rarelab.plans.payments.schema import CURRENT_MODEL, EXPORT_HEADERS, FEATURES
from rarelab.sources.csv_files import write_csv
from rarelab.sources.tables import read_table
from tests.checking import (
    assert_near_expectation,
    assert_same_rows,
    fit_newton_logistic,
    pairwise_auc,
    run_sql,
    sort_key,
)


def load_training_arrays(data_dir):
    features, labels = zip(*run_sql(data_dir, sql.FEATURE_ARRAYS_SQL).fetchall())
    return np.array(features), np.array(labels)


@pytest.mark.parametrize("data_dir", ["usual", "odd"], indirect=True)
@pytest.mark.parametrize(
    "job", [models.payment_logistic_fit, models.payment_weighted_logistic_fit]
)
def test_logistic_fit_matches_newton_reference(spark, job, data_dir):
    x, y = load_training_arrays(data_dir)
    coefficients, intercept = fit_newton_logistic(
        x, y, weighted=job is models.payment_weighted_logistic_fit
    )
    terms = dict(job(spark, data_dir).collect())
    assert terms.pop("intercept") == pytest.approx(intercept, abs=1e-5)
    assert tuple(terms) == FEATURES
    assert list(terms.values()) * x.std(axis=0) == pytest.approx(
        coefficients * x.std(axis=0), abs=1e-5
    )


@pytest.mark.parametrize("data_dir", ["one_class", "empty"], indirect=True)
def test_training_is_skipped_without_both_classes(spark, data_dir, output):
    assert models.payment_logistic_fit(spark, data_dir).collect() == []
    assert models.payment_weighted_logistic_fit(spark, data_dir).collect() == []
    sweep = models.payment_penalty_sweep(spark, data_dir).collect()
    assert [(row.train_auc, row.test_auc) for row in sweep] == [(None, None)] * 4
    write_csv(read_table(spark, data_dir, "payments"), output)
    report = models.train_payment_model(spark, output).collect()
    assert [(row.split, row.n_positive, row.auc) for row in report] == [
        ("train", 0, None),
        ("test", 0, None),
    ]


def test_saved_model_can_be_loaded_for_scoring(spark, tiny_dir, output):
    terms = models.payment_logistic_fit(spark, tiny_dir, output=output).collect()
    assert LinearModel.load(spark, output).terms() == [tuple(term) for term in terms]
    x, y = load_training_arrays(tiny_dir)
    expected = pairwise_auc(x @ [term.coefficient for term in terms[:-1]], y)
    assert scoring.payment_roc_auc(
        spark, tiny_dir, model=output
    ).first().auc == pytest.approx(expected)


def test_scoring_error_names_missing_feature(spark, tiny_dir):
    model = LinearModel({**CURRENT_MODEL.coefficients, "velocity": 1.0}, 0.0)
    with pytest.raises(ValueError, match="velocity"):
        scoring.payment_batch_scoring(spark, tiny_dir, model=model)


@pytest.mark.parametrize("data_dir", ["usual", "odd"], indirect=True)
def test_trained_model_generalizes_to_held_out_payments(
    spark, data_dir, output, caplog
):
    payments_df = read_table(spark, data_dir, "payments")
    write_csv(payments_df, output)
    with caplog.at_level(logging.INFO, "rarelab"):
        train, test = models.train_payment_model(
            spark, output, multiline=True
        ).collect()

    x, y = load_training_arrays(data_dir)
    assert (
        f"{payments_df.count() - len(y)} of {payments_df.count()} rows are not usable"
        in caplog.text
    )
    assert (train.n_rows + test.n_rows, train.n_positive + test.n_positive) == (
        len(y),
        y.sum(),
    )
    assert train.n_rows / len(y) == pytest.approx(0.8, abs=3 / len(y) ** 0.5)
    full_data_auc = pairwise_auc(x @ fit_newton_logistic(x, y)[0], y)
    for split in (train, test):
        assert split.auc == pytest.approx(
            full_data_auc, abs=0.01 + 1.5 / split.n_positive**0.5
        )


def test_training_job_accepts_raw_export_headers(spark, tiny_dir, output):
    raw_df = read_table(spark, tiny_dir, "payments").withColumnsRenamed(
        {new: old for old, new in EXPORT_HEADERS.items()}
    )
    write_csv(raw_df, output)
    train, test = models.train_payment_model(spark, output).collect()
    assert train.n_positive + test.n_positive == load_training_arrays(tiny_dir)[1].sum()


def test_training_job_accepts_custom_feature_and_label_columns(spark, tmp_path):
    lines = ["balance.before,isBad"] + [
        f"{value}E2,{int(value > 150)}" for value in range(200)
    ]
    (tmp_path / "other.csv").write_bytes("\r\n".join(lines).encode())
    report = models.train_payment_model(
        spark, str(tmp_path), features=["balance.before"], label="isBad"
    ).collect()
    assert [row.auc for row in report] == [1.0, 1.0]


def test_penalty_sweep_matches_separate_fits(spark, odd_dir):
    x, y = load_training_arrays(odd_dir)
    train_mask = x[:, 0] <= 400
    expected = []
    for penalty in (0.001, 0.01, 0.1, 1.0):
        margins = x @ fit_newton_logistic(x[train_mask], y[train_mask], penalty)[0]
        aucs = [
            pairwise_auc(margins[mask], y[mask]) for mask in (train_mask, ~train_mask)
        ]
        expected.append((penalty, train_mask.sum(), (~train_mask).sum(), *aucs))
    assert_same_rows(
        models.payment_penalty_sweep(spark, odd_dir).collect(), expected, tolerance=1e-4
    )


@pytest.mark.parametrize("data_dir", ["usual", "odd", "empty"], indirect=True)
def test_binned_auc_approximates_exact_auc(spark, data_dir):
    [(*counts, exact_auc)] = run_sql(data_dir, sql.MODEL_AUC_SQL).fetchall()
    assert scoring.payment_roc_auc_binned(spark, data_dir).collect() == [
        (*counts, pytest.approx(exact_auc, abs=0.0011))
    ]


def test_split_writes_disjoint_and_exhaustive_partitions(spark, odd_dir, output):
    split_rows = datasets.payment_train_test_split(
        spark, odd_dir, output=output
    ).collect()
    train, test = (
        spark.read.parquet(f"{output}/split={split}").collect()
        for split in ("train", "test")
    )
    assert_same_rows(train + test, read_table(spark, odd_dir, "payments").collect())
    assert_same_rows(
        split_rows,
        [(*row, "train") for row in train] + [(*row, "test") for row in test],
    )
    assert not set(map(sort_key, train)) & set(map(sort_key, test))
    assert_near_expectation(len(train), 0.8 * len(split_rows), 0.2 * len(split_rows))


def test_stratified_sample_respects_class_fractions(spark, usual_dir):
    payments = read_table(spark, usual_dir, "payments").collect()
    sample = datasets.payment_stratified_sample(spark, usual_dir).collect()
    assert Counter(map(sort_key, sample)) <= Counter(map(sort_key, payments))
    class_counts = Counter(row.is_fraud for row in sample)
    assert set(class_counts) == {0, 1}
    for label, rate in {0: 0.05, 1: 0.9}.items():
        dup_counts = Counter(
            sort_key(row) for row in payments if row.is_fraud == label
        ).values()
        assert_near_expectation(
            class_counts[label],
            rate * sum(dup_counts),
            rate * (1 - rate) * sum(n * n for n in dup_counts),
        )


def test_ingest_is_idempotent_and_quarantines_with_reasons(spark, odd_dir, output):
    first_run = loading.payment_csv_ingest(spark, odd_dir, output=output).collect()
    assert_same_rows(
        loading.payment_csv_ingest(spark, odd_dir, output=output).collect(), first_run
    )

    quarantined_rows = (
        spark.read.parquet(f"{output}/quarantine").drop("delivery").collect()
    )
    rejected_sql = f"SELECT line_id, file_name, line_no, line_text, status FROM {sql.VALIDATED_LINES} WHERE status LIKE 'bad%'"
    assert_same_rows(quarantined_rows, run_sql(odd_dir, rejected_sql).fetchall())
    assert {row.reason for row in quarantined_rows} == {"bad_shape", "bad_value"}
    assert (
        spark.read.parquet(f"{output}/accepted").select("delivery").distinct().count()
        == 1
    )
