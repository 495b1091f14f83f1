"""Tests for pension jobs that sample data, fit models, compute estimates or write files."""

import logging
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelab.functions.draws import deterministic_uniform
from rarelab.operators.balance import count_classes
from rarelab.operators.profiling import completeness, presence
from rarelab.plans.pensions import audits, cohort, models, profiles, samples, sql
from rarelab.plans.pensions.incremental import IncrementalCohort
from rarelab.plans.pensions.portfolio import Portfolio
from rarelab.plans.pensions.schema import (
    EXPORT_SCHEMA,
    FEATURES,
    PRIVATE_COLUMNS,
    ROW_IDS,
)
from rarelab.sources.csv_files import read_csv, write_csv
from tests.checking import (
    assert_matches_sql,
    assert_near_expectation,
    assert_same_rows,
    read_csv_records,
    fit_newton_logistic,
    pairwise_auc,
    physical_plan,
    run_sql,
    sort_key,
)

EXPORT_COLUMNS = [entry.split()[0] for entry in EXPORT_SCHEMA.split(", ")]


def load_training_rows(data_dir):
    """Return the cohort's row IDs, features and labels."""
    rows = run_sql(data_dir, sql.WEIGHTED_FEATURE_ARRAYS_SQL).fetchall()
    return (
        [row[:2] for row in rows],
        np.array([row[2] for row in rows]),
        np.array([row[3] for row in rows]),
    )


def expected_per_class(data_dir):
    labels = load_training_rows(data_dir)[2]
    return labels.sum() * (1 - labels.mean())


def test_cohort_ignores_unknown_and_duplicate_drop_columns(spark, tiny_dir):
    columns = cohort.pension_cohort(
        spark, tiny_dir, drop=["email", "email", "no_such", "holder_name"]
    ).columns
    assert {"phone", "holder_eq_insured"} <= set(columns)
    assert not {"email", "holder_name", "death_marker"} & set(columns)


def test_cohort_rejects_unknown_relation(spark, tiny_dir):
    with pytest.raises(ValueError, match="unknown relation 'phone'"):
        cohort.pension_cohort(spark, tiny_dir, relation="phone")


@pytest.mark.parametrize("relation", ["client", "all"])
def test_per_key_aggregates_match_joined_cohort(spark, odd_dir, relation):
    portfolio = Portfolio.from_folder(spark, odd_dir, relation)
    cohort_df = portfolio.cohort(drop=PRIVATE_COLUMNS)
    assert (portfolio.exported_columns(), portfolio.class_counts()) == (
        cohort_df.columns,
        count_classes(cohort_df, "death"),
    )
    assert_same_rows(
        completeness(portfolio.presence()).collect(),
        completeness(presence(cohort_df)).collect(),
    )


def test_missing_class_is_saved_as_empty_table(spark, one_class_dir, output):
    cohort.cohort_class_subsets(spark, one_class_dir, output=output)
    positive_df = spark.read.parquet(f"{output}/subset=positive")
    assert (positive_df.count(), positive_df.columns[2:]) == (0, EXPORT_COLUMNS)


def test_profile_outputs_match_returned_reports(spark, tiny_dir, tmp_path, caplog):
    report = (
        profiles.cohort_completeness(spark, tiny_dir, output=f"{tmp_path}/profile")
        .orderBy("position")
        .collect()
    )
    [(_, *records)] = read_csv_records(f"{tmp_path}/profile")
    assert [record[1] for record in records] == [row.feature for row in report]

    with caplog.at_level(logging.INFO, "rarelab"):
        retained = profiles.cohort_sparse_column_prune(
            spark, tiny_dir, output=f"{tmp_path}/pruned"
        ).collect()
    pruned_df = spark.read.parquet(f"{tmp_path}/pruned")
    assert (sorted(pruned_df.columns), pruned_df.count()) == (
        sorted(row.feature for row in retained),
        retained[0].n_rows,
    )
    assert "remarks" in caplog.text and "remarks" not in pruned_df.columns


@pytest.mark.parametrize("data_dir", ["usual", "odd", "empty"], indirect=True)
def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    report = profiles.cohort_cardinality_estimate(spark, data_dir).collect()
    cohort_pdf = run_sql(data_dir, sql.LABELLED_COHORT_SQL).df()
    assert len(report) == 16
    for row in report:
        assert row.n_present == cohort_pdf[row.feature].count()
        assert row.approx_distinct == pytest.approx(
            cohort_pdf[row.feature].nunique(), rel=0.05
        )


def test_incremental_cohort_matches_full_rebuild_after_failed_and_repeated_merges(
    spark, odd_dir, output
):
    portfolio = Portfolio.from_folder(spark, odd_dir)
    incremental_cohort = IncrementalCohort(spark, output)
    loads = [
        (
            portfolio.clients.filter(f"client_row_id % 3 = {n}"),
            portfolio.payroll.filter(f"payroll_row_id % 3 = {n}"),
        )
        for n in range(3)
    ]
    incremental_cohort.merge(*loads[0], 1)
    failing_df = loads[1][1].withColumn(
        "remarks", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        incremental_cohort.merge(loads[1][0], failing_df, 2)
    assert incremental_cohort.loads() == [1]

    for load_no in (2, 2, 3, 1):
        incremental_cohort.merge(*loads[load_no - 1], load_no)
    assert_matches_sql(
        incremental_cohort.read().drop("load_no"), odd_dir, sql.LABELLED_COHORT_SQL
    )
    with pytest.raises(ValueError, match="cannot follow"):
        incremental_cohort.merge(*loads[0], 0)


def test_merge_history_lookup_does_not_shuffle(spark, usual_dir, output, no_broadcast):
    portfolio = Portfolio.from_folder(spark, usual_dir)
    incremental_cohort = IncrementalCohort(spark, output)
    incremental_cohort.merge(portfolio.clients, portfolio.payroll, 1)
    late_clients_df = portfolio.clients.filter("client_row_id % 100 = 0")
    history_df = incremental_cohort.history("payroll", [1], late_clients_df)
    expected_df = portfolio.payroll.join(late_clients_df, "client_key", "semi")
    assert_same_rows(
        history_df.select("payroll_row_id").collect(),
        expected_df.select("payroll_row_id").collect(),
    )
    plan_above_scan, _, scan = physical_plan(history_df).partition("FileScan")
    assert (
        "Exchange" not in plan_above_scan and "payroll_row_id" in scan.splitlines()[0]
    )


def test_balance_and_audit_jobs_log_cohort_shape(spark, tiny_dir, caplog):
    with caplog.at_level(logging.INFO, "rarelab"):
        n_rows = sum(
            row.n_rows
            for row in profiles.cohort_class_balance(spark, tiny_dir).collect()
        )
        audits.pension_name_mismatch_audit(spark, tiny_dir)
    assert "38 columns" in caplog.text and f"{n_rows} rows" in caplog.text
    cols_before, cols_after = (
        set(names.split(", ")) for names in re.findall(r"pruning: (.*)", caplog.text)
    )
    assert (cols_before - cols_after, cols_after) == (
        {*sql.PRIVATE, "death_marker"},
        set(EXPORT_COLUMNS),
    )


def test_strict_export_rejects_unknown_drop_column(spark, tiny_dir, output):
    source_paths = [
        f"{tiny_dir}/pension_{table}.parquet" for table in ("clients", "payroll")
    ]
    with pytest.raises(ValueError, match="unknown column to drop: holdername$"):
        samples.export_balanced_samples(
            spark, *source_paths, output, drop=["REMARKS", "holdername"], strict=True
        )
    assert not Path(output).exists()


def test_balanced_samples_are_saved_with_completeness_profile(
    spark, usual_dir, output, capsys
):
    samples_df = samples.pension_balanced_samples(spark, usual_dir, output=output)
    rows = samples_df.collect()
    cohort_rows = run_sql(usual_dir, sql.LABELLED_COHORT_SQL).fetchall()
    class_sizes = Counter((row.g_id, row.death) for row in rows)
    assert len(class_sizes) == 8
    for size in class_sizes.values():
        assert_near_expectation(size, expected_per_class(usual_dir))
    assert Counter(sort_key(row[:-1]) for row in rows if row.g_id == 3) <= Counter(
        sort_key(row[2:]) for row in cohort_rows
    )

    header, first_record, *_ = read_csv_records(output)[0]
    assert header == [*EXPORT_COLUMNS, "g_id"] and not set(header) & set(
        PRIVATE_COLUMNS
    )
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", first_record[header.index("processed_at")]
    )
    assert read_csv(spark, output, samples_df.schema, multiline=True).count() == len(
        rows
    )
    [(_, *profile)] = read_csv_records(f"{output}_completeness")
    fractions = [float(record[2]) for record in profile]
    assert len(fractions) == 38 and fractions == sorted(fractions)
    assert "holder_eq_insured" in capsys.readouterr().out


@pytest.mark.parametrize("taken", ["output", "output_completeness"])
def test_balanced_samples_reject_existing_output_dir(spark, tiny_dir, tmp_path, taken):
    (tmp_path / taken).mkdir()
    with pytest.raises(FileExistsError):
        samples.pension_balanced_samples(spark, tiny_dir, output=f"{tmp_path}/output")
    assert [path.name for path in tmp_path.iterdir()] == [taken]


def test_sampling_jobs_select_same_rows(spark, usual_dir, output):
    stacked_rows = samples.stacked_sample_split(spark, usual_dir).collect()
    single_sample = samples.pension_single_sample(
        spark, usual_dir, output=output
    ).collect()
    assert_same_rows(
        [row[:3] for row in single_sample],
        [row[1:4] for row in stacked_rows if row.g_id == 0],
    )
    assert sum({row.keep_rate for row in single_sample}) == pytest.approx(1)
    assert read_csv_records(output)[0][0] == EXPORT_COLUMNS
    assert sum(len(records) - 1 for records in read_csv_records(output)) == len(
        single_sample
    )

    overlap_counts = Counter(
        (death, n)
        for (*_, death), n in Counter(row[1:4] for row in stacked_rows).items()
    )
    overlap = samples.sample_overlap(spark, usual_dir).collect()
    n_cohort = len(load_training_rows(usual_dir)[0])
    assert len(overlap) == 10
    assert (
        sum(row.n_rows for row in overlap)
        == n_cohort
        == pytest.approx(sum(row.expected_rows for row in overlap))
    )
    for row in overlap:
        assert (
            row.n_samples == 0 or row.n_rows == overlap_counts[row.death, row.n_samples]
        )
        assert_near_expectation(row.n_rows, row.expected_rows, row.expected_rows + 1)


def test_payroll_rows_do_not_leak_across_splits(spark, usual_dir):
    row_splits = {
        (row.payroll_row_id, row.split)
        for row in samples.stacked_sample_split(spark, usual_dir).collect()
    }
    assert len(row_splits) == len(dict(row_splits))
    assert_near_expectation(
        sum(split == "train" for _, split in row_splits),
        0.7 * len(row_splits),
        0.21 * len(row_splits),
    )


def test_sample_split_preserves_class_balance(spark, usual_dir):
    class_counts = samples.sample_split_class_counts(spark, usual_dir).collect()
    expected = [
        fraction * expected_per_class(usual_dir) for fraction in (0.7, 0.7, 0.3, 0.3)
    ]
    assert [row.expected_rows for row in class_counts] == pytest.approx(expected)
    for row in class_counts:
        assert_near_expectation(row.n_rows, row.expected_rows)


def test_death_model_trains_on_exported_cohort(spark, usual_dir, tmp_path):
    cohort.cohort_csv_export(spark, usual_dir, output=f"{tmp_path}/cohort")
    report = models.train_death_model(
        spark, f"{tmp_path}/cohort", output=f"{tmp_path}/report"
    ).collect()
    _, x, y = load_training_rows(usual_dir)
    coefficients = fit_newton_logistic(x, y)[0]
    stddevs = dict(zip(FEATURES.names, x.std(axis=0)))
    expected = dict(zip(FEATURES.names, coefficients * x.std(axis=0)))
    actual = {row.feature: row.coefficient * stddevs[row.feature] for row in report}
    assert actual == pytest.approx(expected, abs=3 / y.sum() ** 0.5)
    assert report[0].test_auc == pytest.approx(
        pairwise_auc(x @ coefficients, y), abs=2 / y.sum() ** 0.5
    )
    assert len(read_csv_records(f"{tmp_path}/report")[0]) == len(report) + 1


def test_death_model_trains_on_exported_samples_excluding_sample_id(
    spark, usual_dir, output
):
    samples.pension_balanced_samples(spark, usual_dir, output=output)
    report = models.train_death_model(spark, output).collect()
    assert {row.feature for row in report} == set(FEATURES.names)
    assert report[0].test_auc > 0.6


def test_death_model_accepts_custom_columns_and_string_label(spark, output):
    df = spark.range(300).selectExpr(
        "id AS years", "string(id) AS code", "IF(id > 240, 'gone', 'here') AS state"
    )
    write_csv(df, output)
    [row] = models.train_death_model(
        spark, output, label="state", drop=["code"]
    ).collect()
    assert (row.feature, row.coefficient > 0, row.test_auc) == ("years", True, 1.0)


def test_death_model_requires_label_column(spark, tiny_dir, output):
    write_csv(
        cohort.pension_cohort(spark, tiny_dir, drop=[*PRIVATE_COLUMNS, "death"]), output
    )
    with pytest.raises(ValueError, match="missing label column: death"):
        models.train_death_model(spark, output)


def test_pipeline_trains_on_saved_samples_and_reuses_them(spark, usual_dir, output):
    report = models.train_on_balanced_samples(spark, usual_dir, output=output).collect()
    ids, x, y = load_training_rows(usual_dir)
    index_by_id = {key: index for index, key in enumerate(ids)}
    rows = samples.stacked_sample_split(spark, usual_dir).collect()
    split_indices = {
        split: [index_by_id[row[1:3]] for row in rows if row.split == split]
        for split in ("train", "test")
    }
    margins = (
        x @ fit_newton_logistic(x[split_indices["train"]], y[split_indices["train"]])[0]
    )
    expected = [
        (split, len(idx), y[idx].sum(), pairwise_auc(margins[idx], y[idx]))
        for split, idx in split_indices.items()
    ]
    assert_same_rows(report, expected, tolerance=1e-4)
    assert {
        record[1] for record in read_csv_records(f"{output}/coefficients")[0][1:]
    } == set(FEATURES.names)

    missing_source_dir = str(Path(output) / "no-such-folder")
    assert_same_rows(
        models.train_on_balanced_samples(
            spark, missing_source_dir, output=output
        ).collect(),
        report,
    )


def test_ensemble_and_coefficient_stability_match_per_sample_fits(spark, odd_dir):
    ids, x, y = load_training_rows(odd_dir)
    predictions = {
        row[:2]: row for row in models.pension_sample_ensemble(spark, odd_dir).collect()
    }
    assert predictions.keys() == set(ids)
    sample_masks = [
        np.array([sample_id in predictions[key].g_ids for key in ids])
        for sample_id in range(4)
    ]
    coefficients, intercepts = map(
        np.array, zip(*(fit_newton_logistic(x[mask], y[mask]) for mask in sample_masks))
    )
    mean_probabilities = (1 / (1 + np.exp(-(x @ coefficients.T + intercepts)))).mean(
        axis=1
    )
    assert [predictions[key].probability for key in ids] == pytest.approx(
        mean_probabilities, abs=1e-5
    )

    report = {
        row.feature: row
        for row in models.pension_coefficient_stability(spark, odd_dir).collect()
    }
    for name, values, stddev in zip(
        FEATURES.names, coefficients.T, x.std(axis=0, ddof=1), strict=True
    ):
        assert report[name].effect_per_sd == pytest.approx(
            values.mean() * stddev, abs=1e-5
        )
        assert report[name].verdict == {4: "positive", -4: "negative"}.get(
            np.sign(values).sum(), "unstable"
        )


@pytest.mark.parametrize("data_dir", ["usual", "odd"], indirect=True)
def test_backtest_matches_per_month_fits(spark, data_dir):
    monthly_features_sql = f"""
        SELECT date_trunc('month', processed_at)::DATE, features, label
        FROM ({sql.WEIGHTED_FEATURE_ARRAYS_SQL}) JOIN pension_payroll USING (payroll_row_id)
        WHERE processed_at IS NOT NULL
    """
    month_starts, x, y = map(
        np.array, zip(*run_sql(data_dir, monthly_features_sql).fetchall())
    )
    months = month_starts.astype("datetime64[M]")
    expected = []
    for month in np.unique(months):
        train = (month - 3 <= months) & (months < month)
        test = months == month
        can_fit = len(set(y[train])) == 2
        auc = (
            pairwise_auc(
                (x[test] * fit_newton_logistic(x[train], y[train])[0]).sum(axis=1),
                y[test],
            )
            if can_fit
            else None
        )
        expected.append((month.item(), train.sum(), test.sum(), y[test].sum(), auc))
    assert_same_rows(
        models.pension_sliding_backtest(spark, data_dir).collect(),
        expected,
        tolerance=1e-4,
    )


def test_calibrated_risks_sum_to_observed_deaths(spark, usual_dir):
    bands = models.pension_risk_calibration(spark, usual_dir).collect()
    labels = load_training_rows(usual_dir)[2]
    assert (
        sum(band.n_rows for band in bands),
        sum(band.n_deaths for band in bands),
    ) == (len(labels), labels.sum())
    assert sum(band.expected_deaths for band in bands) == pytest.approx(
        labels.sum(), rel=0.25
    )
    for band in bands:
        assert (
            band.risk_from
            <= band.expected_deaths / band.n_rows
            < max(2 * band.risk_from, 0.005)
        )


def test_risk_bands_match_prior_corrected_ensemble(spark, usual_dir):
    ids, x, y = load_training_rows(usual_dir)
    sample_ids_by_row = {
        row[:2]: row.g_ids
        for row in models.pension_sample_ensemble(spark, usual_dir).collect()
    }
    sample_masks = [
        np.array([sample_id in sample_ids_by_row[key] for key in ids])
        for sample_id in range(4)
    ]
    coefficients, intercepts = map(
        np.array, zip(*(fit_newton_logistic(x[mask], y[mask]) for mask in sample_masks))
    )
    odds = np.exp(x @ coefficients.T + intercepts) * y.mean() / (1 - y.mean())
    risks = (odds / (1 + odds)).mean(axis=1)
    bounds = np.array([0.0, 0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64])
    lower_bounds = bounds[np.searchsorted(bounds, risks, "right") - 1]
    band_masks = {bound: lower_bounds == bound for bound in np.unique(lower_bounds)}
    expected = [
        (bound, mask.sum(), risks[mask].sum(), y[mask].sum())
        for bound, mask in band_masks.items()
    ]
    assert_same_rows(
        models.pension_risk_calibration(spark, usual_dir).collect(),
        expected,
        tolerance=1e-4,
    )


def test_client_grouped_cross_validation_matches_per_fold_fits(spark, usual_dir):
    ids, x, y = load_training_rows(usual_dir)
    draws = (
        cohort.pension_cohort(spark, usual_dir)
        .select(*ROW_IDS, deterministic_uniform("fold", 5, ["client_key"]))
        .collect()
    )
    fold_by_id = {row[:2]: int(3 * row[2]) for row in draws}
    folds = np.array([fold_by_id[key] for key in ids])
    expected = []
    for fold in range(3):
        test = folds == fold
        auc = pairwise_auc(
            (x[test] * fit_newton_logistic(x[~test], y[~test])[0]).sum(axis=1), y[test]
        )
        expected.append((fold, (~test).sum(), test.sum(), y[test].sum(), auc))
    report_df = models.pension_cross_validation(spark, usual_dir, n_folds=3, seed=5)
    assert_same_rows(report_df.collect(), expected, tolerance=1e-4)


@pytest.mark.parametrize("data_dir", ["one_class", "empty"], indirect=True)
def test_no_samples_or_models_without_both_classes(spark, data_dir, output):
    for job in (
        samples.pension_balanced_samples,
        samples.pension_single_sample,
        samples.stacked_sample_split,
    ):
        assert job(spark, data_dir).collect() == []
    assert [
        row[2:] for row in samples.sample_split_class_counts(spark, data_dir).collect()
    ] == [(0, 0.0)] * 4
    assert all(
        row.n_rows == row.expected_rows
        for row in samples.sample_overlap(spark, data_dir).collect()
    )

    assert [
        row[1:] for row in models.train_on_balanced_samples(spark, data_dir).collect()
    ] == [(0, 0, None)] * 2
    assert all(
        row[3:] == ([], None)
        for row in models.pension_sample_ensemble(spark, data_dir).collect()
    )
    assert all(
        row.auc is None
        for row in models.pension_sliding_backtest(spark, data_dir).collect()
    )
    assert models.pension_coefficient_stability(spark, data_dir).collect() == []
    assert [
        row.auc for row in models.pension_cross_validation(spark, data_dir).collect()
    ] == [None] * 4
    assert all(
        row.expected_deaths is None
        for row in models.pension_risk_calibration(spark, data_dir).collect()
    )
    cohort.cohort_csv_export(spark, data_dir, output=output)
    assert models.train_death_model(spark, output).collect() == []
