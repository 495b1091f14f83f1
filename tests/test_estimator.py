"""Tests for the generic estimator on labelled CSV data and the policyholder churn and pension mortality models."""

import numpy as np
import pandas as pd
import pytest

from rarelab.plans.claims.policyholders import train_holder_churn_model
from rarelab.plans.estimator import train_event_model
from rarelab.plans.pensions.models import train_death_model
from rarelab.sources.csv_files import write_csv
from rarelab.sources.tables import read_table
from tests.checking import (
    assert_same_rows,
    read_csv_records,
    fit_newton_logistic,
    pairwise_auc,
)

CATEGORICAL_FEATURES = "sex marital_status home_area cover vehicle_class sales_channel last_move agency".split()
NUMERIC_FEATURES = "age driver_rating vehicle_age n_vehicles earlier_insurers payment_reminders annual_premium".split()


def write_csv_fixture(directory, header, records, line_ending="\n"):
    directory.mkdir(exist_ok=True)
    (directory / "made.csv").write_bytes(
        line_ending.join([header, *records, ""]).encode()
    )
    return str(directory)


def test_churn_model_matches_weighted_reference_fit_on_full_data(
    spark, usual_dir, tmp_path
):
    holders = pd.read_parquet(f"{usual_dir}/policyholders.parquet").query(
        "standing in (1, 2)"
    )
    features = (
        holders[NUMERIC_FEATURES].astype(float).replace([np.inf, -np.inf], 0).fillna(0)
    )
    for name, values in holders[CATEGORICAL_FEATURES].fillna("NONE").items():
        ranked = sorted(
            values.value_counts().items(), key=lambda entry: (-entry[1], entry[0])
        )
        features[name] = values.map(
            {value: code for code, (value, _) in enumerate(ranked)}
        )
    y = (holders.standing == 2).to_numpy(int)
    coefficients, intercept = fit_newton_logistic(features, y, weighted=True)
    margins = features.to_numpy() @ coefficients + intercept
    tolerance = 3 / y.sum() ** 0.5

    write_csv(read_table(spark, usual_dir, "policyholders"), f"{tmp_path}/holders")
    report = train_holder_churn_model(spark, f"{tmp_path}/holders").collect()
    standardized_coefficients = {
        row.feature: row.coefficient * features[row.feature].std() for row in report
    }
    assert standardized_coefficients == pytest.approx(
        dict(coefficients * features.std()), abs=tolerance
    )
    expected_metrics = pairwise_auc(margins, y), (margins[y == 1] > 0).mean()
    assert report[0].positive_value == "2" and report[0][-2:] == pytest.approx(
        expected_metrics, abs=tolerance
    )


@pytest.mark.parametrize(
    ("usual", "event", "share"), [("1", "2", 0.2), ("no", "yes", 0.2), ("0", "1", 0.6)]
)
def test_death_model_accepts_any_binary_labels(spark, tmp_path, usual, event, share):
    records = [
        f"{years},{event if years >= 300 * (1 - share) else usual}"
        for years in range(300)
    ]
    [row] = train_death_model(
        spark, write_csv_fixture(tmp_path, "years,death", [*records, "5,9", "6,"])
    ).collect()
    assert (row.feature, row.coefficient > 0, row.test_auc) == ("years", True, 1.0)


def test_class_weights_improve_recall_and_top_n_limits_saved_report(spark, tmp_path):
    x = np.random.default_rng(0).normal(size=(1500, 4))
    input_dir = write_csv_fixture(
        tmp_path / "in",
        "a,b,c,gone",
        [f"{a},{b},{c},{a + b - c + 2 * d > 4}" for a, b, c, d in x],
    )
    unweighted = train_event_model(spark, input_dir, "gone").first()
    options = {
        "weighted": True,
        "features_column": "slots",
        "top_n": 1,
        "output": f"{tmp_path}/report",
    }
    assert (
        train_event_model(spark, input_dir, "gone", **options).first().test_recall
        > unweighted.test_recall + 0.3
    )
    assert [
        float(record[2]) > 0 for record in read_csv_records(f"{tmp_path}/report")[0][1:]
    ] == [True, False]
    with pytest.raises(ValueError, match="unknown column to drop: d$"):
        train_event_model(spark, input_dir, "gone", drop=["c", "d"], strict=True)


@pytest.mark.parametrize("multiline", [False, True])
def test_line_endings_do_not_affect_report_and_malformed_records_are_counted(
    spark, tmp_path, caplog, multiline
):
    # All records are synthetic; the last two are intentionally malformed.
    records = [
        f"{years},{int(years % 9 + years > 60)},{years % 4}" for years in range(100)
    ] + ["old,1,0", "7,1"]
    input_dirs = (
        write_csv_fixture(
            tmp_path / str(len(eol)), "age_years,death,g_id", records, eol
        )
        for eol in ("\n", "\r\n")
    )
    reports = [
        train_death_model(spark, input_dir, multiline=multiline).collect()
        for input_dir in input_dirs
    ]
    assert_same_rows(*reports)
    assert [row.feature for row in reports[0]] == ["age_years"]
    assert caplog.text.count("2 CSV records are malformed") == 2
