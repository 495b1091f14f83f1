"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from rarelab.plans.claims import encoding
from rarelab.plans.payments import datasets, loading, scoring
from rarelab.plans.pensions import audits, cohort, profiles
from rarelab.plans.pensions.schema import PII_COLUMNS
from rarelab.runtime import session_settings
from tests.checking import physical_plan


@pytest.fixture
def plan_of(spark, tiny_dir, no_broadcast):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda job: physical_plan(job(spark, tiny_dir))


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        loading.payment_tagged_union,
        datasets.payment_stratified_sample,
        datasets.payment_class_weights,
        encoding.claim_training_set,
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_field_validation_parses_each_line_once(plan_of):
    assert plan_of(loading.payment_tagged_union).count("regexp_extract_all") == 1


def test_evaluation_prunes_columns_and_pushes_down_label_filter(plan_of):
    plan = plan_of(scoring.payment_roc_curve)
    assert scanned_columns(plan) == [{"amount", "is_fraud"}]
    assert re.search(r"PushedFilters: \[.*In\(is_fraud", plan)


def test_pii_columns_are_not_scanned(plan_of):
    client_cols, payroll_cols = scanned_columns(plan_of(cohort.pension_cohort))
    assert not (client_cols | payroll_cols) & set(PII_COLUMNS)


@pytest.mark.parametrize(
    "job", [audits.relation_match_report, profiles.cohort_most_complete_columns]
)
def test_reports_scan_each_table_once_and_shuffle_only_partial_aggregates(plan_of, job):
    plan = plan_of(job)
    assert len(scanned_columns(plan)) == 2
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
