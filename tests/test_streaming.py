"""Streaming results are independent of micro-batch boundaries and of restarts after a mid-batch failure."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rarelab.operators import joins
from rarelab.plans.payments.sql import SCORED_PAYMENTS_SQL
from rarelab.plans.pensions.sql import LABELLED_COHORT_SQL
from rarelab.sources.tables import read_table, stream_table
from rarelab.streaming import claims, payments, pensions, sinks, sql
from rarelab.streaming.sinks import read_appended, read_latest_snapshot
from tests.checking import (
    assert_matches_sql,
    assert_near_expectation,
    assert_same_rows,
    physical_plan,
)
from tests.datasets import add_file, read_rows


def run_with_restart(spark, job, table_name, source_dir, work_dir):
    """Run the job on part of the input, delete its checkpoint commits, add the remaining rows and restart it."""
    data_dir = work_dir / "data"
    output = work_dir / "output"
    add_file(
        data_dir,
        "pension_clients",
        pq.read_table(f"{source_dir}/pension_clients.parquet"),
    )
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    # The first run determines the known categories, so its input must include the older claims.
    rows = rows.sort_by("incident_date") if table_name == "claims" else rows
    split_index = len(rows) * 5 // 6

    add_file(data_dir, table_name, rows[:split_index])
    job(spark, str(data_dir), output=str(output))
    for commit in Path(output, "progress", "commits").iterdir():
        commit.unlink()
    add_file(data_dir, table_name, rows[split_index:])
    return job(spark, str(data_dir), output=str(output))


@pytest.mark.parametrize(
    ("job", "feed", "statement"),
    [
        (payments.stream_payment_ingest, "payment_lines", sql.LINE_OUTCOMES_SQL),
        (payments.stream_payment_alerts, "payments", sql.FRAUD_ALERTS_SQL),
        (payments.stream_payment_class_balance, "payments", sql.CLASSES_PER_HOUR_SQL),
        (payments.stream_payment_distinct, "payments", sql.DISTINCT_PAYMENTS_SQL),
        (claims.stream_claim_unseen_categories, "claims", sql.UNSEEN_CATEGORIES_SQL),
        (pensions.stream_cohort_labelling, "pension_payroll", sql.LABELLED_PAYROLL_SQL),
        (
            pensions.stream_payroll_completeness,
            "pension_payroll",
            sql.MONTHLY_COMPLETENESS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, job, feed, statement
):
    assert_matches_sql(
        run_with_restart(spark, job, feed, odd_dir, tmp_path), odd_dir, statement
    )


def test_sample_is_deterministic_on_replay_and_matches_sampling_rates(
    spark, usual_dir, tmp_path
):
    sample = pensions.stream_payroll_sample(spark, usual_dir).collect()
    replayed_df = run_with_restart(
        spark, pensions.stream_payroll_sample, "pension_payroll", usual_dir, tmp_path
    )
    assert_same_rows(replayed_df.collect(), sample)
    labels = [
        int(row["death_marker"] is not None)
        for row in read_rows(usual_dir, "pension_payroll")
    ]
    for label, rate in {0: 0.03, 1: 0.97}.items():
        n = labels.count(label)
        assert_near_expectation(
            sum(row.death == label for row in sample), rate * n, rate * (1 - rate) * n
        )


def test_deduplicates_across_batches_within_one_run(spark, odd_dir, output):
    file_per_batch_stream = stream_table(spark, odd_dir, "payments", batch_bytes=1)
    payments.deduplicate_payments(file_per_batch_stream, output).awaitTermination()
    assert Path(output, "payments", "batch=1").exists()
    assert_matches_sql(
        read_appended(spark, output, "payments"), odd_dir, sql.DISTINCT_PAYMENTS_SQL
    )


def test_batch_writes_only_its_own_unseen_categories(spark, tiny_dir, tmp_path, output):
    rows = pq.read_table(f"{tiny_dir}/claims.parquet").sort_by("incident_date")
    unseen_category_rows = pa.Table.from_pylist(
        [rows.to_pylist()[0] | {"auto_make": "Novel"}], rows.schema
    )
    for batch in (rows, unseen_category_rows):
        add_file(tmp_path, "claims", batch)
        claims.stream_claim_unseen_categories(spark, str(tmp_path), output=output)
    written_rows = spark.read.parquet(f"{output}/sightings/batch=1").collect()
    assert [row[:3] for row in written_rows] == [("auto_make", "Novel", 1)]
    assert not Path(output, "progress", "state").exists()


def test_client_hot_key_detection_does_not_run_per_batch(
    spark, odd_dir, output, no_broadcast, monkeypatch
):
    schemas, hot_keys = [], joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda df, keys: schemas.append(df.columns) or hot_keys(df, keys),
    )
    payroll = stream_table(spark, odd_dir, "pension_payroll", batch_bytes=1)
    pensions.append_to_cohort(
        payroll, read_table(spark, odd_dir, "pension_clients"), output
    ).awaitTermination()
    assert ["payroll_row_id" in columns for columns in schemas] == [True, True]
    assert_matches_sql(
        read_appended(spark, output, "cohort"), odd_dir, LABELLED_COHORT_SQL
    )


@pytest.fixture
def uneven_feed(odd_dir, tmp_path):
    """Write edge-case payroll rows to three files: one large, one small and one empty.

    The large file contains duplicate IDs and is much larger than the clients table.
    """
    data_dir = tmp_path / "data"
    clients, payroll = (
        pq.read_table(f"{odd_dir}/pension_{name}.parquet")
        for name in ("clients", "payroll")
    )
    # Inflate the file size with long synthetic remarks that do not compress.
    remarks = pa.array(
        random.Random(i).randbytes(300).hex() for i in range(len(payroll))
    )
    padded_payroll = payroll.set_column(
        payroll.schema.get_field_index("remarks"), "remarks", remarks
    )
    add_file(data_dir, "pension_clients", pa.concat_tables([clients, clients[:10]]))
    for batch in (
        pa.concat_tables([padded_payroll, payroll]),
        payroll[:10],
        payroll[:0],
    ):
        add_file(data_dir, "pension_payroll", batch)
    return str(data_dir)


def test_cohort_matches_sql_with_large_small_and_empty_batches(
    spark, uneven_feed, output, no_broadcast
):
    payroll = stream_table(spark, uneven_feed, "pension_payroll", batch_bytes=1)
    pensions.append_to_cohort(
        payroll, read_table(spark, uneven_feed, "pension_clients"), output
    ).awaitTermination()
    assert Path(output, "cohort", "batch=2").exists()
    assert_matches_sql(
        read_appended(spark, output, "cohort"), uneven_feed, LABELLED_COHORT_SQL
    )


def test_only_small_batches_use_cache_and_client_semi_join(
    spark, uneven_feed, output, no_broadcast, monkeypatch
):
    plans_by_row_count = {}
    write_once = sinks.write_once

    def write_once_spy(df, path):
        plans_by_row_count[df.count()] = physical_plan(df)
        return write_once(df, path)

    monkeypatch.setattr(sinks, "write_once", write_once_spy)
    payroll = stream_table(spark, uneven_feed, "pension_payroll", batch_bytes=1)
    pensions.append_to_cohort(
        payroll, read_table(spark, uneven_feed, "pension_clients"), output
    ).awaitTermination()
    _, small_batch_plan, large_batch_plan = (
        plans_by_row_count[n_rows] for n_rows in sorted(plans_by_row_count)
    )
    assert "InMemoryTableScan" in small_batch_plan and "LeftSemi" in small_batch_plan
    assert (
        "InMemoryTableScan" not in large_batch_plan
        and "LeftSemi" not in large_batch_plan
    )


def test_deduplicates_signed_zeros_nans_and_nulls_across_batches(
    spark, tmp_path, output
):
    for amounts in ([0.0, math.nan, None], [-0.0, -math.nan, None, 1.0]):
        add_file(tmp_path, "payments", pa.table({"amount": amounts}))
        distinct_df = payments.stream_payment_distinct(
            spark, str(tmp_path), output=output
        )
    assert_same_rows(distinct_df.collect(), [(0.0,), (math.nan,), (None,), (1.0,)])


def test_unscorable_payments_are_quarantined(spark, odd_dir, output):
    payments.stream_payment_alerts(spark, odd_dir, output=output)
    expected = f"SELECT * EXCLUDE (margin, probability, prediction) FROM ({SCORED_PAYMENTS_SQL}) WHERE margin IS NULL"
    assert_matches_sql(read_appended(spark, output, "unscorable"), odd_dir, expected)


def test_running_query_ingests_new_files(spark, odd_dir, tmp_path, output):
    rows = pq.read_table(f"{odd_dir}/payments.parquet")
    data_dir = tmp_path / "data"
    add_file(data_dir, "payments", rows[:100])
    query = payments.count_classes_per_hour(
        stream_table(spark, str(data_dir), "payments"), output, every="1 second"
    )
    try:
        query.processAllAvailable()
        add_file(data_dir, "payments", rows[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        read_latest_snapshot(spark, output), odd_dir, sql.CLASSES_PER_HOUR_SQL
    )
