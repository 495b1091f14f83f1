"""Tests for the JDBC jobs, using a Derby database embedded in the Spark JVM."""

import datetime
import json
import logging
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rarelab.plans.linkage import audit_link
from rarelab.plans.pensions import sql
from rarelab.plans.pensions.audits import audit_name_mismatches
from rarelab.plans.pensions.samples import (
    export_balanced_samples,
    pension_balanced_samples,
)
from rarelab.sources.database import Database, DatabaseTable, extract_table
from rarelab.sources.tables import create_local_df, read_table
from tests.checking import assert_matches_sql, assert_same_rows, read_csv_records

# Dummy credentials for tests only.
USER, PASSWORD = "app", "made-up-password"

SCHEMA = "row_id bigint, client bigint, money decimal(12,2), moment timestamp_ntz, note string"
KEYS = [2**63 - 1, -(2**63), *[7] * 400, *[None] * 300, *range(10**10, 10**10 + 500)]
NOTES = [None, "", " padded ", "é", "x" * 5000]
ROWS = [
    (
        n,
        key,
        Decimal(n) / 100,
        datetime.datetime(2023, 1, 1, microsecond=n),
        NOTES[n % 5],
    )
    for n, key in enumerate(KEYS)
]


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", USER, PASSWORD)


def write_database_table(df, database, table, **options):
    df.write.options(**options).jdbc(
        database.url, table, properties=database.properties()
    )
    return table


def test_partitions_are_balanced_despite_hot_null_and_extreme_keys(spark, database):
    table = DatabaseTable(
        spark,
        database,
        write_database_table(
            create_local_df(spark, ROWS, SCHEMA), database, "raw.payroll"
        ),
    )
    df = table.read_balanced("CLIENT", "row_id", slices=12)
    assert_same_rows(df.collect(), ROWS)
    assert (
        max(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(ROWS) / 6
    )


@pytest.mark.parametrize(
    ("rows", "slices"),
    [(ROWS, 1), (ROWS, 5), (ROWS[:2], 8), (ROWS[500:503], 8), ([], 8)],
)
def test_extract_copies_each_row_once(spark, database, output, rows, slices):
    source_df = create_local_df(spark, rows, SCHEMA)
    extracted_df = extract_table(
        spark,
        database,
        write_database_table(source_df, database, "payroll"),
        output,
        "client",
        "row_id",
        slices=slices,
    )
    assert extracted_df.dtypes == source_df.dtypes
    assert_same_rows(extracted_df.collect(), rows)


def test_extract_validates_row_count_before_publishing_and_is_idempotent(
    spark, database, output, monkeypatch
):
    table = write_database_table(
        create_local_df(spark, ROWS, SCHEMA), database, "payroll"
    )
    with monkeypatch.context() as patch:
        patch.setattr(DatabaseTable, "count", lambda self: len(ROWS) + 1)
        with pytest.raises(RuntimeError, match="copied 1202 rows"):
            extract_table(spark, database, table, output, "client", "row_id")
    assert not Path(output).exists()
    for _ in range(2):
        assert extract_table(
            spark, database, table, output, "client", "row_id"
        ).count() == len(ROWS)


def test_cohort_jobs_accept_database_tables_with_renamed_columns(
    spark, database, tiny_dir, output
):
    tables = []
    rename = {"PAY_NO": "payroll_row_id", "DECEASED": "death_marker"}
    for name in ("pension_clients", "pension_payroll"):
        df = read_table(spark, tiny_dir, name).withColumnsRenamed(
            {new: old for old, new in rename.items()}
        )
        tables.append(
            write_database_table(df.toDF(*map(str.upper, df.columns)), database, name)
        )
    assert_matches_sql(
        audit_name_mismatches(spark, *tables, database=database, rename=rename),
        tiny_dir,
        sql.NAME_MISMATCHES_SQL,
    )
    samples_df = export_balanced_samples(
        spark,
        *tables,
        output,
        n_samples=1,
        database=database,
        rename=rename,
        drop=["HOLDER_NAME"],
    )
    expected_df = pension_balanced_samples(spark, tiny_dir, n_samples=1).drop(
        "holder_name"
    )
    assert_same_rows(samples_df.collect(), expected_df.collect())
    [(_, *profile)] = read_csv_records(f"{output}_completeness")
    assert sorted(record[1] for record in profile) == sorted(samples_df.columns)


def test_tables_without_row_ids_are_joined_audited_and_sampled(
    spark, database, tiny_dir, tmp_path
):
    source_dfs = [
        read_table(spark, tiny_dir, f"pension_{name}")
        for name in ("clients", "payroll", "survival")
    ]
    clients, payroll, checks = (
        write_database_table(df.drop(df.columns[0]), database, f"t{n}")
        for n, df in enumerate(source_dfs)
    )
    read_options = {"database": database, "slices": 3}
    assert_matches_sql(
        audit_name_mismatches(spark, clients, payroll, **read_options),
        tiny_dir,
        sql.NAME_MISMATCHES_SQL,
    )

    audit_args = (
        clients,
        checks,
        ["client_key"],
        "policy_code=policy_id",
        f"{tmp_path}/audit",
    )
    with pytest.raises(ValueError, match="unknown column to drop: e_mail$"):
        audit_link(
            spark, *audit_args, drop=["phone", "e_mail"], strict=True, **read_options
        )
    assert not list(tmp_path.iterdir())
    joined_df = audit_link(
        spark, *audit_args, drop=sql.PRIVATE, flag="policy_agrees", **read_options
    )
    assert_matches_sql(joined_df, tiny_dir, sql.CHECKS_WITH_CLIENTS_SQL)
    mismatches_df = spark.read.parquet(f"{tmp_path}/audit/disagreeing")
    assert_matches_sql(
        mismatches_df,
        tiny_dir,
        f"{sql.CHECKS_WITH_CLIENTS_SQL} WHERE policy_agrees = 0",
    )

    first, second = (
        export_balanced_samples(
            spark, clients, payroll, f"{tmp_path}/{n}", database=database, slices=n
        ).collect()
        for n in (1, 3)
    )
    assert_same_rows(first, second)
    assert 0.3 < sum(row.death for row in first) / len(first) < 0.7


def test_sql_injection_in_table_name_is_rejected(spark, database):
    with pytest.raises(ValueError, match="not a table name"):
        DatabaseTable(spark, database, "checks; DROP TABLE checks")
