"""Tests for the command-line interface."""

import pytest

from rarelab.cli import build_parser, find_jobs, main
from rarelab.plans.pensions.incremental import IncrementalCohort
from rarelab.plans.pensions.sql import LABELLED_COHORT_SQL
from tests.checking import assert_matches_sql


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert "train_payment_model" in parser.format_help()
    for name, job in find_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_option_types_match_job_parameters():
    command = (
        "payment_penalty_sweep --data-dir tables --penalties 0.5 2 --last-train-step 7"
    )
    options = build_parser().parse_args(command.split())
    assert (options.data_dir, options.penalties, options.last_train_step) == (
        "tables",
        [0.5, 2.0],
        7,
    )


def test_job_output_is_shown_and_saved(spark, tiny_dir, output, capsys):
    main(
        [
            "payment_review_queue",
            "--data-dir",
            tiny_dir,
            "--per-day",
            "2",
            "--save",
            output,
            "--show",
            "3",
        ]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert {row.position for row in spark.read.parquet(output).collect()} == {1, 2}


def test_merge_cohort_load_is_idempotent(spark, tiny_dir, output):
    source_args = [
        f"--{table}={tiny_dir}/pension_{table}.parquet"
        for table in ("clients", "payroll")
    ]
    for _ in range(2):
        main(
            [
                "merge_cohort_load",
                *source_args,
                "--output",
                output,
                "--load-no",
                "1",
                "--show",
                "0",
            ]
        )
    assert_matches_sql(
        IncrementalCohort(spark, output).read().drop("load_no"),
        tiny_dir,
        LABELLED_COHORT_SQL,
    )
