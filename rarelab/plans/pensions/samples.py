"""Class-balanced samples of the cohort, and sampling diagnostics.

All jobs here sample on the two row ids, so a given sample id refers to the same rows in every job.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rarelab.operators.balance import CLASSES, ClassCounts, count_classes_by
from rarelab.operators.profiling import (
    completeness,
    most_complete,
    total_non_null_counts,
)
from rarelab.operators.sampling import (
    SAMPLE_ID,
    TEST,
    TRAIN,
    balanced_samples,
    in_balanced_sample,
    keep_rate,
    with_split,
)
from rarelab.plans.pensions.portfolio import Portfolio
from rarelab.plans.pensions.schema import (
    LABEL,
    N_SAMPLES,
    PAYROLL_ID,
    ROW_IDS,
    SPLIT_SEED,
    TRAIN_FRACTION,
)
from rarelab.sources.csv_files import write_csv, write_report
from rarelab.sources.database import DEFAULT_SLICES, Database
from rarelab.sources.folders import (
    resolve_output_path,
    materialize,
    new_scratch_path,
    require_absent,
)
from rarelab.sources.tables import materialize_report, create_local_df, table_path


def export_balanced_samples(
    spark: SparkSession,
    clients: str,
    payroll: str,
    output: str,
    *,
    n_samples: int = N_SAMPLES,
    database: Database | None = None,
    relation: str = "key",
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    strict: bool = False,
    slices: int = DEFAULT_SLICES,
    single_file: bool = False,
) -> DataFrame:
    """Build the cohort, write the union of its balanced samples as CSV, and profile its completeness.

    ``clients`` and ``payroll`` are Parquet paths or, if ``database`` is given, names of tables to read in
    ``slices`` partitions. ``rename`` maps source column names to this library's names, and ``drop`` lists
    additional private columns. With ``strict``, an unknown column raises an error.

    The samples are written to ``output``, identified by ``g_id`` if there are several, and the profile to
    ``<output>_completeness``. Prints the top 20% of columns by completeness and returns the samples.
    """
    profile_path = f"{output.rstrip('/')}_completeness"
    require_absent(spark, output, profile_path)
    portfolio = Portfolio.open(
        spark,
        clients,
        payroll,
        database=database,
        relation=relation,
        rename=rename,
        drop=drop,
        strict=strict,
        slices=slices,
    )
    counts_by_class_df = materialize_report(portfolio.presence(by=[LABEL]))
    class_sizes = dict(counts_by_class_df.select(LABEL, "n_rows").collect())
    class_counts = ClassCounts(*(class_sizes.get(label, 0) for label in CLASSES))

    balanced_df = balanced_samples(
        portfolio.with_row_ids().cohort(), LABEL, class_counts, n_samples, ROW_IDS
    ).drop(*portfolio.private)
    # The CSV export truncates timestamps to seconds, so return a materialized copy instead of reading it back.
    samples_df = materialize(
        balanced_df if n_samples > 1 else balanced_df.drop(SAMPLE_ID)
    )
    write_csv(samples_df, output, single_file=single_file)

    non_null_counts = total_non_null_counts(
        counts_by_class_df, portfolio.exported_columns()
    )
    write_report(
        completeness(non_null_counts).select("feature", "present_fraction", "position"),
        profile_path,
        "position",
    )
    n_columns = len(portfolio.exported_columns())
    most_complete(non_null_counts, n_columns).select(
        "feature", "present_fraction"
    ).show(n_columns, truncate=False)
    return samples_df


def pension_balanced_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    n_samples: int = N_SAMPLES,
    output: str | None = None,
) -> DataFrame:
    """Export balanced samples and a completeness profile for the cohort in ``data_dir``."""
    source_paths = (
        table_path(data_dir, name) for name in ("pension_clients", "pension_payroll")
    )
    return export_balanced_samples(
        spark,
        *source_paths,
        output or new_scratch_path(spark, "samples"),
        n_samples=n_samples,
    )


def pension_single_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Write one balanced sample as CSV, and return its row ids, labels and sampling probabilities."""
    output = resolve_output_path(spark, output, "sample")
    portfolio = Portfolio.from_folder(spark, data_dir)
    class_counts = portfolio.class_counts()
    sample_df = materialize(
        portfolio.cohort().filter(
            in_balanced_sample(LABEL, class_counts, seed, ROW_IDS)
        )
    )
    write_csv(sample_df.drop(*ROW_IDS), output)
    return sample_df.select(
        *ROW_IDS, LABEL, keep_rate(LABEL, class_counts).alias("keep_rate")
    )


def stacked_sample_split(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split the four overlapping samples 70/30 by payroll row, so that no row is in both train and test."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    samples_df = balanced_samples(
        portfolio.cohort(), LABEL, portfolio.class_counts(), N_SAMPLES, ROW_IDS
    )
    return with_split(samples_df, TRAIN_FRACTION, seed, [PAYROLL_ID]).select(
        SAMPLE_ID, *ROW_IDS, LABEL, "split"
    )


def sample_split_class_counts(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return actual and expected row counts per class for the train and test splits of a balanced sample."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    class_counts = portfolio.class_counts()
    sample_df = portfolio.cohort().filter(
        in_balanced_sample(LABEL, class_counts, 0, ROW_IDS)
    )
    actual_counts = count_classes_by(
        with_split(sample_df, TRAIN_FRACTION, seed, ROW_IDS), LABEL, "split"
    )
    report_rows = [
        (
            split,
            label,
            actual_counts.get(split, ClassCounts()).size(label),
            fraction * (class_counts.expected_kept or 0.0),
        )
        for split, fraction in ((TRAIN, TRAIN_FRACTION), (TEST, 1 - TRAIN_FRACTION))
        for label in CLASSES
    ]
    return create_local_df(
        spark,
        report_rows,
        f"split string, {LABEL} int, n_rows bigint, expected_rows double",
    )


def sample_overlap(
    spark: SparkSession, data_dir: str, *, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Return actual and expected row counts by class and by the number of samples a row appears in."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    class_counts = portfolio.class_counts()
    inclusion_count = sum(
        in_balanced_sample(LABEL, class_counts, seed, ROW_IDS).cast("int")
        for seed in range(n_samples)
    )
    actual_counts = {
        (label, k): n
        for label, k, n in portfolio.cohort()
        .groupBy(LABEL, inclusion_count)
        .count()
        .collect()
    }

    def compute_expected_rows(label: int, k: int) -> float:
        rate = class_counts.keep_rate(label) or 0.0
        return (
            class_counts.size(label)
            * math.comb(n_samples, k)
            * rate**k
            * (1 - rate) ** (n_samples - k)
        )

    group_keys = [(label, k) for label in CLASSES for k in range(n_samples + 1)]
    return create_local_df(
        spark,
        [
            (*key, actual_counts.get(key, 0), compute_expected_rows(*key))
            for key in group_keys
        ],
        f"{LABEL} int, n_samples int, n_rows bigint, expected_rows double",
    )
