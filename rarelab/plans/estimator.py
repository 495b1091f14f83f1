"""Generic logistic regression pipeline: select features, encode, split, fit and report coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import quoted
from rarelab.operators.coefficients import signed_coefficients
from rarelab.operators.evaluation import held_out_metrics
from rarelab.operators.features import FeatureRoles
from rarelab.operators.linear import fit_logistic, margin_or_null
from rarelab.operators.rows import require_known_columns
from rarelab.operators.sampling import SAMPLE_ID, TRAIN
from rarelab.operators.training import RandomSplit, minority_training_set
from rarelab.sources.csv_files import read_csv, write_report
from rarelab.sources.folders import freeing_intermediates, require_absent

TRAIN_FRACTION = 0.7
SPLIT_SEED = 12345
BINARY_LABEL_PAIRS = (("0", "1"), ("0.0", "1.0"))


@freeing_intermediates()
def train_event_model(
    spark: SparkSession,
    csv: str,
    label: str,
    *,
    drop: Sequence[str] = (),
    strict: bool = False,
    never_features: Sequence[str] = (),
    types: str = "",
    keep_zero_one: bool = False,
    weighted: bool = False,
    features_column: str = "features",
    seed: int = SPLIT_SEED,
    multiline: bool = False,
    top_n: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read a labelled table from CSV, fit logistic regression on a 70% training split, and report its coefficients.

    The label may be numeric or a string. Its two most frequent values are the classes, and the minority class
    is positive; with ``keep_zero_one``, 1 is the positive class of a 0/1 label even in a balanced sample.
    ``weighted`` applies balanced class weights. Rows with any other label and malformed records are counted,
    logged and dropped.

    All other string and numeric columns are features, except the sample ID and the columns in ``drop`` and
    ``never_features``. Column types are inferred unless declared in ``types``. With ``strict``, an unknown
    column in ``drop`` raises an error. ``features_column`` names the estimator's features column.

    Returns the signed coefficients, at most ``top_n`` of each sign, with the positive label value and the
    test ROC AUC and recall. The report is also written to CSV if ``output`` is set.
    """
    require_absent(spark, *filter(None, [output]))
    # A column's last declaration takes precedence, so the label is read as a string whatever its name.
    schema_ddl = ", ".join(filter(None, [types, f"{quoted(label)} string"]))
    df = read_csv(spark, csv, schema_ddl, multiline=multiline, flag_malformed=True)
    if strict:
        require_known_columns(drop, df)
    roles = FeatureRoles.infer(df, label, excluded=[*drop, *never_features, SAMPLE_ID])
    # Unioned samples duplicate nearly every minority-class row. Keep duplicates in one split to avoid leakage.
    split = RandomSplit(
        TRAIN_FRACTION, seed, keys=roles.names if SAMPLE_ID in df.columns else ()
    )

    labelled_dataset, positive_value = minority_training_set(
        df, roles, label, known_classes=BINARY_LABEL_PAIRS if keep_zero_one else ()
    )
    dataset = labelled_dataset.encode().divide(split)
    model = fit_logistic(
        dataset.side(TRAIN), weighted=weighted, features=features_column
    )
    auc, recall = held_out_metrics(dataset, margin_or_null(model))
    report_df = signed_coefficients(spark, model, top_n).select(
        "*",
        F.lit(positive_value).cast("string").alias("positive_value"),
        F.lit(auc).cast("double").alias("test_auc"),
        F.lit(recall).cast("double").alias("test_recall"),
    )
    if output:
        write_report(report_df, output, "position")
    return report_df
