"""Rolling monthly features per client, for predicting death in the following month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelab.functions.columns import all_present, month_start
from rarelab.plans.pensions.schema import CLIENT_KEY, MARKER
from rarelab.sources.tables import read_table


def build_history_windows(
    payroll: DataFrame, checks: DataFrame, n_months: int = 3
) -> DataFrame:
    """Return trailing ``n_months`` aggregates and the next month's label for each client and payroll month.

    ``death_next_month`` is the only forward-looking column, and is null if the client has no payroll in
    the next month. Rows without a client key or timestamp are dropped. Both tables are aggregated by month
    first, so even a group policy contributes only one row per month to its window partition.
    """
    if n_months < 1:
        raise ValueError(f"a window must have at least one month, not {n_months}")

    def select_events(
        df: DataFrame, timestamp_col: str, *columns: Column | str
    ) -> DataFrame:
        month = month_start(F.col(timestamp_col)).alias("month_start")
        return df.filter(all_present([CLIENT_KEY, timestamp_col])).select(
            CLIENT_KEY, month, *columns
        )

    payments = select_events(
        payroll,
        "processed_at",
        F.lit(True).alias("paid"),
        "gross_amount",
        "months_unverified",
        MARKER,
    )
    events = payments.unionByName(
        select_events(checks, "checked_at", F.lit(False).alias("paid")),
        allowMissingColumns=True,
    )
    monthly = events.groupBy(CLIENT_KEY, "month_start").agg(
        F.count_if("paid").alias("payments"),
        F.sum("gross_amount").alias("gross"),
        F.max("months_unverified").alias("unverified"),
        F.count(MARKER).alias("marked"),
        F.count_if(~F.col("paid")).alias("checks"),
    )

    client_window = Window.partitionBy(CLIENT_KEY).orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )
    trailing_window = client_window.rangeBetween(1 - n_months, 0)
    next_month = client_window.rangeBetween(1, 1)
    has_payroll = F.col("payments") > 0
    rolling_features = monthly.select(
        CLIENT_KEY,
        "month_start",
        F.sum("payments").over(trailing_window).alias("n_rows"),
        F.count_if(has_payroll).over(trailing_window).cast("int").alias("n_months"),
        F.sum("gross")
        .over(trailing_window)
        .cast(monthly.schema["gross"].dataType)
        .alias("gross_total"),
        F.max("unverified").over(trailing_window).alias("max_unverified"),
        F.sum("marked").over(trailing_window).alias("n_marked"),
        F.sum("checks").over(trailing_window).alias("n_checks"),
        F.max(F.when(has_payroll, F.col("marked") > 0))
        .over(next_month)
        .cast("int")
        .alias("death_next_month"),
        "payments",
    )
    return rolling_features.filter(has_payroll).drop("payments")


def pension_history_windows(
    spark: SparkSession, data_dir: str, *, n_months: int = 3
) -> DataFrame:
    """Build a sliding-window training set from payroll and proof-of-life checks, labelled by death next month."""
    payroll, checks = (
        read_table(spark, data_dir, name)
        for name in ("pension_payroll", "pension_survival")
    )
    return build_history_windows(payroll, checks, n_months)
