"""Monitor incoming claims for category drift that indicates the model needs retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarelab.operators.dictionary import CategoryDictionary, unpivot_categories
from rarelab.plans.claims.encoding import (
    get_claim_feature_roles,
    split_claims_by_cutoff,
)
from rarelab.plans.claims.schema import CUTOFF_DATE
from rarelab.sources.folders import exists, new_scratch_path
from rarelab.sources.tables import read_table, stream_table
from rarelab.streaming.sinks import append_to_tables, read_appended

_KEYS = ["feature", "category"]


def monitor_unseen_categories(
    claims: DataFrame,
    dictionary: CategoryDictionary,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Record category values missing from the dictionary, for :func:`unseen_categories` to aggregate.

    Each batch appends only its own counts to ``sightings``, so the query is stateless and its cost does not grow
    with history. Values are aggregated before the anti join, so a frequent value is looked up only once.
    """

    def count_unseen_categories(batch_df: DataFrame) -> dict[str, DataFrame]:
        grouped = unpivot_categories(
            batch_df, list(dictionary.sizes), keep=["incident_date"]
        ).groupBy(*_KEYS)
        counts = grouped.agg(
            F.count("*").alias("n_rows"), F.min("incident_date").alias("first_incident")
        )
        return {"sightings": counts.join(dictionary.entries, _KEYS, "anti")}

    return append_to_tables(claims, output, count_unseen_categories, every=every)


def unseen_categories(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count and earliest incident date per value recorded by :func:`monitor_unseen_categories`."""
    grouped = read_appended(spark, output, "sightings").groupBy(*_KEYS)
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_incident").alias("first_incident")
    )


def stream_claim_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return the category values in incoming claims that do not occur before the cutoff date.

    The dictionary is saved on the first run, so late-arriving claims cannot change it.
    """
    output = output or new_scratch_path(spark, "unseen-categories")
    baseline_claims, _ = split_claims_by_cutoff(
        read_table(spark, data_dir, "claims"), cutoff
    )
    categorical_cols = get_claim_feature_roles(baseline_claims).categorical
    dictionary_path = f"{output}/dictionary"
    if not exists(spark, dictionary_path):
        CategoryDictionary.learn(baseline_claims, categorical_cols).save(
            dictionary_path
        )
    dictionary = CategoryDictionary.load(spark, dictionary_path, categorical_cols)
    monitor_unseen_categories(
        stream_table(spark, data_dir, "claims"), dictionary, output
    ).awaitTermination()
    return unseen_categories(spark, output)
