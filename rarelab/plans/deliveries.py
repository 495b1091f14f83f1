"""Convert incoming text files into the raw line tables that the ingestion jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.joins import JoinKeyPair, left_join
from rarelab.operators.ordering import with_position


def read_numbered_lines(
    spark: SparkSession, path: str, *, first_id: int = 0
) -> DataFrame:
    """Read text files into one row per line, for the ``payment_lines`` or ``claim_lines`` table.

    ``line_no`` is the 1-based line number within each file, even if the file spans several input splits.
    ``line_id`` is sequential across all files, starting at ``first_id``.
    """
    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    lines_df = with_position(raw_df, ["file_name", "block", "read_order"])
    offsets_df = lines_df.groupBy("file_name").agg(
        F.min("position").alias("file_start")
    )
    return left_join(
        lines_df,
        offsets_df,
        [JoinKeyPair("file_name", "file_name")],
        fact_id="position",
        unique=True,
    ).select(
        (first_id + F.col("position")).alias("line_id"),
        "file_name",
        (F.col("position") - F.col("file_start") + 1).alias("line_no"),
        "line_text",
    )
