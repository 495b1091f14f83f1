"""Global row numbering and top-N selection without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from rarelab.functions.columns import column, constant_array
from rarelab.sources.folders import materialize


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a consecutive 0-based row number in the given order.

    The sort key should be unique, which also lets the sort split a hot leading key across partitions.
    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions. The sorted table is materialized because a second sort could choose different boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((n_rows for _, _, n_rows in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    }
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = constant_array(offset_list, "bigint")[F.col("_range")]
    return sorted_df.withColumn("position", F.col("_serial") + offset).drop(
        "_range", "_serial"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows deterministically, sorting by all columns from left to right with nulls last.

    If the first column is integral or decimal, it is scanned on its own first. Its ``n``-th smallest
    value becomes a filter that can be pushed down, so fewer full rows are read.
    """
    first_col = column(df.columns[0])
    if isinstance(df.schema[0].dataType, IntegralType | DecimalType):
        smallest_values = df.select(first_col).dropna().orderBy(first_col).take(n)
        if 0 < n == len(smallest_values):
            df = df.filter(first_col <= smallest_values[-1][0])
    return df.orderBy(*(column(name).asc_nulls_last() for name in df.columns)).limit(n)
