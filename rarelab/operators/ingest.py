"""CSV ingestion against a declared schema, and schema inference from raw CSV text.

The input has one row per text line: ``line_id``, ``file_name``, ``line_no`` (1-based) and
``line_text``. Lines are validated independently, so even a very large file can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rarelab.functions.columns import column, quoted
from rarelab.functions.csv_text import FIELD_TYPES, parse_field, split_fields
from rarelab.operators.rows import with_opaque_columns
from rarelab.runtime import cached
from rarelab.sources.folders import (
    freeing_intermediates,
    materialize,
    list_partition_numbers,
    write_table,
)
from rarelab.sources.tables import create_local_df

SKIPPED, BAD_SHAPE, BAD_VALUE, ACCEPTED = STATUSES = (
    "skipped",
    "bad_shape",
    "bad_value",
    "accepted",
)


def parse_lines(
    lines: DataFrame, schema: StructType, *, lenient: bool = False
) -> DataFrame:
    """Parse fields by position into the schema's typed columns, and add ``n_bad_fields`` and ``status``.

    The first matching status applies: ``skipped`` for a file's first line or an empty line,
    ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` if a field cannot be parsed
    as its type, otherwise ``accepted``. With ``lenient``, invalid fields are only set to null and counted.
    """
    text = F.col("line_text")
    fields = F.col("_fields")
    typed_cols = {
        f.name: parse_field(F.get(fields, i), f.dataType.simpleString())
        for i, f in enumerate(schema)
    }
    typed_df = with_opaque_columns(
        with_opaque_columns(lines, {"_fields": split_fields(text)}), typed_cols
    )
    error_flags = (
        F.when((F.get(fields, i) != "") & column(field.name).isNull(), 1).otherwise(0)
        for i, field in enumerate(schema)
        if field.dataType != StringType()
    )
    status = (
        F.when((F.col("line_no") == 1) | (text == ""), SKIPPED)
        .when(~F.array_size(fields).eqNullSafe(len(schema)), BAD_SHAPE)
        .when(F.lit(lenient) | (F.col("n_bad_fields") == 0), ACCEPTED)
        .otherwise(BAD_VALUE)
    )
    return (
        typed_df.withColumn("n_bad_fields", sum(error_flags, F.lit(0)))
        .withColumn("status", status)
        .drop("_fields")
    )


def route_lines(parsed_df: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """Split parsed lines into ``accepted`` rows, with ``columns``, and rejected ``quarantine`` rows."""
    status = F.col("status")
    return {
        "accepted": parsed_df.filter(status == ACCEPTED).select(
            "line_id", *map(quoted, columns)
        ),
        "quarantine": parsed_df.filter(status.isin(BAD_SHAPE, BAD_VALUE)).select(
            "line_id", "file_name", "line_no", "line_text", status.alias("reason")
        ),
    }


@freeing_intermediates()
def load_new_lines(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    columns: list[str],
    output: str,
) -> DataFrame:
    """Append new lines to ``<output>/accepted`` and ``<output>/quarantine``, and return the accepted table.

    Lines are identified by ``line_id``, and each run with new lines writes the next ``delivery=<number>`` partition.
    The load is idempotent: rerunning after an interruption or after the input has grown stores each line once.
    """
    spark = lines.sparkSession
    deliveries = {
        name: list_partition_numbers(spark, f"{output}/{name}", "delivery")
        for name in ("accepted", "quarantine")
    }
    if paths := [
        f"{output}/{name}/delivery={number}"
        for name, numbers in deliveries.items()
        for number in numbers
    ]:
        # Anti-join on IDs only. Materializing the result lets Spark broadcast it when there are few new IDs.
        new_ids_df = lines.select("line_id").join(
            spark.read.parquet(*paths).select("line_id"), "line_id", "anti"
        )
        lines = lines.join(materialize(new_ids_df), "line_id", "semi")
    next_delivery = 1 + max(chain(*deliveries.values()), default=-1)

    # Null out the raw text of accepted lines before caching: it is half of each row and is no longer needed.
    pruned_df = parse(lines).withColumn(
        "line_text", F.when(F.col("status") != ACCEPTED, F.col("line_text"))
    )
    with cached(pruned_df) as parsed_df:
        tables = route_lines(parsed_df, columns)
        for name, df in tables.items():
            if not deliveries[name] or not df.isEmpty():
                write_table(df, f"{output}/{name}/delivery={next_delivery}")
    return (
        spark.read.schema(tables["accepted"].schema)
        .parquet(f"{output}/accepted")
        .drop("delivery")
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return each header field's ``position``, ``column_name``, narrowest ``data_type`` and ``n_values``.

    The header is the first line of the first file. Inference uses all data lines with the same field
    count, ignoring repeated headers. The result is empty if the header is missing or malformed.
    """
    spark = lines.sparkSession
    text = F.col("line_text")
    header_df = lines.filter(F.col("line_no") == 1).orderBy("line_id").limit(1)
    header = header_df.select(text, split_fields(text).alias("names")).first()
    if header is None or header.names is None:
        return create_local_df(
            spark,
            [],
            "position int, column_name string, data_type string, n_values bigint",
        )
    column_names = [
        name.replace('""', '"') or f"_c{position}"
        for position, name in enumerate(header.names)
    ]

    records_df = lines.filter((F.col("line_no") != 1) & (text != header.line_text))
    fields, field = F.col("fields"), F.col("field")
    values_df = (
        records_df.select(split_fields(text).alias("fields"))
        .select(
            F.posexplode(F.when(F.size(fields) == len(column_names), fields)).alias(
                "position", "field"
            )
        )
        .filter(field != "")
    )
    narrowest_type_rank = F.coalesce(
        *(
            F.when(parse_field(field, type_name).isNotNull(), rank)
            for rank, type_name in enumerate(FIELD_TYPES)
        )
    )
    type_stats_df = (
        values_df.select("position", narrowest_type_rank.alias("rank"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.min("rank").alias("narrowest"),
            F.max("rank").alias("widest"),
        )
    )
    # Numeric types widen to later numeric types, but a mix of numbers and dates falls back to string.
    are_compatible = (F.col("widest") < FIELD_TYPES.index("date")) | (
        F.col("widest") == F.col("narrowest")
    )
    return (
        create_local_df(
            spark, enumerate(column_names), "position int, column_name string"
        )
        .join(type_stats_df, "position", "left")
        .select(
            "position",
            "column_name",
            F.when(are_compatible, F.get(F.lit(list(FIELD_TYPES)), "widest"))
            .otherwise("string")
            .alias("data_type"),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
        )
    )
