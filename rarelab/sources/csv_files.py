"""Read and write UTF-8 CSV files with headers, using a dialect that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rarelab.functions.columns import column
from rarelab.sources.folders import exists, publishing, touch

# Date and timestamp formats for all exported files.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Multiline CSV files cannot be split across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 500_000
# Empty marker file that tells readers the directory contains multiline records.
MULTILINE_MARKER = "_MULTILINE"

MALFORMED_COLUMN = "_malformed"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FORMATS = {
    "lineSep": "\n",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def _write(df: DataFrame, path: str, rows_per_file: int) -> None:
    row_text = F.concat_ws(
        "", *(column(name) for name, data_type in df.dtypes if data_type == "string")
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias("n_broken"),
    )
    with publishing(df.sparkSession, path) as staging_path:
        observed_df.write.options(
            **_DIALECT, **_EXPORT_FORMATS, maxRecordsPerFile=rows_per_file
        ).csv(staging_path)
        if observation.get["n_broken"]:
            touch(df.sparkSession, f"{staging_path}/{MULTILINE_MARKER}")


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write a directory of CSV files with headers, failing if it already exists.

    Nulls are written as empty fields and empty strings as ``""``. Timestamps are truncated to seconds.
    With ``single_file``, one task writes all rows, so use it only for data that fits on one machine.
    """
    if single_file:
        _write(df.repartition(1), path, rows_per_file=0)
    else:
        _write(df, path, ROWS_PER_FILE)


def write_report(report_df: DataFrame, path: str, order_by: str) -> None:
    """Write a small report (about one row per feature) as one sorted CSV file, with the sort column first."""
    reordered_df = report_df.select(order_by, *report_df.drop(order_by).columns)
    _write(
        reordered_df.coalesce(1).sortWithinPartitions(order_by), path, rows_per_file=0
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: str | StructType | None = None,
    *,
    rename: Mapping[str, str] | None = None,
    multiline: bool = False,
    flag_malformed: bool = False,
) -> DataFrame:
    """Read CSV files, taking column names from the header and applying the optional ``rename`` mapping.

    Columns listed in ``types`` use the declared type, which preserves leading zeros as in ``'007'``;
    invalid values become null. Other column types are inferred in an extra pass over the files.
    Hyphens in the header become underscores, and unnamed columns become ``_c<position>``.
    Reading fails if the files' headers differ.

    ``flag_malformed`` adds ``MALFORMED_COLUMN``, which is true for records with the wrong number of
    fields or an invalid value in a referenced column. Training sets count and exclude these rows.

    Large files are split across tasks unless quoted fields may contain line breaks. :func:`write_csv` adds
    a marker file to such directories; for multiline files from other sources, set ``multiline``.
    """
    declared_types = {
        f.name: f.dataType
        for f in (StructType.fromDDL(types) if isinstance(types, str) else types or [])
    }
    # Spark reads "" as null unless nullValue is another string, so use a sentinel that appears in no file.
    options = {**_DIALECT, "nullValue": uuid.uuid4().hex}
    if exists(spark, f"{path}/{MULTILINE_MARKER}"):
        options |= {"multiLine": True, "lineSep": _EXPORT_FORMATS["lineSep"]}
    elif multiline:
        options |= {"multiLine": True, "lineSep": _detect_line_separator(spark, path)}

    source_schema = spark.read.csv(path, **options).schema
    column_names = [
        (rename or {}).get(name, name.replace("-", "_")) for name in source_schema.names
    ]
    if not set(column_names) <= set(declared_types):
        source_schema = spark.read.csv(path, inferSchema=True, **options).schema
    header = _read_raw_header(spark, path, source_schema, options)
    # Spark can only validate each file's header against the schema if the column names are unique.
    has_unique_names = len({name.lower() for name in header}) == len(header)
    if not has_unique_names:
        _require_matching_headers(spark, path)
    data_types = (
        declared_types.get(name, field.dataType)
        for name, field in zip(column_names, source_schema)
    )
    schema = StructType(
        list(
            map(
                StructField,
                header if has_unique_names else source_schema.names,
                data_types,
            )
        )
    )
    reader = spark.read.options(**options, enforceSchema=not has_unique_names)
    if not flag_malformed:
        return reader.csv(path, schema).toDF(*column_names)
    reader = reader.options(
        columnNameOfCorruptRecord=MALFORMED_COLUMN, columnPruning=False
    )
    parsed_df = reader.csv(path, schema.add(MALFORMED_COLUMN, "string")).toDF(
        *column_names, MALFORMED_COLUMN
    )
    return parsed_df.withColumn(MALFORMED_COLUMN, F.col(MALFORMED_COLUMN).isNotNull())


def get_malformed_flag_columns(df: DataFrame) -> list[str]:
    """Return ``[MALFORMED_COLUMN]`` if present, else an empty list, so a ``select`` can preserve the flag."""
    return [name for name in df.columns if name == MALFORMED_COLUMN]


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _read_raw_header(
    spark: SparkSession,
    path: str,
    source_schema: StructType,
    options: Mapping[str, object],
) -> list[str]:
    """Return the parsed header fields before Spark renames blank and duplicate names by position."""
    if not any(
        name.endswith(str(position))
        for position, name in enumerate(source_schema.names)
    ):
        return source_schema.names
    string_schema = StructType(
        [StructField(name, StringType()) for name in source_schema.names]
    )
    fields = spark.read.csv(path, string_schema, **{**options, "header": False}).first()
    return [options["nullValue"] if field is None else field for field in fields]


def _require_matching_headers(spark: SparkSession, path: str) -> None:
    lines_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    indexed_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = (
        indexed_df.groupBy("file_path")
        .agg(F.min_by("value", "place"))
        .drop("file_path")
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"a CSV header does not conform to the others in {path}: {[text for (text,) in headers]}"
        )
