"""Tests for CSV write/read round trips and strict parsing of ingested lines."""

import datetime
import itertools
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rarelab.functions.csv_text import parse_field, split_fields
from rarelab.operators.ingest import infer_schema
from rarelab.plans.deliveries import read_numbered_lines
from rarelab.runtime import session_settings
from rarelab.sources.csv_files import MALFORMED_COLUMN, read_csv, write_csv
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows, read_csv_records


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]


def reference_split_line(line):
    """Split a CSV line into fields with a state machine. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "bare" if state in ("start", "bare") else "quoted"
    return None if state == "quoted" else [field or None for field in fields]


def test_split_fields_matches_reference_on_short_and_long_lines(spark):
    lines = [
        *generate_all_strings('a,"\n', 7),
        '"' + 'x"",' * 50_000 + '",',
        '"a",' * 20_000,
    ]
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    fields = F.transform(
        split_fields(F.col("line")), lambda field: parse_field(field, "string")
    )
    assert dict(df.select("line", fields).collect()) == {
        line: reference_split_line(line) for line in lines
    }


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        ("int", {"007": 7, "+5": 5, "0" * 30: 0}, ["1.0", " 1", "1\n", "٣", "-"]),
        ("int", {"-2147483648": -(2**31)}, ["2147483648"]),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3", "1L"]),
        (
            "double",
            {"3.125E7": 3.125e7, "-.5": -0.5, "5.": 5.0},
            ["1,200", "1d", ".", "1e"],
        ),
        ("double", {"1e308": 1e308}, ["NaN", "Infinity", "1e999", "-1e999"]),
        (
            "date",
            {"2024-02-29": datetime.date(2024, 2, 29)},
            ["2023-02-29", "2023-1-1", "2023", "2023-01-01T00"],
        ),
    ],
)
def test_parse_field_accepts_only_strictly_valid_values(
    spark, data_type, fitting, unfit
):
    df = create_local_df(
        spark, [(text,) for text in [*fitting, *unfit, ""]], "text string"
    )
    parsed = dict(df.select("text", parse_field(F.col("text"), data_type)).collect())
    assert parsed == {**fitting, **dict.fromkeys([*unfit, ""])}


def make_lines_df(spark, lines):
    rows = [
        (line_no, "made.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "line_id bigint, file_name string, line_no bigint, line_text string",
    )


def test_infer_schema_picks_narrowest_compatible_type(spark):
    header = 'i,b,d,day,"mi""x",'
    lines = [
        header,
        "007,1,1,2023-01-01,1,",
        '-1,3000000000,1e3,"",2023-01-01,',
        header,
        "too,short",
        'x,x,x,x,x",',
    ]
    assert sorted(infer_schema(make_lines_df(spark, lines)).collect()) == [
        (0, "i", "int", 2),
        (1, "b", "bigint", 2),
        (2, "d", "double", 2),
        (3, "day", "date", 1),
        (4, 'mi"x', "string", 2),
        (5, "_c5", "string", 0),
    ]
    assert infer_schema(make_lines_df(spark, ['a,"b', "1,2"])).collect() == []


def test_arbitrary_strings_round_trip(spark, output):
    texts = [
        None,
        "null",
        "NaN",
        "😀",
        "é",
        "\ufeffx",
        "\u2028",
        "x" * 100_000,
        *generate_all_strings('a,"\\\n\r #\t\0', 3),
    ]
    df = create_local_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    write_csv(df, output)
    assert_same_rows(read_csv(spark, output, df.schema).collect(), df.collect())


def test_round_trip_preserves_values_and_truncates_timestamps_without_timezone_shift(
    spark, output
):
    schema = "id string, x double, money decimal(12,2), day date, moment timestamp_ntz"
    # This timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    dst_gap_ts = datetime.datetime(2023, 3, 12, 2, 30, 59, 999_999)
    pre_gregorian_ts = datetime.datetime(1500, 3, 1, 23, 59, 59, 500_000)
    rows = [
        ("007", 0.1 + 0.2, Decimal("-0.10"), pre_gregorian_ts.date(), dst_gap_ts),
        ("1e3", math.nan, None, None, pre_gregorian_ts),
        (None, -math.inf, Decimal("9999999999.99"), datetime.date.max, None),
        (None, None, None, None, None),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_csv(create_local_df(spark, rows, schema), output, single_file=True)
        actual = read_csv(spark, output, schema, multiline=True).collect()
    assert len(read_csv_records(output)) == 1
    assert_same_rows(
        actual,
        [(*row[:-1], row[-1] and row[-1].replace(microsecond=0)) for row in rows],
    )


def test_write_csv_does_not_overwrite_existing_directory(spark, output):
    write_csv(spark.range(3), output)
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), output)
    assert read_csv(spark, output).count() == 3


def test_read_csv_infers_undeclared_columns_and_normalizes_headers(spark, tmp_path):
    (tmp_path / "made.csv").write_text("zip,capital-gains,amount,\n007,5,1.5E3,\n")
    df = read_csv(spark, str(tmp_path), "zip string")
    assert df.dtypes == [
        ("zip", "string"),
        ("capital_gains", "int"),
        ("amount", "double"),
        ("_c3", "string"),
    ]
    assert df.collect() == [("007", 5, 1500.0, None)]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("unnamed", ["", ",", ",,"])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, unnamed, multiline):
    for name in ("one", "two"):
        (tmp_path / f"{name}.csv").write_text(f"a,b{unnamed}\n1,2{unnamed}\n")
    assert [
        row[:2] for row in read_csv(spark, str(tmp_path), multiline=multiline).collect()
    ] == [(1, 2)] * 2
    (tmp_path / "other.csv").write_text(f"b,a{unnamed}\n2,1{unnamed}\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int", multiline=multiline).select(
            "a"
        ).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_flags_wrong_field_counts_and_invalid_values(
    spark, tmp_path, multiline
):
    # The malformed records are synthetic test data.
    (tmp_path / "made.csv").write_bytes(
        b"a,b,c\r\n1,,x\r\n2,two,x\r\n3,3\r\n4,4,x,x\r\n5,5,\r\n"
    )
    df = read_csv(
        spark,
        str(tmp_path),
        "a int, b int, c string",
        multiline=multiline,
        flag_malformed=True,
    )
    assert [row.a for row in df.drop("c").collect() if row[MALFORMED_COLUMN]] == [
        2,
        3,
        4,
    ]


def test_large_file_without_multiline_fields_is_split_across_partitions(spark, output):
    write_csv(
        spark.range(5000).selectExpr("id", "'text' AS note"), output, single_file=True
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8kB"}):
        partition_sizes = (
            read_csv(spark, output).groupBy(F.spark_partition_id()).count().collect()
        )
    assert len(partition_sizes) > 3 and sum(size for _, size in partition_sizes) == 5000


def test_lines_are_numbered_per_file_across_partitions(spark, tmp_path):
    files = {
        "large.csv": [f"line {n}" if n % 7 else "" for n in range(1500)],
        "small.csv": ["same", "same"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2kB"}):
        numbered_lines = sorted(
            read_numbered_lines(spark, str(tmp_path), first_id=10).collect()
        )
    assert [row.line_id for row in numbered_lines] == list(range(10, 1512))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert [
        (row.file_name.rsplit("/")[-1], row.line_no, row.line_text)
        for row in numbered_lines
    ] == expected
