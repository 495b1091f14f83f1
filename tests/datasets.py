"""Test dataset variants: with edge cases, without positive labels, and split across multiple files."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "payments",
    "payment_lines",
    "claims",
    "claim_lines",
    "pension_clients",
    "pension_payroll",
    "pension_survival",
    "policyholders",
)
KEYLESS_TABLES = ("payments", "claims")

# All of these malformed values are synthetic test data.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NONE",
    "null",
    "007",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "é",
    "é",
    "😀",
]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        "007",
        "+5",
        "-0",
        " 1",
        "1 ",
        "1.",
        ".5",
        "3.125E7",
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "٣",
        "2023-02-30",
        "2023-1-1",
        "0000-01-01",
        "2024-02-29",
    ),
    *('"1,200"', '"a ""b"""', 'a"b', '"a"b', '"open', "x,y"),
]
EDGE_CASE_DOUBLES = [math.nan, math.inf, -math.inf, 0.0, -0.0, -12.5]
HOT_KEY_COLUMNS = {
    "payments": "name_dest",
    "claims": "policy_number",
    "pension_clients": "client_key",
    "pension_payroll": "client_key",
    "pension_survival": "policy_id",
    "policyholders": "policy_number",
}


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Add a Parquet part file to a table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(part_path)


def derive_dataset(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], list[dict]]
) -> str:
    """Write a transformed copy of every table, each split into two files."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = transform(name, table)
        for start in (0, 1):
            add_file(
                target_dir, name, pa.Table.from_pylist(rows[start::2], table.schema)
            )
    return str(target_dir)


def without_positives(name: str, table: pa.Table) -> list[dict]:
    return [
        row
        for row in table.to_pylist()
        if row.get("is_fraud") != 1
        and row.get("fraud_reported") != "Y"
        and row.get("death_marker") is None
    ]


def with_odd_rows(name: str, table: pa.Table) -> list[dict]:
    """Inject nulls, edge-case values, a hot key on about a third of the rows, and duplicates, then shuffle."""
    rng, rows = random.Random(name), table.to_pylist()
    if name.endswith("_lines"):
        return rows + _corrupt_lines(rows, rng)

    key_column = HOT_KEY_COLUMNS[name]
    hot_key = 7 if key_column == "client_key" else rows[0][key_column]
    for row in rows:
        for field in list(table.schema)[name not in KEYLESS_TABLES :]:
            if rng.random() < 0.04:
                edge_cases = {
                    pa.string(): EDGE_CASE_STRINGS,
                    pa.float64(): EDGE_CASE_DOUBLES,
                }.get(field.type, [None])
                row[field.name] = rng.choice([None, rng.choice(edge_cases)])
        if rng.random() < 1 / 3:
            row[key_column] = hot_key
    if name in KEYLESS_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _corrupt_lines(lines: list[dict], rng: random.Random) -> list[dict]:
    corrupted = []
    for index, edge_case in enumerate(EDGE_CASE_FIELDS * 6):
        fields = rng.choice(lines)["line_text"].split(",")
        fields[rng.randrange(min(len(fields), 11))] = edge_case
        corrupted.append(
            {
                "line_id": 2**40 + index,
                "file_name": "odd.csv",
                "line_no": index + 2,
                "line_text": ",".join(fields),
            }
        )
    return corrupted
