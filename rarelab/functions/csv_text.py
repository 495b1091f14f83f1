"""Strict parsing of individual CSV lines.

``from_csv`` repairs malformed quoting, pads short lines and parses ``NaN`` or ``1,200`` as numbers.
Ingestion jobs need to detect such lines to quarantine them, so these expressions accept only:

* fields that contain no quotes, or are fully double-quoted with inner quotes escaped by doubling;
* integers made of an optional sign and ASCII digits, within the range of their type;
* finite doubles in decimal or scientific notation;
* valid dates in ``yyyy-MM-dd`` format.

Whitespace is not trimmed, and an empty field is null whether it is quoted or not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, which keeps matching linear and avoids stack overflows on very long lines.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_BARE = r'[^",]*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|{_BARE})'
_WHOLE_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_BEFORE_COMMA = rf'"?+((?<="){_INSIDE_QUOTES}|{_BARE})"?+,'

_INTEGER = r"\A[+-]?+[0-9]++\z"
_NUMERIC_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Supported field types, narrowest first.
FIELD_TYPES = (*_NUMERIC_PATTERNS, "string")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their outer quotes. Return null if the quoting is malformed."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_BEFORE_COMMA)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WHOLE_LINE), extracted_fields
    )


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field from :func:`split_fields` as one of ``FIELD_TYPES``. Return null if it is empty or invalid."""
    if data_type not in FIELD_TYPES:
        raise ValueError(
            f"CSV fields cannot be read as {data_type}; choose from {FIELD_TYPES}"
        )
    if data_type == "string":
        return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
    value = F.when(field.rlike(_NUMERIC_PATTERNS[data_type]), field.try_cast(data_type))
    if data_type == "double":
        # Values that overflow a double are parsed as infinity.
        return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))
    return value
