"""DuckDB SQL fragments shared by the reference queries of several domains."""

from __future__ import annotations

from collections.abc import Mapping

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# Parses line_text into a list of fields, with empty fields as null. Evaluates to null for a malformed line.
CSV_FIELDS = f"""
    CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
        nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
    ] END
"""

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_POST_CAST_CHECKS = {"double": "isfinite({})", "date": "year({}) > 0"}


def try_cast_sql(field: str, data_type: str) -> str:
    """Build a SQL expression that casts a CSV field to ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return field
    cast_expr = f"try_cast({field} AS {data_type})"
    check_expr = _POST_CAST_CHECKS.get(data_type, "true").format(cast_expr)
    return f"CASE WHEN regexp_full_match({field}, '{_TYPE_PATTERNS[data_type]}') AND {check_expr} THEN {cast_expr} END"


def typed_lines_sql(table: str, types: Mapping[str, str]) -> str:
    """Build a query that parses a table of CSV lines, adding ``fields``, typed columns and ``n_bad_fields``."""
    field_exprs = {
        name: f"fields[{position}]" for position, name in enumerate(types, 1)
    }
    typed_columns = ", ".join(
        f"{try_cast_sql(field, types[name])} AS {name}"
        for name, field in field_exprs.items()
    )
    invalid_count_expr = " + ".join(
        f"({field} IS NOT NULL AND {name} IS NULL)::INT"
        for name, field in field_exprs.items()
    )
    fields_query = f"SELECT *, {CSV_FIELDS} AS fields FROM {table}"
    return f"SELECT *, {invalid_count_expr} AS n_bad_fields FROM (SELECT *, {typed_columns} FROM ({fields_query}))"


def rank_auc_sql(scores_query: str, group_by: str) -> str:
    """Build a query for class counts and rank-sum AUC per group, from a query with ``score`` and ``label``."""
    return f"""
        SELECT {group_by},
               count(*) FILTER (label = 1) AS n_positive,
               count(*) FILTER (label = 0) AS n_negative,
               (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM ({scores_query})
        )
        GROUP BY {group_by}
    """
