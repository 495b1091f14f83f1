"""DuckDB reference queries for the claims jobs, run against views named after the tables."""

from rarelab.plans.claims.schema import COLUMN_TYPES
from rarelab.plans.sql import CSV_FIELDS, try_cast_sql, typed_lines_sql

# Hard-coded so that a bug in the jobs' feature inference is not reproduced in the reference queries.
CATEGORICAL_FEATURES = """
    policy_state policy_csl insured_sex insured_education_level insured_occupation insured_hobbies insured_relationship
    incident_type collision_type incident_severity authorities_contacted incident_state incident_city property_damage
    police_report_available auto_make auto_model
""".split()
NUMERIC_FEATURES = """
    months_as_customer age policy_deductable policy_annual_premium umbrella_limit capital_gains capital_loss
    incident_hour_of_the_day number_of_vehicles_involved bodily_injuries witnesses total_claim_amount injury_claim
    property_claim vehicle_claim auto_year
""".split()

HAS_VALID_LABEL = "fraud_reported IN ('Y', 'N')"
IS_BEFORE_CUTOFF = "coalesce(incident_date < DATE '2023-10-01', false)"

CATEGORY_VALUES = f"""(
    SELECT incident_date, fraud_reported,
           unnest({CATEGORICAL_FEATURES}) AS feature,
           unnest([{", ".join(f"coalesce({name}, 'NONE')" for name in CATEGORICAL_FEATURES)}]) AS category
    FROM claims
)"""


def _category_dictionary_sql(condition: str) -> str:
    return f"""
        SELECT feature, category, count(*) AS n_rows,
               (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category) - 1)::INT AS code
        FROM {CATEGORY_VALUES} WHERE {condition} GROUP BY feature, category
    """


def encoded_claims_sql(fit_condition: str) -> str:
    """Build a subquery for all claims with ``codes``, ``n_unseen``, ``features`` and ``label``.

    The category encoding is fitted on the claims that match ``fit_condition``.
    """
    category_lists = ", ".join(
        f"coalesce(list(category ORDER BY code) FILTER (feature = '{name}'), [])"
        for name in CATEGORICAL_FEATURES
    )
    positions = ", ".join(
        f"list_position(known[{n}], coalesce({name}, 'NONE'))"
        for n, name in enumerate(CATEGORICAL_FEATURES, 1)
    )
    codes = ", ".join(
        f"coalesce(places[{n}] - 1, len(known[{n}]))::INT"
        for n in range(1, len(CATEGORICAL_FEATURES) + 1)
    )
    numeric_values = ", ".join(
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE ELSE 0 END"
        for name in NUMERIC_FEATURES
    )
    return f"""(
        SELECT *, [{positions}] AS places, [{codes}] AS codes, (len(places) - list_count(places))::INT AS n_unseen,
               codes::DOUBLE[] || [{numeric_values}] AS features, (fraud_reported = 'Y')::INT AS label
        FROM (SELECT *, (SELECT [{category_lists}] FROM ({_category_dictionary_sql(fit_condition)})) AS known FROM claims)
    )"""


LOADED_CLAIMS_SQL = f"""
    SELECT line_id, {", ".join(COLUMN_TYPES)}, n_bad_fields FROM ({typed_lines_sql("claim_lines", COLUMN_TYPES)})
    WHERE line_no <> 1 AND NOT starts_with(line_text, 'policy_number,') AND len(fields) = 40
"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({try_cast_sql('value', data_type)}) = count(value) THEN '{data_type}'"
    for data_type in ("int", "bigint", "double", "date")
)
INFERRED_COLUMNS_SQL = f"""
    WITH lines AS (SELECT *, {CSV_FIELDS} AS fields FROM claim_lines),
    header AS (SELECT * FROM lines WHERE line_no = 1 ORDER BY line_id LIMIT 1),
    headings AS (SELECT generate_subscripts(fields, 1) - 1 AS place, unnest(fields) AS heading FROM header),
    cells AS (
        SELECT generate_subscripts(fields, 1) - 1 AS place, unnest(fields) AS value FROM lines
        WHERE line_no <> 1 AND line_text <> (SELECT line_text FROM header)
          AND len(fields) = (SELECT len(fields) FROM header)
    )
    SELECT place::INT AS position, coalesce(heading, '_c' || place) AS column_name,
           CASE WHEN count(value) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS data_type,
           count(value) AS n_values
    FROM headings LEFT JOIN cells USING (place) GROUP BY place, heading
"""

FILLED_CLAIMS_SQL = f"""
    SELECT * EXCLUDE (_c39) REPLACE (
        policy_bind_date::VARCHAR AS policy_bind_date,
        incident_date::VARCHAR AS incident_date,
        {", ".join(f"coalesce({name}, 'NONE') AS {name}" for name in CATEGORICAL_FEATURES)},
        {", ".join(f"CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END AS {name}" for name in NUMERIC_FEATURES)}
    ) FROM claims
"""

COLUMN_ROLES_SQL = f"""
    WITH roles AS (
        SELECT name AS column_name, cid,
               CASE WHEN name = 'fraud_reported' THEN 'label'
                    WHEN name NOT IN {CATEGORICAL_FEATURES + NUMERIC_FEATURES} THEN 'excluded'
                    WHEN type = 'VARCHAR' THEN 'categorical'
                    ELSE 'numeric' END AS role,
               role IN ('categorical', 'numeric') AS is_feature
        FROM pragma_table_info('claims')
    )
    SELECT column_name, role,
           (CASE WHEN is_feature THEN row_number() OVER (PARTITION BY is_feature ORDER BY role, cid) - 1 END)::INT
               AS slot,
           column_name || CASE role WHEN 'categorical' THEN 'Index' WHEN 'numeric' THEN '' END AS encoded_name
    FROM roles
"""

CATEGORY_CODES_SQL = _category_dictionary_sql("true")

LABEL_CODES_SQL = """
    SELECT coalesce(fraud_reported, 'NONE') AS label_text, count(*) AS n_rows,
           (row_number() OVER (ORDER BY n_rows DESC, label_text) - 1)::INT AS label
    FROM claims GROUP BY label_text
"""

NEWER_CLAIM_CODES_SQL = f"""
    SELECT policy_number, incident_date, codes, n_unseen FROM {encoded_claims_sql(IS_BEFORE_CUTOFF)} WHERE NOT {IS_BEFORE_CUTOFF}
"""

FEATURE_ARRAYS_SQL = f"SELECT policy_number, features, label FROM {encoded_claims_sql(HAS_VALID_LABEL)} WHERE {HAS_VALID_LABEL}"

_BAYES_CTES = f"""
    WITH usable AS MATERIALIZED (SELECT *, row_number() OVER () AS claim FROM {encoded_claims_sql(HAS_VALID_LABEL)} WHERE {HAS_VALID_LABEL}),
    cells AS (SELECT claim, label, unnest({CATEGORICAL_FEATURES + NUMERIC_FEATURES}) AS feature, unnest(features) AS value FROM usable),
    sums AS (
        SELECT label, feature, count(*) AS n_rows, sum(value) AS total FROM cells
        WHERE feature NOT IN (SELECT feature FROM cells WHERE value < 0)
          AND (SELECT count(DISTINCT label) FROM usable) = 2
        GROUP BY label, feature
    ),
    parameters AS (
        SELECT label, feature,
               ln((n_rows + 1) / sum(n_rows + 1) OVER (PARTITION BY feature)) AS log_prior,
               ln((total + 1) / sum(total + 1) OVER (PARTITION BY label)) AS log_theta
        FROM sums
    )
"""
BAYES_PARAMETERS_SQL = f"{_BAYES_CTES} SELECT * FROM parameters"

BAYES_SCORES_SQL = f"""
    {_BAYES_CTES},
    ratios AS (
        SELECT feature, sum((2 * label - 1) * log_prior) AS prior, sum((2 * label - 1) * log_theta) AS theta
        FROM parameters GROUP BY feature
    ),
    odds AS (
        SELECT claim, any_value(prior) + sum(value * theta) AS log_odds
        FROM cells JOIN ratios USING (feature) GROUP BY claim
    )
    SELECT policy_number, incident_date, label, log_odds, (log_odds > ln(10))::INT AS prediction
    FROM usable JOIN odds USING (claim)
"""

_TOP_TWO_LABELS = """(
    SELECT list(fraud_reported ORDER BY n_rows DESC, fraud_reported)[:2]
    FROM (SELECT fraud_reported, count(*) AS n_rows FROM claims WHERE fraud_reported IS NOT NULL GROUP BY ALL)
)"""
_HAS_TOP_TWO_LABEL = f"list_contains({_TOP_TWO_LABELS}, fraud_reported)"
MINORITY_FEATURE_ARRAYS_SQL = f"""
    SELECT policy_number, features, list_position({_TOP_TWO_LABELS}, fraud_reported) - 1 AS label,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY fraud_reported)) AS weight
    FROM {encoded_claims_sql(_HAS_TOP_TWO_LABEL)} WHERE {_HAS_TOP_TWO_LABEL}
"""

FRAUD_RATE_PER_CATEGORY_SQL = f"""
    SELECT feature, category, count(*) AS n_rows, count(*) FILTER (fraud_reported = 'Y') AS n_positive,
           n_positive / n_rows AS fraud_rate
    FROM {CATEGORY_VALUES} WHERE {HAS_VALID_LABEL} GROUP BY feature, category
"""
