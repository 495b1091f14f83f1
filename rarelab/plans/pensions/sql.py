"""DuckDB reference queries for the pension jobs, run against views named after the source tables.

These queries use row-level joins, even where the jobs only need per-key counts.
"""

from rarelab.plans.pensions.schema import EXPORT_SCHEMA

# These lists are deliberately duplicated rather than imported, so that a bug in the jobs cannot propagate here.
PRIVATE = """
    client_row_id first_name second_name first_surname second_surname street house_no phone mobile email tax_code
    person_code social_no row_hash modified_by payroll_row_id account_no card_code offer_no pay_address
""".split()
CATEGORICAL_FEATURES = (
    "sex marital_status province pension_kind branch pay_method kinship".split()
)
NUMERIC_FEATURES = """
    household_no age_years dependents household_seq gross_amount deductions loan_balance index_factor months_unverified
    holder_eq_insured
""".split()
_KEY_CONDITIONS = {
    "key": "c.client_key = p.client_key",
    "client": "client_no = client_id",
    "policy": "policy_code = policy_id",
    "household": "household_no = household_seq",
    "scheme": "scheme_code = scheme_id",
}

_EXPORT_COLUMN_TYPES = dict(
    column_def.split() for column_def in EXPORT_SCHEMA.split(", ")
)
_FLAGS = """
    coalesce(holder_name = insured_name, false)::INT AS holder_eq_insured, (death_marker IS NOT NULL)::INT AS death
"""
_JOIN = "pension_payroll p LEFT JOIN pension_clients c"

LABELLED_COHORT_SQL = f"""
    SELECT payroll_row_id, client_row_id, p.client_key, client_no, policy_code, household_no, scheme_code,
           holder_name, sex, marital_status, province, pension_kind, c.branch, age_years, dependents, birth_date,
           entitled_on, closed_on, locality, client_note, c.status_ind, valid_from, valid_to, c.loaded_at,
           client_id, policy_id, household_seq, scheme_id, insured_name, processed_at, pay_method, kinship,
           gross_amount, deductions, loan_balance, index_factor, months_unverified, remarks, {_FLAGS}
    FROM {_JOIN} ON c.client_key = p.client_key
"""
_COHORT_CTE = f"WITH cohort AS MATERIALIZED ({LABELLED_COHORT_SQL})"

FOUR_KEY_COHORT_SQL = f"""
    SELECT payroll_row_id, client_row_id, p.client_key, policy_id, household_seq, scheme_id, holder_name, c.branch,
           {_FLAGS}
    FROM {_JOIN} ON c.client_key = p.client_key AND policy_code = policy_id
                AND household_no = household_seq AND scheme_code = scheme_id
"""

CLIENT_NUMBER_COHORT_SQL = f"""
    SELECT payroll_row_id, client_row_id, client_no, client_id, c.client_key, c.branch, {_FLAGS}
    FROM {_JOIN} ON client_no = client_id
"""

CLASS_SUBSETS_SQL = f"""
    {_COHORT_CTE}
    SELECT CASE death WHEN 1 THEN 'positive' ELSE 'negative' END AS subset,
           payroll_row_id, client_row_id, client_key, gross_amount, death
    FROM cohort
"""

COHORT_POSITIONS_SQL = f"""
    {_COHORT_CTE}
    SELECT payroll_row_id, client_row_id, client_key, death,
           row_number() OVER (ORDER BY client_key NULLS FIRST, payroll_row_id, client_row_id) - 1 AS position
    FROM cohort
"""

_EXPORT_PROJECTION = ", ".join(
    f"date_trunc('second', {name}) AS {name}" if data_type == "timestamp_ntz" else name
    for name, data_type in _EXPORT_COLUMN_TYPES.items()
)
EXPORTED_COHORT_SQL = f"{_COHORT_CTE} SELECT {_EXPORT_PROJECTION} FROM cohort"

COHORT_BY_LOAD_SQL = f"""
    SELECT payroll_row_id, client_row_id, p.client_key, holder_name, (death_marker IS NOT NULL)::INT AS death,
           CASE WHEN greatest(p.loaded_at, c.loaded_at) >= TIMESTAMP '2023-10-01' THEN 2 ELSE 1 END AS load_no
    FROM {_JOIN} ON c.client_key = p.client_key
"""

COLUMN_LINEAGE_SQL = f"""
    SELECT table_name, name AS column_name, cid::INT AS position,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                     ELSE lower(type) END AS data_type,
           CASE WHEN name = 'client_key' THEN 'join_key'
                WHEN table_name = 'pension_payroll' AND count(*) OVER (PARTITION BY name) > 1 THEN 'shadowed'
                WHEN name IN {PRIVATE} THEN 'private'
                WHEN name = 'death_marker' THEN 'label_source'
                ELSE 'kept' END AS fate
    FROM (
        SELECT 'pension_clients' AS table_name, * FROM pragma_table_info('pension_clients')
        UNION ALL SELECT 'pension_payroll', * FROM pragma_table_info('pension_payroll')
    )
"""

_JOIN_CONDITIONS = {
    **_KEY_CONDITIONS,
    "payroll": " AND ".join(
        _KEY_CONDITIONS[name] for name in ("key", "policy", "household", "scheme")
    ),
    "all": " AND ".join(_KEY_CONDITIONS.values()),
}
MATCHES_PER_RELATION_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS relation,
           count(*) FILTER (partners >= 1) AS n_matched,
           count(*) FILTER (partners >= 2) AS n_multiple,
           count(*) FILTER (partners = 0) AS n_unmatched,
           (coalesce(sum(partners), 0) + n_unmatched)::BIGINT AS n_joined_rows,
           (SELECT count(*) FROM pension_clients c ANTI JOIN pension_payroll p ON {condition}) AS n_unused_clients
    FROM (SELECT (SELECT count(*) FROM pension_clients c WHERE {condition}) AS partners FROM pension_payroll p)
    """ for name, condition in _JOIN_CONDITIONS.items())

ORPHANED_PAYROLL_SQL = """
    SELECT payroll_row_id, client_key, policy_id, processed_at,
           CASE WHEN client_key IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason,
           (death_marker IS NOT NULL)::INT AS death
    FROM pension_payroll ANTI JOIN pension_clients USING (client_key)
"""

NAME_MISMATCHES_SQL = f"""
    {_COHORT_CTE}
    SELECT client_key, policy_code, policy_id, household_no, household_seq, scheme_code, scheme_id,
           holder_name, insured_name, holder_eq_insured, death
    FROM cohort WHERE holder_eq_insured = 0
"""

DEATH_RATE_BY_NAME_MATCH_SQL = f"""
    {_COHORT_CTE}
    SELECT holder_eq_insured, count(*) AS n_rows, sum(death)::BIGINT AS n_positive, avg(death) AS death_rate,
           avg(death) / (SELECT nullif(avg(death), 0) FROM cohort) AS lift
    FROM cohort GROUP BY holder_eq_insured
"""

LABELS_PER_CLIENT_SQL = f"""
    {_COHORT_CTE}
    SELECT client_key, count(*) FILTER (death = 0) AS n_negative, count(*) FILTER (death = 1) AS n_positive,
           first_positive_at, count(*) FILTER (death = 0 AND processed_at > first_positive_at) AS n_negative_after
    FROM (
        SELECT *, min(processed_at) FILTER (death = 1) OVER (PARTITION BY client_key) AS first_positive_at FROM cohort
    )
    WHERE client_key IS NOT NULL GROUP BY client_key, first_positive_at
"""

CLASS_BALANCE_SQL = f"""
    {_COHORT_CTE},
    classes AS (
        SELECT death, count(payroll_row_id) AS n_rows, nullif(sum(n_rows) OVER (), 0) AS n_all
        FROM (SELECT unnest([0, 1]) AS death) LEFT JOIN cohort USING (death) GROUP BY death
    )
    SELECT death, n_rows, 100 * n_rows / n_all AS share_percent, (n_all - n_rows) / n_all AS keep_rate,
           n_rows * keep_rate AS expected_kept, n_all / nullif(2 * n_rows, 0) AS weight
    FROM classes
"""

_PROFILE_CTES = f"""
    {_COHORT_CTE},
    profile AS (
        SELECT unnest({list(_EXPORT_COLUMN_TYPES)}) AS feature,
               unnest([{", ".join(f"count({name})" for name in _EXPORT_COLUMN_TYPES)}]) AS n_present,
               count(*) AS n_rows
        FROM cohort
    )
"""
COMPLETENESS_SQL = f"""
    {_PROFILE_CTES}
    SELECT feature, n_rows - n_present AS n_null, n_present / nullif(n_rows, 0) AS present_fraction,
           (row_number() OVER (ORDER BY n_present, feature))::INT AS position
    FROM profile
"""

MOST_COMPLETE_COLUMNS_SQL = f"""
    {_PROFILE_CTES}
    SELECT feature, n_present / nullif(n_rows, 0) AS present_fraction,
           (row_number() OVER (ORDER BY n_present DESC, feature))::INT AS position
    FROM profile QUALIFY position <= 0.2 * count(*) OVER ()
"""

DENSE_COLUMNS_SQL = (
    f"{_PROFILE_CTES} SELECT * FROM profile WHERE 2 * n_present >= n_rows"
)

COMPLETENESS_BY_CLASS_SQL = _COHORT_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature,
           avg(({name} IS NOT NULL)::INT) FILTER (death = 1) AS present_positive,
           avg(({name} IS NOT NULL)::INT) FILTER (death = 0) AS present_negative,
           present_positive - present_negative AS gap
    FROM cohort
    """ for name in _EXPORT_COLUMN_TYPES if name != "death")

_CATEGORY_CODE_EXPRS = [
    f"dense_rank() OVER (ORDER BY n_{name} DESC, coalesce({name}, 'NONE')) - 1e0"
    for name in CATEGORICAL_FEATURES
]
_NUMERIC_FEATURE_EXPRS = [
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE ELSE 0 END"
    for name in NUMERIC_FEATURES
]
_FREQUENCY_EXPRS = [
    f"count(*) OVER (PARTITION BY coalesce({name}, 'NONE')) AS n_{name}"
    for name in CATEGORICAL_FEATURES
]
WEIGHTED_FEATURE_ARRAYS_SQL = f"""
    {_COHORT_CTE}
    SELECT payroll_row_id, client_row_id, [{", ".join(_CATEGORY_CODE_EXPRS + _NUMERIC_FEATURE_EXPRS)}] AS features, death AS label,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY death)) AS weight
    FROM (SELECT *, {", ".join(_FREQUENCY_EXPRS)} FROM cohort)
"""

PAYROLL_FEATURE_ARRAYS_SQL = """
    SELECT [household_seq::DOUBLE, gross_amount::DOUBLE, deductions::DOUBLE, index_factor, months_unverified::DOUBLE]
               AS features,
           (death_marker IS NOT NULL)::DOUBLE AS label
    FROM pension_payroll WHERE list_count(features) = 5 AND isfinite(index_factor)
"""

CHECKS_OF_MARKED_POLICIES_SQL = """
    SELECT * FROM pension_survival
    WHERE policy_id IN (SELECT policy_id FROM pension_payroll WHERE death_marker IS NOT NULL)
"""

CHECKS_WITH_CLIENTS_SQL = """
    SELECT s.client_key, client_no, policy_code, household_no, scheme_code, holder_name, sex, marital_status, province,
           pension_kind, branch, age_years, dependents, birth_date, entitled_on, closed_on, locality, client_note,
           status_ind, valid_from, valid_to, loaded_at, policy_id, checked_at, channel, outcome, next_due, remarks,
           coalesce(policy_code = policy_id, false)::INT AS policy_agrees
    FROM pension_survival s LEFT JOIN pension_clients c ON c.client_key = s.client_key
"""

MONTHLY_WINDOWS_SQL = """
    WITH paid AS (
        SELECT *, date_trunc('month', processed_at)::DATE AS month FROM pension_payroll
        WHERE client_key IS NOT NULL AND processed_at IS NOT NULL
    ), windows AS (
        SELECT client_key, month_start, count(*) AS n_rows, count(DISTINCT month)::INT AS n_months,
               sum(gross_amount)::DECIMAL(22,2) AS gross_total, max(months_unverified) AS max_unverified,
               count(death_marker) AS n_marked
        FROM (SELECT DISTINCT client_key, month AS month_start FROM paid) JOIN paid USING (client_key)
        WHERE datediff('month', month, month_start) BETWEEN 0 AND 2 GROUP BY client_key, month_start
    )
    SELECT *,
           (SELECT count(*) FROM pension_survival s WHERE s.client_key = w.client_key
               AND datediff('month', checked_at::DATE, month_start) BETWEEN 0 AND 2) AS n_checks,
           (SELECT bool_or(death_marker IS NOT NULL)::INT FROM paid p WHERE p.client_key = w.client_key
               AND datediff('month', month_start, month) = 1) AS death_next_month
    FROM windows w
"""
