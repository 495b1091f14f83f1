"""DuckDB batch queries defining each streaming job's expected output once all input has been processed."""

from rarelab.plans.claims.sql import CATEGORY_VALUES, IS_BEFORE_CUTOFF
from rarelab.plans.payments.sql import (
    ACCEPTED_PAYMENTS_SQL,
    CLASS_COUNTS,
    VALIDATED_LINES,
    SCORED_PAYMENTS_SQL,
)
from rarelab.plans.pensions.sql import LABELLED_COHORT_SQL

LINE_OUTCOMES_SQL = f"""
    SELECT * FROM (SELECT line_id, status FROM {VALIDATED_LINES} WHERE status <> 'skipped')
    LEFT JOIN ({ACCEPTED_PAYMENTS_SQL}) USING (line_id)
"""

FRAUD_ALERTS_SQL = f"SELECT * EXCLUDE (margin, prediction) FROM ({SCORED_PAYMENTS_SQL}) WHERE probability > 0.5"

CLASSES_PER_HOUR_SQL = f"SELECT step, {CLASS_COUNTS} FROM payments GROUP BY step"

DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

UNSEEN_CATEGORIES_SQL = f"""
    SELECT feature, category, count(*) AS n_rows, min(incident_date) AS first_incident
    FROM {CATEGORY_VALUES} GROUP BY feature, category HAVING NOT bool_or({IS_BEFORE_CUTOFF})
"""

LABELLED_PAYROLL_SQL = f"""
    SELECT payroll_row_id, client_row_id, client_key, insured_name, processed_at, holder_name, branch,
           holder_eq_insured, death
    FROM ({LABELLED_COHORT_SQL})
"""

MONTHLY_COMPLETENESS_SQL = """
    SELECT month_start, feature, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_null,
           (n_rows - n_null) / n_rows AS present_fraction
    FROM (
        UNPIVOT (SELECT date_trunc('month', processed_at)::DATE AS month_start, COLUMNS(*) IS NULL FROM pension_payroll)
        ON COLUMNS(* EXCLUDE (month_start)) INTO NAME feature VALUE is_missing
    )
    GROUP BY month_start, feature
"""
