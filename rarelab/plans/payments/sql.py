"""Expected results of the payment jobs, as DuckDB SQL over views named after the source tables."""

from rarelab.plans.payments.schema import COLUMN_TYPES
from rarelab.plans.sql import rank_auc_sql, typed_lines_sql

COLUMNS = ", ".join(COLUMN_TYPES)
# Hardcoded rather than imported from the jobs, so that a bug there cannot carry over to the expected results.
FEATURES = "step amount old_balance_orig new_balance_orig old_balance_dest new_balance_dest is_flagged_fraud".split()

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN line_no = 1 OR line_text = '' THEN 'skipped'
                   WHEN len(fields) IS DISTINCT FROM 11 THEN 'bad_shape'
                   WHEN n_bad_fields > 0 THEN 'bad_value'
                   ELSE 'accepted' END AS status
    FROM ({typed_lines_sql("payment_lines", COLUMN_TYPES)})
)"""

_SCORABLE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
_WITH_MARGIN = f"""(
    SELECT *, CASE WHEN {_SCORABLE} THEN
        -4.4e0 + 1.31e-3 * step + 1.79e-6 * amount + 2.41e-7 * old_balance_orig - 2.23e-7 * new_balance_orig
        - 3.1e-8 * old_balance_dest - 4.7e-8 * new_balance_dest + 2.3e0 * is_flagged_fraud END AS margin
    FROM payments
)"""
_DAY = "floor((step::BIGINT - 1) / 24)::INT"
_LABELLED_SCORES = f"""
    SELECT 'areaUnderROC' AS metric, {_DAY} AS day_no, margin AS score, is_fraud AS label
    FROM {_WITH_MARGIN} WHERE is_fraud IN (0, 1) AND margin IS NOT NULL
"""

CLASS_COUNTS = """
    count(*) AS n_rows,
    count(*) FILTER (is_fraud = 1) AS n_positive,
    count(*) FILTER (is_fraud = 0) AS n_negative,
    count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS n_unlabelled,
    100 * n_positive / nullif(n_positive + n_negative, 0) AS positive_percent
"""

ACCEPTED_PAYMENTS_SQL = (
    f"SELECT line_id, {COLUMNS} FROM {VALIDATED_LINES} WHERE status = 'accepted'"
)

LINES_PER_FILE_SQL = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'skipped') AS n_skipped,
           count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
           count(*) FILTER (status = 'bad_value') AS n_bad_value,
           count(*) FILTER (status = 'accepted') AS n_accepted,
           count(*) FILTER (status = 'accepted' AND is_fraud = 1) AS n_positive
    FROM {VALIDATED_LINES} GROUP BY file_name
"""

HISTORY_AND_DELIVERY_SQL = f"""
    SELECT *, 0 AS g_id FROM payments UNION ALL SELECT {COLUMNS}, 1 FROM ({ACCEPTED_PAYMENTS_SQL})
"""

COPIES_PER_PAYMENT_SQL = "SELECT *, count(*) AS n_copies FROM payments GROUP BY ALL"

WEIGHTED_PAYMENTS_SQL = """
    SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS weight
    FROM payments WHERE is_fraud IN (0, 1)
"""

FEATURE_ARRAYS_SQL = f"""
    SELECT [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS features, is_fraud AS label
    FROM payments WHERE is_fraud IN (0, 1) AND {_SCORABLE}
"""

CLASSES_PER_PAYEE_SQL = f"""
    SELECT *, n_positive / nullif(sum(n_positive) OVER (), 0) AS share_of_positives
    FROM (SELECT name_dest, {CLASS_COUNTS} FROM payments GROUP BY name_dest)
"""

SCORED_PAYMENTS_SQL = f"""
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::INT AS prediction FROM {_WITH_MARGIN}
"""

TOP_RISK_PER_DAY_SQL = f"""
    SELECT {_DAY} AS day_no,
           (row_number() OVER (
               PARTITION BY day_no ORDER BY margin DESC, name_orig NULLS LAST, name_dest NULLS LAST, step, amount
           ))::INT AS position,
           step, name_orig, name_dest, amount, margin
    FROM {_WITH_MARGIN} WHERE margin IS NOT NULL QUALIFY position <= 20
"""

MODEL_AUC_SQL = f"""
    SELECT metric, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc
    FROM (SELECT 'areaUnderROC' AS metric) LEFT JOIN ({rank_auc_sql(_LABELLED_SCORES, "metric")}) USING (metric)
"""

DAILY_QUALITY_SQL = f"""
    SELECT day_no,
           count(*) FILTER (score > 0 AND label = 1) AS true_positives,
           count(*) FILTER (score > 0 AND label = 0) AS false_positives,
           count(*) FILTER (score <= 0 AND label = 1) AS false_negatives,
           count(*) FILTER (score <= 0 AND label = 0) AS true_negatives,
           any_value(auc) AS auc
    FROM ({_LABELLED_SCORES}) JOIN ({rank_auc_sql(_LABELLED_SCORES, "day_no")}) USING (day_no) GROUP BY day_no
"""

AMOUNT_ROC_CURVE_SQL = """
    SELECT threshold,
           (sum(positives) OVER (ORDER BY threshold DESC))::BIGINT AS true_positives,
           (sum(negatives) OVER (ORDER BY threshold DESC))::BIGINT AS false_positives,
           true_positives / nullif(sum(positives) OVER (), 0) AS tpr,
           false_positives / nullif(sum(negatives) OVER (), 0) AS fpr
    FROM (
        SELECT amount + 0 AS threshold, sum(is_fraud) AS positives, sum(1 - is_fraud) AS negatives
        FROM payments WHERE is_fraud IN (0, 1) AND isfinite(amount) GROUP BY threshold
    )
"""

_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::DOUBLE AS score, is_fraud AS label FROM payments "
    f"WHERE is_fraud IN (0, 1) AND isfinite({name}::DOUBLE)"
    for name in FEATURES
)
AUC_PER_FEATURE_SQL = f"""
    SELECT feature, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc
    FROM (SELECT unnest({list(FEATURES)}) AS feature)
    LEFT JOIN ({rank_auc_sql(_FEATURE_VALUES, "feature")}) USING (feature)
"""

THRESHOLD_PER_BUDGET_SQL = f"""
    WITH points AS (
        SELECT score AS threshold,
               (sum(label) OVER (ORDER BY score DESC))::BIGINT AS true_positives,
               (sum(1 - label) OVER (ORDER BY score DESC))::BIGINT AS false_positives,
               true_positives / nullif(sum(label) OVER (), 0) AS tpr,
               false_positives / nullif(sum(1 - label) OVER (), 0) AS fpr,
               true_positives / (true_positives + false_positives) AS precision
        FROM ({_LABELLED_SCORES})
    )
    SELECT * FROM (SELECT unnest([1e-3, 1e-2, 5e-2]) AS max_fpr, * FROM points)
    WHERE fpr <= max_fpr QUALIFY row_number() OVER (PARTITION BY max_fpr ORDER BY threshold) = 1
"""
