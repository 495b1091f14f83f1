"""Schema and default fraud model for the payments table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelab.operators.linear import LinearModel

SCHEMA = (
    "step int, tx_type string, amount double, "
    "name_orig string, old_balance_orig double, new_balance_orig double, "
    "name_dest string, old_balance_dest double, new_balance_dest double, "
    "is_fraud int, is_flagged_fraud int"
)
COLUMN_TYPES = dict(column_def.split() for column_def in SCHEMA.split(", "))

# Maps the payment system's raw export headers to table column names.
EXPORT_HEADERS = {
    "type": "tx_type",
    "nameOrig": "name_orig",
    "oldbalanceOrg": "old_balance_orig",
    "newbalanceOrig": "new_balance_orig",
    "nameDest": "name_dest",
    "oldbalanceDest": "old_balance_dest",
    "newbalanceDest": "new_balance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

LABEL = "is_fraud"
FEATURES = (
    "step",
    "amount",
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
    "is_flagged_fraud",
)
TRAIN_FRACTION = 0.8

# Default model for the scoring jobs.
CURRENT_MODEL = LinearModel(
    {
        "step": 1.31e-3,
        "amount": 1.79e-6,
        "old_balance_orig": 2.41e-7,
        "new_balance_orig": -2.23e-7,
        "old_balance_dest": -3.1e-8,
        "new_balance_dest": -4.7e-8,
        "is_flagged_fraud": 2.3,
    },
    intercept=-4.4,
)


def day_no() -> Column:
    """Return a payment's 0-based day index, derived from the 1-based hour in ``step``."""
    return F.floor((F.col("step").cast("bigint") - 1) / 24).cast("int")
