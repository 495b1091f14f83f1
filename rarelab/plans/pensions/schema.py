"""Join keys and column roles for the pension tables."""

from __future__ import annotations

from rarelab.operators.features import FeatureRoles
from rarelab.operators.joins import JoinKeyPair

PAYROLL_ID, CLIENT_ID = ROW_IDS = ("payroll_row_id", "client_row_id")
CLIENT_KEY = "client_key"
HOLDER = "holder_name"
INSURED = "insured_name"
NAME_FLAG = "holder_eq_insured"
MARKER, LABEL = "death_marker", "death"

# The five join key pairs, each matching a client column to a payroll column.
KEY_PAIRS = {
    "key": JoinKeyPair(CLIENT_KEY, CLIENT_KEY),
    "client": JoinKeyPair("client_no", "client_id"),
    "policy": JoinKeyPair("policy_code", "policy_id"),
    "household": JoinKeyPair("household_no", "household_seq"),
    "scheme": JoinKeyPair("scheme_code", "scheme_id"),
}
# A relation is a join condition: a set of key pairs that must all match.
RELATIONS = {
    **{name: (pair,) for name, pair in KEY_PAIRS.items()},
    "payroll": tuple(
        KEY_PAIRS[name] for name in ("key", "policy", "household", "scheme")
    ),
    "all": tuple(KEY_PAIRS.values()),
}

# PII and technical columns that must be excluded from all outputs: first for the client table, then for both tables.
CLIENT_PII_COLUMNS = (
    "first_name",
    "second_name",
    "first_surname",
    "second_surname",
    "street",
    "house_no",
    "phone",
    "mobile",
    "email",
    "tax_code",
    "person_code",
    "social_no",
    "row_hash",
    "modified_by",
)
PII_COLUMNS = (
    *CLIENT_PII_COLUMNS,
    "account_no",
    "card_code",
    "offer_no",
    "pay_address",
)
# Row ids are used within jobs, but can re-identify a person, so they are also excluded from exports.
PRIVATE_COLUMNS = ROW_IDS + PII_COLUMNS

# Schema of the cohort exported to downstream jobs.
EXPORT_SCHEMA = (
    "client_key bigint, client_no bigint, policy_code string, household_no int, scheme_code string, "
    "holder_name string, sex string, marital_status string, province string, pension_kind string, branch string, "
    "age_years int, dependents int, birth_date date, entitled_on date, closed_on date, locality string, "
    "client_note string, status_ind int, valid_from timestamp_ntz, valid_to timestamp_ntz, loaded_at timestamp_ntz, "
    "client_id bigint, policy_id string, household_seq int, scheme_id string, insured_name string, "
    "processed_at timestamp_ntz, pay_method string, kinship string, gross_amount decimal(12,2), "
    "deductions decimal(12,2), loan_balance decimal(12,2), index_factor double, months_unverified int, "
    "remarks string, holder_eq_insured int, death int"
)

# Input features of the mortality model.
FEATURES = FeatureRoles(
    categorical=(
        "sex",
        "marital_status",
        "province",
        "pension_kind",
        "branch",
        "pay_method",
        "kinship",
    ),
    numeric=(
        "household_no",
        "age_years",
        "dependents",
        "household_seq",
        "gross_amount",
        "deductions",
        "loan_balance",
        "index_factor",
        "months_unverified",
        NAME_FLAG,
    ),
)
# The remaining cohort columns: ids, dates, names, free text and record status.
NON_FEATURE_COLUMNS = tuple(
    name
    for name, _ in map(str.split, EXPORT_SCHEMA.split(", "))
    if name not in (*FEATURES.names, LABEL)
)

N_SAMPLES = 4
TRAIN_FRACTION = 0.7
SPLIT_SEED = 12345
