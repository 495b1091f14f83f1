"""Schema and column roles for the claims table."""

SCHEMA = (
    "policy_number bigint, months_as_customer int, age int, policy_bind_date date, policy_state string, "
    "policy_csl string, policy_deductable int, policy_annual_premium double, umbrella_limit int, "
    "insured_zip string, insured_sex string, insured_education_level string, insured_occupation string, "
    "insured_hobbies string, insured_relationship string, capital_gains int, capital_loss int, "
    "incident_date date, incident_type string, collision_type string, incident_severity string, "
    "authorities_contacted string, incident_state string, incident_city string, incident_location string, "
    "incident_hour_of_the_day int, number_of_vehicles_involved int, property_damage string, "
    "bodily_injuries int, witnesses int, police_report_available string, total_claim_amount int, "
    "injury_claim int, property_claim int, vehicle_claim int, auto_make string, auto_model string, "
    "auto_year int, fraud_reported string"
)
COLUMN_TYPES = dict(column_def.split() for column_def in SCHEMA.split(", "))

# The CSV header has a trailing comma, which adds an unnamed 40th column.
UNNAMED_COLUMN = "_c39"
FILE_SCHEMA = f"{SCHEMA}, {UNNAMED_COLUMN} string"

LABEL = "fraud_reported"
FRAUD, HONEST = "Y", "N"

# IDs, dates and addresses identify a claim but do not generalise, so they are never used as features.
EXCLUDED_COLUMNS = (
    "policy_number",
    "policy_bind_date",
    "insured_zip",
    "incident_date",
    "incident_location",
    UNNAMED_COLUMN,
)

TRAIN_FRACTION = 0.7
SPLIT_SEED = 100

# Jobs that use a time-based split train on incidents before this date.
CUTOFF_DATE = "2023-10-01"
