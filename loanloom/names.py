"""Column names shared across layers."""

CUSTOMER_KEY = "sk_id_curr"
BUREAU_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"
LABEL_COL = "target"
EVENT_KEY = "event_id"

# Identifier columns. Cleaning never drops these, regardless of their null rate.
KEY_COLUMNS = (
    CUSTOMER_KEY,
    BUREAU_KEY,
    LOAN_KEY,
    "sk_id_credit_card",
    "sk_id_instalment",
    "sk_id_pos_cash",
)

# Maps each segment type used in reports to its column name.
SEGMENTS = {
    "INCOME": "income_segment",
    "AGE": "age_segment",
    "CREDIT_EXPOSURE": "credit_exposure_segment",
}

RISK_FLAGS = (
    "overdue_flag",
    "payment_delay_flag",
    "high_credit_utilization_flag",
    "high_debt_flag",
)

PROBABILITY_COL = "default_probability"

# Frequency weight: the number of identical rows that a row represents.
COPIES_COL = "copies"
