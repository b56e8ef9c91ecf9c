"""Credit-domain values of the lending data mart, kept in one place.

Everything here is configuration: the declared raw schemas of the four
feeds, their business keys, the backfill defaults, the category codes used
by the encoders and the delinquency buckets used by the portfolio reports.
Operators take these values as arguments, so another portfolio can pass its
own.
"""

from __future__ import annotations

import datetime as dt

# Feeds delivered by the source systems, in the order a backfill builds them.
LOANS = "lms_loan_daily"
FINANCIALS = "features_financials"
ATTRIBUTES = "features_attributes"
CLICKSTREAM = "feature_clickstream"
FEEDS = (CLICKSTREAM, ATTRIBUTES, FINANCIALS, LOANS)

# Gold tables.
LABEL_STORE = "label_store"
FEATURE_STORE = "feature_store"

# Fixed configuration tables.
COLUMN_CONTRACTS = "column_contracts"
LABEL_DEFINITIONS = "label_definitions"

# How each loan was sold: one row per loan, and the attributes that reports are split by.
ORIGINATIONS = "loan_originations"
SEGMENTS = ("product", "channel", "region")

SNAPSHOT_COL = "snapshot_date"
CUSTOMER_COL = "Customer_ID"
LOAN_COL = "loan_id"
EXPORT_TS_COL = "extract_ts"

CLICK_COLS = tuple(f"fe_{i}" for i in range(1, 21))

# Declared raw column types of each feed, as the source systems export them.
# Bronze reads the feeds with these schemas instead of guessing types per run.
RAW_SCHEMAS = {
    LOANS: (
        "loan_id string, snapshot_date date, Customer_ID string, loan_start_date date, "
        "tenure int, installment_num int, loan_amt double, due_amt double, paid_amt double, "
        "overdue_amt double, balance double, extract_ts timestamp"
    ),
    FINANCIALS: (
        "Customer_ID string, Annual_Income string, Monthly_Inhand_Salary double, "
        "Num_Bank_Accounts int, Num_Credit_Card int, Interest_Rate int, Num_of_Loan string, "
        "Type_of_Loan string, Delay_from_due_date int, Num_of_Delayed_Payment string, "
        "Changed_Credit_Limit string, Num_Credit_Inquiries int, Credit_Mix string, "
        "Outstanding_Debt string, Credit_Utilization_Ratio double, Credit_History_Age string, "
        "Payment_of_Min_Amount string, Total_EMI_per_month double, Amount_invested_monthly string, "
        "Payment_Behaviour string, Monthly_Balance string, snapshot_date date"
    ),
    ATTRIBUTES: "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date date",
    CLICKSTREAM: "Customer_ID string, "
    + ", ".join(f"{c} int" for c in CLICK_COLS)
    + ", snapshot_date date",
}

# Business key of each feed; silver keeps one row per key.
FEED_KEYS = {
    LOANS: (LOAN_COL, SNAPSHOT_COL),
    FINANCIALS: (CUSTOMER_COL, SNAPSHOT_COL),
    ATTRIBUTES: (CUSTOMER_COL, SNAPSHOT_COL),
    CLICKSTREAM: (CUSTOMER_COL, SNAPSHOT_COL),
}

# The id column that identifies the entity of each feed.
FEED_ENTITY = {LOANS: LOAN_COL, FINANCIALS: CUSTOMER_COL, ATTRIBUTES: CUSTOMER_COL, CLICKSTREAM: CUSTOMER_COL}

# Default backfill span and label definition of the mart.
BACKFILL_START = dt.date(2023, 1, 1)
BACKFILL_END = dt.date(2024, 12, 1)
DEFAULT_DPD = 30
DEFAULT_MOB = 6

# Category codes of the feature encoders (exact, case-sensitive matches).
CREDIT_MIX_CODES = {"Bad": 0, "Standard": 1, "Good": 2}
MIN_PAYMENT_CODES = {"No": 0, "Yes": 1}
# Payment behaviour: spend level by prefix, payment value by keyword; first match wins.
SPEND_LEVEL_PREFIXES = (("High", 1), ("Low", 0))
PAYMENT_VALUE_KEYWORDS = (("Small", 0), ("Medium", 1), ("Large", 2))
# Age groups: below 26 is 0, below 36 is 1, below 46 is 2, below 56 is 3, else 4.
AGE_GROUP_UPPER_BOUNDS = (26, 36, 46, 56)
AGE_GROUP_OTHER = 4

# Formats the cleaning rules accept.
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
PAYMENT_BEHAVIOURS = (
    "Low_spent_Small_value_payments",
    "Low_spent_Medium_value_payments",
    "Low_spent_Large_value_payments",
    "High_spent_Small_value_payments",
    "High_spent_Medium_value_payments",
    "High_spent_Large_value_payments",
)
WRAPPED_SENTINEL_PATTERN = r"^__-?[0-9.]+__\z"
# Separator of the loan-type list: optional comma, blanks, "and", blanks.
LOAN_LIST_AND_PATTERN = r",?\s+and\s+"

# Days-past-due buckets of the portfolio reports: (name, lowest dpd, highest dpd).
DPD_BUCKETS = (
    ("current", 0, 0),
    ("1-29", 1, 29),
    ("30-59", 30, 59),
    ("60-89", 60, 89),
    ("90+", 90, None),
)
DPD_UNKNOWN_BUCKET = "unknown"
