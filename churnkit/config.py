"""Bank-churn configuration: sheet layouts, labels, band edges and expectations.

Operators take these values as parameters; this module holds the one set the
bank's workbook export needs, so another dataset can pass its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# Unicode white space as Python's str.strip() sees it: separators (Zs, Zl, Zp),
# the C0 controls TAB..CR and FS..US, and NEL. Java's \s misses most of these.
WHITESPACE = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]"

# Text cells equal to one of these tokens (exactly, case and spaces included)
# are read as missing, as common spreadsheet and CSV readers do.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

CUSTOMER_SHEET = "Customer_Info"
ACCOUNT_SHEET = "Account_Info"
KEY = "customer_id"


@dataclass(frozen=True)
class SheetLayout:
    """Raw column layout of one sheet: its data columns and its text columns."""

    name: str
    data_columns: tuple[str, ...]
    text_columns: tuple[str, ...]
    header_names: tuple[str, ...]

    def header_to_column(self) -> dict[str, str]:
        return dict(zip(self.header_names, self.data_columns))


CUSTOMER_LAYOUT = SheetLayout(
    name=CUSTOMER_SHEET,
    data_columns=("customer_id", "surname", "credit_score", "geography", "gender",
                  "age", "tenure", "estimated_salary"),
    text_columns=("surname", "geography", "gender", "estimated_salary"),
    header_names=("CustomerId", "Surname", "CreditScore", "Geography", "Gender",
                  "Age", "Tenure", "EstimatedSalary"),
)

ACCOUNT_LAYOUT = SheetLayout(
    name=ACCOUNT_SHEET,
    data_columns=("customer_id", "balance", "num_of_products", "has_cr_card",
                  "tenure", "is_active_member", "exited"),
    text_columns=("balance", "has_cr_card", "is_active_member"),
    header_names=("CustomerId", "Balance", "NumOfProducts", "HasCrCard", "Tenure",
                  "IsActiveMember", "Exited"),
)

# The cleaned table: column names in output order with Spark SQL types.
CLEANED_SCHEMA = (
    ("CustomerId", "bigint"), ("Surname", "string"), ("CreditScore", "int"),
    ("Geography", "string"), ("Gender", "string"), ("Age", "int"),
    ("Tenure", "int"), ("Balance", "double"), ("NumOfProducts", "int"),
    ("HasCrCard", "int"), ("IsActiveMember", "int"), ("EstimatedSalary", "double"),
    ("Exited", "int"), ("AgeGroup", "string"), ("BalanceGroup", "string"),
    ("CreditCategory", "string"), ("ActivityStatus", "string"),
    ("ProductGroup", "string"),
)
CLEANED_COLUMNS = tuple(name for name, _ in CLEANED_SCHEMA)
CLEANED_DDL = ", ".join(f"{n} {t}" for n, t in CLEANED_SCHEMA)

OUTCOME = "Exited"

# Whole-value aliases of country names (after stripping); matching is case-sensitive.
GEOGRAPHY_ALIASES = {"FRA": "France", "French": "France"}
EXPECTED_GEOGRAPHY = ("France", "Germany", "Spain")
EXPECTED_OUTCOMES = (0, 1)

# Yes/No text, stripped and lower-cased, to a 0/1 flag.
YES_NO = {"yes": 1, "no": 0}

# Right-closed bands, the lowest edge included. Labels use the en dash U+2013.
AGE_EDGES = (18, 30, 40, 50, 60, math.inf)
AGE_LABELS = ("18–30", "31–40", "41–50", "51–60", "60+")
BALANCE_EDGES = (-0.01, 0, 50000, 100000, 150000, math.inf)
BALANCE_LABELS = ("0", "0–50K", "50K–100K", "100K–150K", "150K+")
CREDIT_EDGES = (300, 580, 670, 740, 850)
CREDIT_LABELS = ("Poor", "Fair", "Good", "Excellent")
ACTIVITY_LABELS = {0: "Inactive", 1: "Active"}
PRODUCT_GROUP_FROM = 3
PRODUCT_GROUP_TOP = "Three+"

# Dimensions of the segment report, in report order.
REPORT_DIMENSIONS = ("Geography", "Gender", "AgeGroup", "ProductGroup",
                     "ActivityStatus", "CreditCategory")

# Dashboard views: dimension and how its members are ordered.
#   "member"  ascending code-point order of the member text
#   "rate"    churn rate descending, ties by member
#   tuple     a manual list; unlisted members follow in code-point order
DASHBOARD_VIEWS = (
    ("ActivityStatus", "member"),
    ("AgeGroup", AGE_LABELS),
    ("CreditCategory", "rate"),
    ("Geography", "member"),
    ("ProductGroup", "member"),
)

CARD_QUARANTINE_ACTION = (
    "Set HasCrCard to missing and exclude it from analysis because the true values "
    "cannot be inferred from the messy workbook."
)
CARD_KEPT_ACTION = "Parsed Yes/No values."
COVERAGE_NOTE = (
    "The reference file was used only to validate row coverage; it was not used to "
    "fill missing or unreliable raw values."
)
CARD_NOTE = "Unreliable source field."
AGE_NOTE = "{n} records lack age."
SALARY_NOTE = "{n} invalid sentinel values were converted to missing."
