"""Declared schemas, column groups and business constants of the retention model.

Everything here is data about the subscriber export and the feature view; no
Spark job runs at import time.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import types as T

# Raw subscriber export, in file order, with the export's own mixed-case names.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customerID", T.StringType()),
    ("gender", T.StringType()),
    ("SeniorCitizen", T.IntegerType()),
    ("Partner", T.StringType()),
    ("Dependents", T.StringType()),
    ("tenure", T.IntegerType()),
    ("PhoneService", T.StringType()),
    ("MultipleLines", T.StringType()),
    ("InternetService", T.StringType()),
    ("OnlineSecurity", T.StringType()),
    ("OnlineBackup", T.StringType()),
    ("DeviceProtection", T.StringType()),
    ("TechSupport", T.StringType()),
    ("StreamingTV", T.StringType()),
    ("StreamingMovies", T.StringType()),
    ("Contract", T.StringType()),
    ("PaperlessBilling", T.StringType()),
    ("PaymentMethod", T.StringType()),
    ("MonthlyCharges", T.DoubleType()),
    ("TotalCharges", T.StringType()),
    ("Churn", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
# The active-subscriber extract carries the same columns without the label.
ACTIVE_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "Churn"])
ACTIVE_NAMES = [f.name for f in ACTIVE_SCHEMA.fields]


def snake_case(name: str) -> str:
    """Export name to feature-view name: a word break before each capital run.

    customerID -> customer_id, SeniorCitizen -> senior_citizen,
    StreamingTV -> streaming_tv.
    """
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


RENAMES = {raw: snake_case(raw) for raw in RAW_NAMES}
CLEAN_NAMES = [RENAMES[n] for n in RAW_NAMES]

ID = "customer_id"
LABEL = "churn"
SHARED_ID = "0000-UNREG"              # stands for every line without a customer number
POSITIVE = "Yes"
NEGATIVE = "No"

# Text predictors in table order (every string column but the id and label).
CATEGORICAL = [
    RENAMES[n] for n, t in RAW_COLUMNS
    if isinstance(t, T.StringType) and n not in ("customerID", "TotalCharges", "Churn")
]
DEMOGRAPHIC = ["gender", "senior_citizen", "partner", "dependents"]
# Columns screened for churn drivers: the text predictors plus the senior flag.
SCREENED = CATEGORICAL[:1] + ["senior_citizen"] + CATEGORICAL[1:]
# Numeric predictors, in design order.
NUMERIC = [
    "senior_citizen", "tenure", "monthly_charges", "total_charges",
    "avg_contract_monthly", "charge_diff_from_avg", "cpi_at_signup",
    "inflation_point_increase",
]

FEATURE_SCHEMA = T.StructType(
    [T.StructField(RENAMES[n], t, True) for n, t in RAW_COLUMNS[:19]]
    + [
        T.StructField("total_charges", T.DecimalType(12, 2), True),
        T.StructField("avg_contract_monthly", T.DoubleType(), True),
        T.StructField("charge_diff_from_avg", T.DoubleType(), True),
        T.StructField("cpi_at_signup", T.DecimalType(9, 3), True),
        T.StructField("inflation_point_increase", T.DecimalType(10, 3), True),
        T.StructField("churn", T.StringType(), True),
    ]
)
FEATURE_NAMES = [f.name for f in FEATURE_SCHEMA.fields]

SERIES_SCHEMA = T.StructType([
    T.StructField("observation_date", T.DateType(), True),
    T.StructField("cpi_value", T.DecimalType(9, 3), True),
])

# Business constants of the retention study.
SNAPSHOT_DATE = dt.date(2024, 1, 1)   # date the labelled snapshot was taken
EXTRACT_DATE = dt.date(2024, 2, 1)    # date of the active-subscriber extract
CURRENT_INDEX = Decimal("308.417")    # price index taken as "today" by the view
INDEX_SERIES = "CPI_ALL_SA"           # the index series the features use
INDEX_START = dt.date(2010, 1, 1)     # first observation month kept
DATABASE = "retention"                # catalog database of staged tables
FEATURE_VIEW = "v_customer_intelligence"
