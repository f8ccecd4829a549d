"""Key, label and feature columns of the credit applications table."""

from pyspark.sql import Column
from pyspark.sql.functions import col

KEY = "client_id"
LABEL = "defaulted"

NUMERIC = (
    "age",
    "income",
    "balance",
    "bureau_score",
    "bureau_requests",
    "declined_count",
)
SKEWED = ("income", "balance", "bureau_requests", "declined_count")
BINARY = ("has_car", "has_passport", "steady_job")
CATEGORICAL = ("home_type", "work_type", "region_name")
DISCRETE = ("education", *BINARY, *CATEGORICAL, "form_version")
FEATURES = (*NUMERIC, *DISCRETE)

# Three highly correlated measures of the applicant's credit history.
RISK_SIGNALS = ("bureau_score", "bureau_requests", "declined_count")
# Features of the small scorecard model, whose coefficients are meant to be interpretable.
SCORECARD = (
    "education",
    "age",
    "income",
    "bureau_score",
    "declined_count",
    "steady_job",
)


def is_labelled() -> Column:
    """Return a predicate matching training rows with a valid 0/1 label."""
    return (col("is_train") == 1) & col(LABEL).isin(0, 1)
