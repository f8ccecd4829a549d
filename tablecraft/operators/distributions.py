"""Distribution statistics and outlier detection for numeric columns. Each function processes all features at once."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, log1p

from tablecraft.functions.columns import column, quoted, recode
from tablecraft.functions.numbers import shifted_log
from tablecraft.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    OutlierFences,
    compute_approx_quartiles,
    summarize,
)
from tablecraft.operators.reshaping import (
    fill_missing_combinations,
    explode_named_values,
    melt,
)
from tablecraft.operators.scaling import compute_column_statistics

_FENCE_COLUMNS = (*QUARTILES, "low_fence", "high_fence")
_FEATURE_SCALE_KEYS = ["feature", "scale_name"]


class Outliers(NamedTuple):
    """Outlier detection result: a ``report`` of fences and counts per feature and scale, and the outlier ``rows``."""

    report: DataFrame
    rows: DataFrame


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of each feature."""
    summary_df = summarize(melt(df, features), group_by=["feature"]).drop("null_rows")
    return fill_missing_combinations(summary_df, feature=features).fillna(
        {"filled_rows": 0}
    )


def summarize_linear_and_log(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the range, mean and median of each feature on the linear and ``ln(1 + x)`` scales.

    Zeros and nulls are excluded from the statistics and counted separately.
    """
    values_df = melt(df, features)
    scales = {"linear": col("value"), "log": log1p("value")}
    excluded_counts_df = values_df.groupBy("feature").agg(
        expr("count_if(value IS NULL) AS null_rows"),
        expr("count_if(value = 0) AS zero_rows"),
    )
    scaled_df = values_df.filter("value != 0").select(
        "feature", explode_named_values("scale_name", "value", scales)
    )
    summary_df = summarize(
        scaled_df, group_by=_FEATURE_SCALE_KEYS, quantiles=MEDIAN
    ).drop("null_rows")
    count_cols = ["null_rows", "zero_rows", "used_rows"]
    return (
        fill_missing_combinations(summary_df, feature=features, scale_name=scales)
        .join(broadcast(excluded_counts_df), "feature", "left")
        .withColumnRenamed("filled_rows", "used_rows")
        .select(
            *_FEATURE_SCALE_KEYS,
            *count_cols,
            "min_value",
            "max_value",
            "mean_value",
            "median_value"
        )
        .fillna(0, count_cols)
    )


def find_outliers(df: DataFrame, features: Sequence[str], key: str) -> Outliers:
    """Find outliers in each feature on the ``linear`` and shifted ``log`` scales.

    If a feature's outliers disappear on the log scale, it is just skewed and is better transformed than trimmed.
    """
    minima = {
        name: min_value
        for name, (min_value,) in compute_column_statistics(
            df, features, ["min"]
        ).items()
    }
    scales = {
        "linear": col("value"),
        "log": shifted_log("value", recode("feature", minima, "double")),
    }
    values_df = melt(df, features, keep=[key]).select(
        quoted(key), "feature", explode_named_values("scale_name", "value", scales)
    )
    fences = OutlierFences(
        summarize(values_df, group_by=_FEATURE_SCALE_KEYS), _FEATURE_SCALE_KEYS
    )
    report_df = (
        fill_missing_combinations(
            fences.box_stats(values_df), feature=features, scale_name=scales
        )
        .select(
            *_FEATURE_SCALE_KEYS,
            "null_rows",
            *_FENCE_COLUMNS,
            "rows_below",
            "rows_above"
        )
        .fillna(0, ["null_rows", "rows_below", "rows_above"])
    )
    return Outliers(report_df, fences.outlying_rows(values_df))


def compute_approx_fences(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count of values outside their fences, without shuffling values."""
    values_df = melt(df, features)
    box_stats_df = OutlierFences(
        compute_approx_quartiles(values_df, ["feature"]), ["feature"]
    ).box_stats(values_df)
    report_df = fill_missing_combinations(box_stats_df, feature=features).select(
        "feature", "filled_rows", *_FENCE_COLUMNS, "outlier_rows"
    )
    return report_df.fillna(0, ["filled_rows", "outlier_rows"])


def compute_box_stats_by_group(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per feature for each non-null value of each grouping column."""
    groups_expr = explode_named_values(
        "group_column",
        "group_value",
        {name: column(name).cast("string") for name in group_cols},
    )
    values_df = melt(
        df.select(*map(quoted, features), groups_expr),
        features,
        keep=["group_column", "group_value"],
    ).dropna()
    keys = ["group_column", "group_value", "feature"]
    box_stats_df = OutlierFences(summarize(values_df, group_by=keys), keys).box_stats(
        values_df
    )
    return box_stats_df.select(
        *keys, "filled_rows", *QUARTILES, "low_whisker", "high_whisker", "outlier_rows"
    )
