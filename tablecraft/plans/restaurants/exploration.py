"""Exploratory analysis of restaurant data to guide feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from tablecraft.functions.columns import nan_to_null
from tablecraft.operators.histograms import compute_histograms, largest_groups

SKEWED_MEASURES = ("ranking", "review_count")


def with_logs(
    restaurants: DataFrame, features: Sequence[str] = SKEWED_MEASURES
) -> DataFrame:
    """Add ``log_<feature>`` as ``ln(1 + x)``, null where that is undefined."""
    return restaurants.withColumns(
        {f"log_{name}": log1p(nan_to_null(name)) for name in features}
    )


def compute_top_city_histograms(
    restaurants: DataFrame, num_cities: int, bins: int
) -> DataFrame:
    """Compute equal-width ranking histograms for the ``num_cities`` cities with the most rows.

    Cities are selected using all rows, but the histograms count only training rows.
    """
    top_cities_df = restaurants.filter(
        col("city").isin(largest_groups(restaurants, "city", num_cities))
    )
    return compute_histograms(
        top_cities_df.filter("is_train = 1"), "ranking", ["city"], bins
    ).withColumnRenamed("rows", "restaurants")
