"""Restaurant chain features. A chain is a group of restaurants that share a ``restaurant_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tablecraft.operators.aggregates import group_sizes, value_counts
from tablecraft.plans.restaurants.steps import Transform
from tablecraft.session import run_concurrently

LARGE_CHAIN_MIN_SIZE = 5


def classify_chain_size(size_col: str) -> Column:
    """Classify a chain as ``single``, ``several`` or ``many`` (at least ``LARGE_CHAIN_MIN_SIZE`` restaurants)."""
    size = col(size_col)
    return (
        when(size >= LARGE_CHAIN_MIN_SIZE, "many")
        .when(size > 1, "several")
        .when(size == 1, "single")
    )


def fit_chain_features(restaurants: DataFrame) -> Transform:
    """Fit a transform that adds ``count_in_chain``, ``chain_class`` and ``count_in_city``."""
    chain_counts, city_counts = run_concurrently(
        restaurants.sparkSession,
        [
            lambda: group_sizes(restaurants, "restaurant_id", "count_in_chain"),
            lambda: group_sizes(restaurants, "city", "count_in_city"),
        ],
    )
    return lambda df: city_counts.attach(chain_counts.attach(df)).withColumn(
        "chain_class", classify_chain_size("count_in_chain")
    )


def count_chains_by_size(restaurants: DataFrame) -> DataFrame:
    """Count the chains of each size."""
    size_counts = value_counts(
        value_counts(restaurants, "restaurant_id", "chain_size"), "chain_size", "chains"
    )
    return size_counts.select(
        "chain_size", classify_chain_size("chain_size").alias("chain_class"), "chains"
    )
