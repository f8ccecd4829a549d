"""Consistency checks between the two listing sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from tablecraft.functions.numbers import percent
from tablecraft.operators.profiling import (
    compare_profiles,
    get_example_values,
    profile_columns,
)
from tablecraft.plans.cars.harmonize import FEATURES
from tablecraft.plans.listings.offers import LISTING_COLUMNS, PLACEHOLDER_COLUMNS

# Identifier and tracking columns that do not describe the car itself.
METADATA_COLUMNS = ("page_id", "offer_pos", "hidden", *PLACEHOLDER_COLUMNS)


def select_raw_sources(offers: DataFrame, cars: DataFrame) -> dict[str, DataFrame]:
    """Return the raw, non-metadata columns of the visible ``crawled`` listings and the ``scored`` cars."""
    sources = {
        "crawled": offers.selectExpr(*LISTING_COLUMNS).filter("NOT hidden"),
        "scored": cars,
    }
    return {source: rows.drop(*METADATA_COLUMNS) for source, rows in sources.items()}


def split_harmonized_sources(listings: DataFrame) -> dict[str, DataFrame]:
    """Split the harmonised listings back into ``crawled`` and ``scored``, keeping only the feature columns."""
    train_flags = {"crawled": 1, "scored": 0}
    return {
        source: listings.filter(col("is_train") == is_train).selectExpr(*FEATURES)
        for source, is_train in train_flags.items()
    }


def compare_sources(sources: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    """Compare each column's data type and distinct count between the two sources."""
    return compare_profiles(
        {source: profile_columns(rows, exact) for source, rows in sources.items()}
    )


def one_example(rows: DataFrame) -> dict[str, str | None]:
    """Return an arbitrary row as a mapping from column name to string value."""
    return {
        name: next(iter(examples), None)
        for name, examples in get_example_values(rows, rows=1).items()
    }


def count_comparison_flags(comparison: DataFrame) -> dict[str, int]:
    """Count the columns flagged by each check in ``compare_sources``."""
    counts = [
        count_if(name).alias(name) for name in ("types_differ", "many_more_values")
    ]
    return comparison.agg(*counts).first().asDict()


def percent_missing_ownership() -> Column:
    """Return an aggregate expression for the percentage of rows with a missing (zero) ownership duration."""
    return percent(count_if(col("ownership_months") == 0), count("*")).alias(
        "percent_without_ownership"
    )


def summarize_seller_types(listings: DataFrame) -> DataFrame:
    """Compute the listing count and ``percent_without_ownership`` per source and seller type."""
    return listings.groupBy("is_train", "private_seller", "showroom").agg(
        count("*").alias("listings"), percent_missing_ownership()
    )
