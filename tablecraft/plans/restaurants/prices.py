"""Restaurant-level and city-level price features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr, lit, when

from tablecraft.functions.columns import flag, recode
from tablecraft.functions.numbers import percent, rescale
from tablecraft.operators.aggregates import with_global_aggregates
from tablecraft.operators.joins import Lookup
from tablecraft.operators.ordering import with_row_number, with_rank
from tablecraft.plans.restaurants.steps import Transform

# Map the three price symbols to numeric levels and text labels.
PRICE_LEVELS = {"$": 1, "$$ - $$$": 2, "$$$$": 3}
PRICE_LABELS = {"$": "low", "$$ - $$$": "medium", "$$$$": "high"}
DEFAULT_PRICE_LEVEL = 2


def price_level(fill_level: int = DEFAULT_PRICE_LEVEL) -> Column:
    """Map ``price_range`` to a numeric level, using ``fill_level`` for null or unrecognized values."""
    return coalesce(recode("price_range", PRICE_LEVELS, "int"), lit(fill_level))


def aggregate_city_prices(
    restaurants: DataFrame,
    fill_level: int = DEFAULT_PRICE_LEVEL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each city's restaurant count, mean price level, and that mean min-max scaled across cities.

    Use ``also`` to compute additional per-city aggregates in the same pass.
    """
    city_stats = (
        restaurants.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            count("*").alias("restaurants"),
            avg(price_level(fill_level)).alias("mean_price_level"),
            *also,
        )
    )
    with_bounds = with_global_aggregates(
        city_stats, lowest=F.min("mean_price_level"), highest=F.max("mean_price_level")
    )
    scaled = rescale("mean_price_level", "lowest", col("highest") - col("lowest"))
    return with_bounds.select(*city_stats.columns, scaled.alias("price_in_city"))


def rank_city_prices(restaurants: DataFrame) -> DataFrame:
    """Rank the cities from ``aggregate_city_prices`` by mean price level and by restaurant count."""
    ranked_by_size = with_row_number(
        aggregate_city_prices(restaurants), [desc("restaurants"), "city"], "size_place"
    )
    return with_rank(ranked_by_size, "mean_price_level", "price_place").selectExpr(
        "city",
        "restaurants",
        "mean_price_level",
        "price_in_city",
        "int(price_place)",
        "int(size_place)",
    )


def with_price_columns(
    df: DataFrame, fill_level: int = DEFAULT_PRICE_LEVEL
) -> DataFrame:
    """Add ``price_level``, ``price_label`` and ``empty_price_range``."""
    return df.withColumns(
        {
            "price_level": price_level(fill_level),
            "price_label": recode("price_range", PRICE_LABELS),
            "empty_price_range": flag(col("price_range").isNull()),
        }
    )


def fit_price_features(
    restaurants: DataFrame, fill_level: int = DEFAULT_PRICE_LEVEL
) -> Transform:
    """Return a transform that applies ``with_price_columns`` and adds ``price_in_city``."""
    city_lookup = Lookup.of(
        aggregate_city_prices(restaurants, fill_level).select("city", "price_in_city"),
        "city",
        restaurants,
    )
    return lambda df: city_lookup.attach(with_price_columns(df, fill_level))


def build_imputation_report(
    restaurants: DataFrame, fill_level: int = DEFAULT_PRICE_LEVEL
) -> DataFrame:
    """Count rows by price level and by whether it was given or imputed, and add summary statistics.

    There are at most five groups, so the statistics can safely use unpartitioned windows.
    """
    price_range = col("price_range")
    origin = (
        when(price_range.isNull(), "missing")
        .when(price_range.isin(*PRICE_LEVELS), "given")
        .otherwise("unknown")
    )
    counts = restaurants.groupBy(
        origin.alias("origin"), price_level(fill_level).alias("price_level")
    ).agg(count("*").alias("restaurants"))
    global_window = Window.partitionBy()
    with_totals = counts.withColumns(
        {
            "total": F.sum("restaurants").over(global_window),
            "through_level": F.sum("restaurants").over(Window.orderBy("price_level")),
        }
    )
    median_bounds = [
        F.min(
            expr(f"IF(2 * through_level {comparison} total, price_level, NULL)")
        ).over(global_window)
        for comparison in (">=", ">")
    ]
    return with_totals.select(
        *counts.columns,
        percent("restaurants", "total").alias("percent_of_rows"),
        F.min("price_level").over(global_window).alias("min_level"),
        F.max("price_level").over(global_window).alias("max_level"),
        (
            F.sum(col("price_level") * col("restaurants")).over(global_window)
            / col("total")
        ).alias("mean_level"),
        (sum(median_bounds) / 2).alias("median_level"),
    )
