"""City attributes and within-city ranking features for restaurants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from tablecraft.functions.columns import flag
from tablecraft.functions.numbers import rescale
from tablecraft.operators.cleaning import deduplicate_by_key, normalize_missing
from tablecraft.operators.encoding import fit_label_encoder
from tablecraft.operators.joins import Lookup
from tablecraft.plans.restaurants.steps import Transform

HAS_TOURIST_COUNT = "count_city_tourists IS NOT NULL"


def build_city_lookup(gazetteer: DataFrame) -> Lookup:
    """Build an attribute lookup keyed by ``city``, keeping the first gazetteer row for duplicate names."""
    attributes = deduplicate_by_key(
        normalize_missing(gazetteer).filter("city_ascii IS NOT NULL"),
        "city_ascii",
        "row_id",
    ).select(
        col("city_ascii").alias("city"),
        "country",
        flag(col("capital") == "primary").alias("city_is_the_capital"),
        col("population").try_cast("long").alias("population_city"),
        col("tourists").alias("count_city_tourists"),
        "local_cuisines",
    )
    return Lookup.of(attributes, "city")


def with_city_attributes(restaurants: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Join the ``build_city_lookup`` attributes (null for unmatched cities) and add a ``local_cuisine`` flag."""
    enriched = build_city_lookup(gazetteer).attach(restaurants)
    is_local = flag(arrays_overlap("cuisines", "local_cuisines"))
    return enriched.withColumn("local_cuisine", is_local).drop("local_cuisines")


def fit_country_codes(located: DataFrame) -> Transform:
    """Fit a transform that label-encodes ``country`` as ``code_country``. Requires the city attributes."""
    encoder = fit_label_encoder(located, ["country"])
    return lambda df: encoder.encode(df, "code_{}")


def ranking_aggregates() -> list[Column]:
    """Return the per-city aggregate expressions required by ``with_ranking_features``."""
    return [
        F.min("ranking").alias("_best"),
        F.max("ranking").alias("_worst"),
        expr(
            "IF(min(ranking) = max(ranking), min(ranking), avg(ranking)) AS mean_ranking_on_city"
        ),
        stddev_pop("ranking").alias("_deviation"),
        count("ranking").alias("_ranked"),
    ]


def with_ranking_features(df: DataFrame) -> DataFrame:
    """Add rankings normalized for comparison across cities. Requires city attributes and ranking aggregates.

    Rank 300 is poor in a town but excellent in a capital, so the ranking is scaled within each city,
    and its difference from the city mean is divided by several measures of city size.
    """
    ranking = when(col("city").isNotNull(), col("ranking"))
    centered = ranking - col("mean_ranking_on_city")
    features = {
        "total_ranking": rescale(ranking, "_best", col("_worst") - col("_best")),
        "standard_ranking": rescale(ranking, "mean_ranking_on_city", "_deviation"),
        "norm_ranking_on_population": try_divide(
            centered, col("population_city") / 1000
        ),
        "norm_ranking_on_tourists": try_divide(
            centered, try_divide("count_city_tourists", "population_city")
        ),
        "norm_ranking_on_max_rank": try_divide(centered, "_worst"),
        "norm_ranking_on_restaurant": try_divide(centered, "_ranked"),
    }
    return df.withColumns(features).drop("_best", "_worst", "_deviation", "_ranked")


def fit_ranking_features(restaurants: DataFrame) -> Transform:
    """Fit a transform that adds the ``with_ranking_features`` columns to rows with city attributes."""
    ranking_stats = (
        restaurants.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(*ranking_aggregates())
    )
    city_lookup = Lookup.of(ranking_stats, "city", keys_like=restaurants)
    return lambda df: with_ranking_features(city_lookup.attach(df))
