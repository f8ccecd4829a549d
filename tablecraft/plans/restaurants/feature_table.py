"""Assemble all restaurant features into one numeric table."""

import json
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from tablecraft.operators.aggregates import group_sizes
from tablecraft.operators.cleaning import drop_non_numeric
from tablecraft.operators.joins import Lookup
from tablecraft.operators.scaling import Scaler
from tablecraft.operators.vocabulary import MultiHotEncoder, rank_items
from tablecraft.plans.restaurants import cities, cuisines, prices, reviews
from tablecraft.plans.restaurants.loading import (
    deduplicate_venues,
    normalize_restaurants,
    table_shape,
)
from tablecraft.plans.restaurants.steps import Transform
from tablecraft.session import run_concurrently
from tablecraft.sources.workspace import stage, store_with_metrics

CHAIN_FEATURES = ("count_in_chain", "count_in_city")
CUISINE_FEATURES = ("empty_cuisine_style", "count_cuisine_style", "code_cuisine_style")
RARITY_FEATURES = ("rife_cuisine_style", "rare_cuisine_style")
CITY_FEATURES = (
    "city_is_the_capital",
    "population_city",
    "code_country",
    "count_city_tourists",
    "local_cuisine",
)
RANKING_FEATURES = (
    "total_ranking",
    "standard_ranking",
    "norm_ranking_on_population",
    "norm_ranking_on_tourists",
    "norm_ranking_on_max_rank",
    "norm_ranking_on_restaurant",
)
PRICE_FEATURES = ("empty_price_range", "price_level", "price_in_city")
SENTIMENT_FEATURES = (
    "count_review_words",
    "empty_review",
    "count_pos_words",
    "count_neg_words",
)
DATE_FEATURES = ("review_date_count", "review_date_delta", "review_recency")
FEATURES = (
    *CHAIN_FEATURES,
    *CUISINE_FEATURES,
    *RARITY_FEATURES,
    *CITY_FEATURES,
    *RANKING_FEATURES,
    *PRICE_FEATURES,
    *SENTIMENT_FEATURES,
    *DATE_FEATURES,
)


def with_features(
    located: DataFrame, lexicon: DataFrame, ranked_cuisines: DataFrame
) -> DataFrame:
    """Add the unscaled ``FEATURES`` to rows with city attributes. No feature depends on the rating.

    ``located`` is scanned once per feature group, so it should be materialized. Review features are
    computed first to keep the review text out of the joins.
    """
    fit_tasks = [
        partial(reviews.fit_review_dates, located),
        partial(reviews.fit_sentiment, lexicon),
        partial(cuisines.fit_cuisine_rarity, ranked_cuisines),
        partial(cuisines.fit_cuisine_features, located),
        partial(cities.fit_country_codes, located),
        partial(_fit_city_aggregate_features, located),
        lambda: group_sizes(located, "restaurant_id", "count_in_chain").attach,
    ]
    return reduce(
        lambda df, transform: transform(df),
        run_concurrently(located.sparkSession, fit_tasks),
        located,
    )


def _fit_city_aggregate_features(located: DataFrame) -> Transform:
    """Fit a transform that adds ``count_in_city``, price and ranking features with one aggregation and one join."""
    city_stats = prices.aggregate_city_prices(
        located, also=cities.ranking_aggregates()
    ).drop("mean_price_level")
    city_lookup = Lookup.of(
        city_stats.withColumnRenamed("restaurants", "count_in_city"),
        "city",
        keys_like=located,
    )
    return lambda df: cities.with_ranking_features(
        city_lookup.attach(prices.with_price_columns(df))
    )


@dataclass(frozen=True)
class FeatureTable:
    """Features for deduplicated venues in cities with tourist counts, plus the table shape after each stage."""

    # Columns: ``row_id``, ``is_train``, ``rating``, the unscaled ``FEATURES`` and ``cuisines``.
    unscaled: DataFrame
    ranked_cuisines: DataFrame
    shapes: dict[str, dict[str, int]]

    @classmethod
    def build(
        cls, restaurants: DataFrame, gazetteer: DataFrame, lexicon: DataFrame
    ) -> "FeatureTable":
        """Build the features over the combined training and test rows."""
        venues = deduplicate_venues(restaurants)
        enriched = cities.with_city_attributes(normalize_restaurants(venues), gazetteer)
        shapes = {
            "loaded": table_shape(restaurants, "copies"),
            "deduplicated": table_shape(venues),
            "matched_to_cities": table_shape(
                enriched, f"int({cities.HAS_TOURIST_COUNT})"
            ),
        }
        enriched, input_metrics = store_with_metrics(stage, enriched, shapes)
        matched = enriched.filter(cities.HAS_TOURIST_COUNT)
        ranked = rank_items(matched, "cuisines")
        features = with_features(matched, lexicon, ranked).select(
            "row_id", "is_train", "rating", *FEATURES, "cuisines"
        )
        unscaled, output_metrics = store_with_metrics(
            stage, features, {"engineered": table_shape(features)}
        )
        return cls(
            unscaled,
            ranked,
            {
                name: json.loads(shape)
                for name, shape in (input_metrics | output_metrics).items()
            },
        )

    def model_ready(self, sparse: bool = False) -> tuple[DataFrame, MultiHotEncoder]:
        """Return a numeric table of features scaled to [0, 1] and multi-hot encoded cuisines, plus the encoder."""
        scaler, encoder = run_concurrently(
            self.unscaled.sparkSession,
            [
                partial(Scaler.min_max, self.unscaled, FEATURES),
                partial(
                    cuisines.cuisine_indicators, self.ranked_cuisines, sparse=sparse
                ),
            ],
        )
        scaled_df = drop_non_numeric(scaler.transform(self.unscaled), keep=["cuisines"])
        return encoder.encode(scaled_df, "cuisines"), encoder
