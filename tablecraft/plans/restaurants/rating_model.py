"""Predict restaurant ratings from engineered features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tablecraft.models.item_weights import ItemWeights
from tablecraft.models.trees import Forest, Target, TrainingSet
from tablecraft.operators.sampling import split_name
from tablecraft.operators.vocabulary import rank_items
from tablecraft.plans.restaurants.cities import with_city_attributes
from tablecraft.plans.restaurants.feature_table import FEATURES, with_features
from tablecraft.plans.restaurants.loading import normalize_restaurants
from tablecraft.sources.workspace import stage

RATING_FOREST = Forest(
    trees=100, depth=10, min_leaf_rows=5, feature_subset="onethird", bootstrap=True
)
# The forest's residuals are mostly noise, so regularize heavily to shrink the weights of rare cuisines.
CUISINE_PENALTY = 100.0
MODEL_FEATURES = (*FEATURES, "ranking", "review_count")


def predict_ratings(
    restaurants: DataFrame,
    gazetteer: DataFrame,
    lexicon: DataFrame,
    forest: Forest = RATING_FOREST,
) -> DataFrame:
    """Return ``split_name`` and ``predicted_rating`` for every row, including duplicate venues and unknown cities.

    Fit a forest on the engineered features, then fit its residuals on sparse cuisine indicators.
    Both models are trained on the ``train`` split only. ``rating`` is null for unlabelled rows.
    """
    enriched_df = stage(
        with_city_attributes(normalize_restaurants(restaurants), gazetteer)
    )
    label = when(col("is_train") == 1, col("rating"))
    features_df = stage(
        with_features(enriched_df, lexicon, rank_items(enriched_df, "cuisines")).select(
            "row_id",
            "restaurant_id",
            "is_train",
            split_name(["row_id"], label.isNotNull()).alias("split_name"),
            label.alias("rating"),
            "cuisines",
            *MODEL_FEATURES,
        )
    )
    training_set = TrainingSet(
        features_df.filter("split_name = 'train'"),
        ["row_id"],
        MODEL_FEATURES,
        Target("rating"),
    )
    forest_model = training_set.fit(forest)
    forest_predictions = stage(
        forest_model.predict(features_df, "by_forest").drop(*MODEL_FEATURES)
    )
    train_df = forest_predictions.filter("split_name = 'train'")
    residual = col("rating") - col("by_forest")
    cuisine_model = ItemWeights.fit(
        train_df, "cuisines", residual, CUISINE_PENALTY, tolerance=1e-5
    )
    predictions = cuisine_model.predict(
        forest_predictions, "cuisines", "row_id", "by_cuisines"
    )
    predicted_rating = forest_model.on_target_scale(
        col("by_forest") + col("by_cuisines")
    )
    return predictions.withColumn("predicted_rating", predicted_rating).drop(
        "cuisines", "by_forest", "by_cuisines"
    )
