"""Ridge regression of restaurant ratings on cuisines and review words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct, transform

from tablecraft.models.item_weights import ItemWeights
from tablecraft.plans.restaurants.reviews import tokenize_reviews
from tablecraft.sources.tables import create_literal_table

RIDGE_PENALTY = 10.0


def fit_item_ratings(
    restaurants: DataFrame, penalty: float = RIDGE_PENALTY
) -> ItemWeights:
    """Regress the rating of the training rows on indicators of all their cuisines and review words."""
    return ItemWeights.fit(
        restaurants.filter("is_train = 1"), _items(), "rating", penalty
    )


def predict_from_items(model: ItemWeights, restaurants: DataFrame) -> DataFrame:
    """Return ``row_id``, ``restaurant_id`` and ``predicted_rating`` for each restaurant."""
    predictions = model.predict(restaurants, _items(), "row_id", "predicted_rating")
    return predictions.select("row_id", "restaurant_id", "predicted_rating")


def build_weight_report(model: ItemWeights) -> DataFrame:
    """Return the restaurant count and weight per ``item_kind`` and ``item``, plus a row for the intercept."""
    schema = "item_kind string, item string, restaurants bigint, weight double"
    intercept = {
        "item_kind": "intercept",
        "item": "intercept",
        "restaurants": model.rows,
        "weight": model.intercept,
    }
    weights = model.table.select("item.kind", "item.name", "rows", "weight")
    return create_literal_table(weights.sparkSession, [intercept], schema).union(
        weights
    )


def _items() -> Column:
    def tag_items(kind: str, names: Column) -> Column:
        names_or_empty = coalesce(names, array())
        return transform(
            names_or_empty,
            lambda name: struct(lit(kind).alias("kind"), name.alias("name")),
        )

    return concat(
        tag_items("cuisine", col("cuisines")), tag_items("word", tokenize_reviews())
    )
