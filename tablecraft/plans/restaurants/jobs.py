"""Restaurant jobs over the ``restaurants``, ``gazetteer`` and ``lexicon_lines`` tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.columns import recode
from tablecraft.operators.association import (
    compute_correlations,
    compute_pca_weights,
    replace_with_principal_component,
)
from tablecraft.operators.distributions import find_outliers, summarize_linear_and_log
from tablecraft.operators.evaluation import evaluate_regression
from tablecraft.operators.profiling import get_example_values, profile_columns
from tablecraft.operators.vocabulary import rank_items
from tablecraft.plans.restaurants import (
    chains,
    cities,
    cuisines,
    exploration,
    feature_table,
    loading,
    prices,
    reviews,
)
from tablecraft.plans.restaurants.feature_table import FeatureTable
from tablecraft.plans.restaurants.item_ratings import (
    RIDGE_PENALTY,
    fit_item_ratings,
    predict_from_items,
    build_weight_report,
)
from tablecraft.plans.restaurants.rating_model import RATING_FOREST, predict_ratings
from tablecraft.sources.csv_files import CsvLayout
from tablecraft.sources.editions import publish
from tablecraft.sources.tables import read_table
from tablecraft.sources.word_lists import parse_word_lists, read_list_lines
from tablecraft.sources.workspace import store_with_metrics


def _load_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.normalize_restaurants(read_table(spark, data_dir, "restaurants"))


def _load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_word_lists(read_table(spark, data_dir, "lexicon_lines"))


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    restaurants, gazetteer = (
        read_table(spark, data_dir, name) for name in ("restaurants", "gazetteer")
    )
    return restaurants, gazetteer, _load_lexicon(spark, data_dir)


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _load_restaurants(spark, data_dir)
    return cities.fit_ranking_features(df)(
        cities.with_city_attributes(df, read_table(spark, data_dir, "gazetteer"))
    )


def _get_candidate_paths(name: str, *directories: str | None) -> list[str]:
    return [f"{directory}/{name}" for directory in directories if directory]


def restaurant_load_dedup(
    spark: SparkSession,
    files_dir: str,
    fallback_dir: str | None = None,
    output_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load ``train.csv`` and ``test.csv`` into one table, deduplicating venues within each file.

    Files missing from ``files_dir`` are read from ``fallback_dir``. See ``CsvLayout`` for the other options.
    """
    train_paths, test_paths = (
        _get_candidate_paths(name, files_dir, fallback_dir)
        for name in ("train.csv", "test.csv")
    )
    venues = loading.deduplicate_venues(
        loading.read_restaurant_files(
            spark, train_paths, test_paths, CsvLayout(headers, multiline)
        )
    )
    with publish(spark, output_dir, "venues") as output:
        write = partial(output.write_table, "venues")
        stored, metrics = store_with_metrics(
            write, venues, {"shape": loading.table_shape(venues)}
        )
        output.write_report("shape", json.loads(metrics["shape"]))
    return stored


def lexicon_load(
    spark: SparkSession,
    files_dir: str,
    fallback_dir: str | None = None,
    lists: Sequence[str] = ("positive", "negative"),
) -> DataFrame:
    """Load the ``<list>.txt`` word lists (UTF-8 or Latin-1) into one table of distinct words.

    Files missing from ``files_dir`` are read from ``fallback_dir``.
    """
    paths_by_list = {
        name: _get_candidate_paths(f"{name}.txt", files_dir, fallback_dir)
        for name in lists
    }
    return parse_word_lists(read_list_lines(spark, paths_by_list))


def restaurant_chain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's chain size and class, and the number of restaurants in its city."""
    df = _load_restaurants(spark, data_dir)
    return chains.fit_chain_features(df)(df).select(
        "row_id", "count_in_chain", "chain_class", "count_in_city"
    )


def restaurant_chain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chains of each size to show market concentration."""
    return chains.count_chains_by_size(read_table(spark, data_dir, "restaurants"))


def restaurant_cuisine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and count each restaurant's cuisines, flag missing lists and label-encode the full list."""
    df = _load_restaurants(spark, data_dir)
    return cuisines.fit_cuisine_features(df)(df).select(
        "row_id", "cuisines", *feature_table.CUISINE_FEATURES
    )


def restaurant_cuisine_rarity(
    spark: SparkSession,
    data_dir: str,
    common_share: float = cuisines.COMMON_SHARE,
    rare_share: float = cuisines.RARE_SHARE,
) -> DataFrame:
    """Flag restaurants that serve a common cuisine and those that serve a rare one."""
    df = _load_restaurants(spark, data_dir)
    transform = cuisines.fit_cuisine_rarity(
        rank_items(df, "cuisines"), common_share, rare_share
    )
    return transform(df).select("row_id", *feature_table.RARITY_FEATURES)


def restaurant_cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines by frequency and flag the common and rare ones."""
    return cuisines.count_cuisines(_load_restaurants(spark, data_dir))


def restaurant_cuisine_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 1.0,
    allowed: Sequence[str] | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Write one 0/1 column per cuisine, and return the same indicators as an array.

    ``coverage`` keeps only the most frequent cuisines that make up that share of occurrences, and
    ``allowed`` further restricts them by name. ``sparse`` writes one array of indices instead of the columns.
    """
    df = _load_restaurants(spark, data_dir).select("row_id", "cuisines")
    encoder = cuisines.cuisine_indicators(
        rank_items(df, "cuisines"), coverage, allowed, sparse
    )
    with publish(spark, output_dir, "cuisine_indicators") as output:
        stored = output.write_tables(
            {"indicators": encoder.encode(df, "cuisines"), "legend": encoder.legend}
        )
    return encoder.gather(stored["indicators"], "cuisine_indicators")


def restaurant_city_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city attributes and a local cuisine flag for restaurants in cities with tourist counts."""
    enriched = cities.with_city_attributes(
        _load_restaurants(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )
    df = enriched.filter(cities.HAS_TOURIST_COUNT)
    city_cols = [
        "city_is_the_capital",
        "population_city",
        "count_city_tourists",
        "local_cuisine",
    ]
    return cities.fit_country_codes(df)(df).select(
        "row_id", "city", "country", "code_country", *city_cols
    )


def restaurant_ranking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each restaurant's within-city ranking so that it is comparable across cities of any size."""
    return _ranked(spark, data_dir).select(
        "row_id", "mean_ranking_on_city", *feature_table.RANKING_FEATURES
    )


def restaurant_ranking_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce three highly correlated ranking features to one principal component, fitted on the training rows."""
    df = _ranked(spark, data_dir)
    ranking_cols = ["total_ranking", "standard_ranking", "norm_ranking_on_max_rank"]
    weights = compute_pca_weights(df.filter("is_train = 1"), ranking_cols)
    return replace_with_principal_component(
        df.select("row_id", *ranking_cols), ranking_cols, weights, "ranking_component"
    )


def restaurant_price_features(
    spark: SparkSession, data_dir: str, fill_level: int = prices.DEFAULT_PRICE_LEVEL
) -> DataFrame:
    """Map each restaurant's price symbol to a numeric level and add the city-level price feature."""
    df = _load_restaurants(spark, data_dir)
    features = prices.fit_price_features(df, fill_level)(df)
    return features.select(
        "row_id", "price_level", "price_label", "empty_price_range", "price_in_city"
    )


def restaurant_city_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by price level and restaurant count."""
    return prices.rank_city_prices(_load_restaurants(spark, data_dir))


def restaurant_price_fill_report(
    spark: SparkSession, data_dir: str, fill_level: int = prices.DEFAULT_PRICE_LEVEL
) -> DataFrame:
    """Report how imputing missing prices affects the price levels of the training rows."""
    return prices.build_imputation_report(
        read_table(spark, data_dir, "restaurants").filter("is_train = 1"), fill_level
    )


def restaurant_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, positive and negative words in each restaurant's reviews."""
    transform = reviews.fit_sentiment(_load_lexicon(spark, data_dir))
    return transform(read_table(spark, data_dir, "restaurants")).select(
        "row_id", *feature_table.SENTIMENT_FEATURES
    )


def restaurant_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, time span and recency of each restaurant's dated reviews."""
    df = read_table(spark, data_dir, "restaurants")
    return reviews.fit_review_dates(df)(df).select(
        "row_id", *feature_table.DATE_FEATURES
    )


def restaurant_review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank review words by frequency and flag the head and tail of the distribution."""
    return reviews.build_review_vocabulary(read_table(spark, data_dir, "restaurants"))


def restaurant_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: data type, completeness, distinct count and the first three values."""
    df = read_table(spark, data_dir, "restaurants")
    examples = recode(
        "column_name", get_example_values(df, ["row_id"]), "array<string>"
    )
    return profile_columns(df).drop("is_constant").withColumn("examples", examples)


def restaurant_linear_log_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize skewed training features on linear and log scales, and write all rows with log columns added."""
    df = read_table(spark, data_dir, "restaurants")
    with publish(spark, output_dir, "restaurants_with_logs") as output:
        output.write_table("restaurants", exploration.with_logs(df))
    return summarize_linear_and_log(
        df.filter("is_train = 1"), exploration.SKEWED_MEASURES
    )


def restaurant_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ranking and review count outliers in the training rows, on linear and log scales."""
    train_df = read_table(spark, data_dir, "restaurants").filter("is_train = 1")
    return find_outliers(train_df, exploration.SKEWED_MEASURES, "row_id").report


def restaurant_top_city_histograms(
    spark: SparkSession, data_dir: str, top: int = 10, bins: int = 200
) -> DataFrame:
    """Compute a ranking histogram for each of the ``top`` cities by restaurant count."""
    return exploration.compute_top_city_histograms(
        _load_restaurants(spark, data_dir), top, bins
    )


def restaurant_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Write the scaled, all-numeric feature table and report its shape after each stage.

    Returns the stored table with its cuisine columns combined into one array. ``sparse`` writes one
    array of indices instead of a column per cuisine.
    """
    table = FeatureTable.build(*_load_inputs(spark, data_dir))
    features, encoder = table.model_ready(sparse)
    with publish(spark, output_dir, "restaurant_features") as output:
        write = partial(output.write_table, "features")
        stored, metrics = store_with_metrics(
            write, features, {"shape": loading.table_shape(features)}
        )
        output.write_table("cuisine_legend", encoder.legend)
        output.write_report(
            "stages", table.shapes | {"stored": json.loads(metrics["shape"])}
        )
    return encoder.gather(stored, "cuisine_indicators")


def restaurant_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the rating over the training rows.

    Scaling does not affect correlation, so the unscaled features are used.
    """
    features = FeatureTable.build(*_load_inputs(spark, data_dir)).unscaled
    return compute_correlations(
        features.filter("is_train = 1"), ["rating", *feature_table.FEATURES]
    )


def restaurant_item_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit a ridge regression of rating on cuisines and review words, and write the weights and test predictions.

    ``penalty`` is the L2 regularization strength, which shrinks the weights of rare items.
    """
    df = _load_restaurants(spark, data_dir)
    model = fit_item_ratings(df, penalty)
    with publish(spark, output_dir, "restaurant_item_weights") as output:
        predictions = predict_from_items(model, df.filter("is_train = 0"))
        return output.write_tables(
            {"weights": build_weight_report(model), "predictions": predictions}
        )["weights"]


def restaurant_rating_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = RATING_FOREST.trees,
    depth: int = RATING_FOREST.depth,
) -> DataFrame:
    """Predict every restaurant's rating, report the holdout error and export the test predictions as CSV."""
    predictions = predict_ratings(
        *_load_inputs(spark, data_dir), replace(RATING_FOREST, trees=trees, depth=depth)
    )
    with publish(spark, output_dir, "restaurant_ratings") as output:
        stored = output.write_table("predictions", predictions)
        holdout_df = stored.filter("split_name = 'holdout'")
        output.write_report(
            "holdout_errors",
            evaluate_regression(holdout_df, "rating", "predicted_rating"),
        )
        test_df = stored.filter("is_train = 0")
        output.write_csv(
            "submission", test_df.select("row_id", "restaurant_id", "predicted_rating")
        )
    return stored.select("row_id", "split_name", "rating", "predicted_rating")
