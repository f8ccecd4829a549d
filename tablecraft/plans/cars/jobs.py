"""Car pricing jobs that read the ``offer_pages`` and ``cars_to_score`` tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.models.deep_forest import DeepForest
from tablecraft.models.forest_search import draw_forests
from tablecraft.models.trees import PATIENCE, Boosting, TreeModel
from tablecraft.operators.profiling import classify_columns, profile_columns
from tablecraft.operators.sampling import SEED, sample_rows
from tablecraft.plans.cars import (
    appraisal,
    equipment,
    features,
    harmonize,
    inspection,
    pricing,
    vocabulary,
)
from tablecraft.plans.cars.harmonize import FEATURES, KEY_COLUMNS
from tablecraft.plans.listings.offers import LISTING_COLUMNS, parse_listings
from tablecraft.session import run_concurrently
from tablecraft.sources.editions import Editions, resolve_output_dir, publish
from tablecraft.sources.tables import read_table, stream_table
from tablecraft.sources.workspace import materialize, stage
from tablecraft.streaming.car_prices import follow_cars
from tablecraft.streaming.sinks import read_batches

FOREST_TREES, FOREST_DEPTH = 300, None
BOOSTING_ITERATIONS = 50
BOOSTING_DEPTH = 6
TUNED_BOOSTING_DEPTH = 12


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_pages", spread=True)


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars_to_score")


def _load_harmonized_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize.harmonize_listings(
        _read_pages(spark, data_dir), _read_cars(spark, data_dir)
    )


def _load_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(pricing.priced_listings(_load_harmonized_listings(spark, data_dir)))


def car_source_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the two sources column by column to find what must be harmonised before the union.

    Also reports an example row from each source and the number of columns flagged by each check.
    """
    sources = inspection.select_raw_sources(
        parse_listings(_read_pages(spark, data_dir)), _read_cars(spark, data_dir)
    )
    with publish(spark, output_dir, "car_source_comparison") as output:
        comparison, *examples = run_concurrently(
            spark,
            [
                partial(
                    output.write_table, "columns", inspection.compare_sources(sources)
                ),
                *(partial(inspection.one_example, df) for df in sources.values()),
            ],
        )
        output.write_report("examples", dict(zip(sources, examples)))
        output.write_report(
            "flagged_columns", inspection.count_comparison_flags(comparison)
        )
    return comparison


def car_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scoring set with exact null counts and approximate distinct counts, without shuffling values."""
    return profile_columns(_read_cars(spark, data_dir), exact=False).selectExpr(
        "column_name",
        "total_rows",
        "null_rows",
        "distinct_values AS distinct_estimate",
        "is_constant",
    )


def car_spot_check_sample(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = SEED
) -> DataFrame:
    """Sample a few cars for manual review. The sample is deterministic for a given seed."""
    cars = _read_cars(spark, data_dir).select(
        "sell_id", "brand", "model_name", "production_date", "mileage"
    )
    return sample_rows(cars, ["sell_id"], size, seed).select("draw_no", *cars.columns)


def car_body_type_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise body types in both sources to the short names used in the scoring set."""
    scoring_df = harmonize.rows_to_score(_read_cars(spark, data_dir))
    crawled = harmonize.with_short_body_type(
        harmonize.extract_crawled_rows(_read_pages(spark, data_dir), ["body_type"]),
        scoring_df,
    )
    return harmonize.union_sources(crawled, scoring_df, ["body_type"])


def car_code_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the codes in every crawled offer to the display labels used in the scoring set."""
    return harmonize.with_display_words(
        parse_listings(_read_pages(spark, data_dir), list(vocabulary.DISPLAY_LABELS))
    )


def car_ownership_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months of ownership from the purchase date (crawled listings) or duration text (scoring set)."""
    purchase_dates = harmonize.extract_crawled_rows(
        _read_pages(spark, data_dir), ["purchase_year", "purchase_month"]
    )
    crawled = purchase_dates.withColumn(
        "ownership_months", harmonize.compute_ownership_months()
    )
    return harmonize.union_sources(
        crawled,
        harmonize.rows_to_score(_read_cars(spark, data_dir)),
        ["ownership_months"],
    )


def car_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract engine size, power, a hybrid flag and seller type from the free text in both sources."""
    crawled = harmonize.extract_crawled_rows(
        _read_pages(spark, data_dir), harmonize.TEXT_SOURCE_COLUMNS
    )
    text_df = harmonize.union_sources(
        crawled,
        harmonize.rows_to_score(_read_cars(spark, data_dir)),
        harmonize.TEXT_SOURCE_COLUMNS,
    )
    return harmonize.with_text_features(text_df).select(
        *KEY_COLUMNS, *harmonize.TEXT_FEATURES
    )


def car_equipment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and label-encode the equipment in both sources, and write the shared vocabulary."""
    crawled = harmonize.extract_crawled_rows(
        _read_pages(spark, data_dir), ["equipment_dict"]
    )
    combined_df = harmonize.union_sources(
        crawled,
        harmonize.rows_to_score(_read_cars(spark, data_dir)),
        ["equipment_dict"],
    )
    encoded_df, item_lookup = equipment.with_item_codes(
        stage(equipment.extract_equipment_lists(combined_df))
    )
    with publish(spark, output_dir, "car_equipment") as output:
        output.write_table("items", item_lookup)
    return encoded_df


def car_equipment_premiums(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate the relative price premium of each equipment item, controlling for model and year."""
    return equipment.estimate_price_premiums(
        stage(
            harmonize.extract_crawled_rows(
                _read_pages(spark, data_dir), equipment.PREMIUM_INPUT_COLUMNS
            )
        ),
        penalty,
    )


def car_brand_collapse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge brands absent from the scoring set into one category, write the listings, and return counts per brand."""
    merged_df = features.with_merged_brands(
        parse_listings(_read_pages(spark, data_dir)), _read_cars(spark, data_dir)
    )
    with publish(spark, output_dir, "listings_by_scored_brand") as output:
        saved_df = output.write_table("listings", merged_df)
    return features.count_listings_by_brand(saved_df)


def car_listing_harmonize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both sources as one table with a shared vocabulary, derived features and missing values filled.

    Also writes data quality checks: source comparisons before and after harmonisation, column profiles
    before and after filling nulls, and the percentage of rows with no ownership duration.
    """
    columns = list(dict.fromkeys([*LISTING_COLUMNS, *harmonize.CRAWLED_SOURCE_COLUMNS]))
    cars = _read_cars(spark, data_dir)
    offers = stage(
        parse_listings(_read_pages(spark, data_dir), columns).filter("NOT hidden")
    )
    unfilled_df = stage(
        harmonize.union_aligned_sources(*harmonize.align_sources(offers, cars))
    )
    filled_df = harmonize.fill_missing_values(unfilled_df)
    with publish(spark, output_dir, "harmonized_listings") as output:
        saved_df = output.write_tables(
            {
                "listings": filled_df,
                "sources_before": inspection.compare_sources(
                    inspection.select_raw_sources(offers, cars)
                ),
                "sources_after": inspection.compare_sources(
                    inspection.split_harmonized_sources(unfilled_df)
                ),
                "profile_before_filling": profile_columns(
                    unfilled_df.drop(*KEY_COLUMNS)
                ),
                "profile_after_filling": profile_columns(filled_df.drop(*KEY_COLUMNS)),
            }
        )["listings"]
        output.write_report(
            "ownership",
            saved_df.agg(inspection.percent_missing_ownership()).first().asDict(),
        )
    return saved_df


def car_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a numeric feature matrix from the harmonised listings, with encoding and scaling shared across sources.

    Writes the column roles, training features, training prices and scoring rows as separate tables.
    """
    listings = stage(_load_harmonized_listings(spark, data_dir))
    matrix = stage(features.build_feature_matrix(listings))
    with publish(spark, output_dir, "car_feature_matrix") as output:
        output.write_tables(
            {
                "roles": classify_columns(
                    listings.select(*FEATURES, "price"), {"price": "target"}
                ),
                "training_features": matrix.filter("is_train = 1").drop(
                    "is_train", "price"
                ),
                "training_prices": matrix.filter("is_train = 1").select(
                    *KEY_COLUMNS, "price"
                ),
                "rows_to_score": matrix.filter("is_train = 0").drop(
                    "is_train", "price"
                ),
            }
        )
    return matrix


def car_seller_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count private seller and showroom listings in each source to compare their distributions."""
    return inspection.summarize_seller_types(_load_harmonized_listings(spark, data_dir))


def car_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature by how well it separates the price quartiles."""
    return features.compute_feature_scores(_load_priced_listings(spark, data_dir))


def car_category_price_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    smoothing: float = 1.0,
) -> DataFrame:
    """Target-encode the categorical features on log price and write the encoding tables.

    Priced listings are assigned to ``folds`` round-robin in key order and encoded out of fold.
    All other rows, and the saved tables, use encodings fitted on every priced listing.
    """
    encoded_df, encodings = features.with_target_encoding(
        stage(_load_harmonized_listings(spark, data_dir)), folds, smoothing
    )
    with publish(spark, output_dir, "car_category_price_codes") as output:
        output.write_table("codes", encodings, partition_by=["column_name"])
    return encoded_df


def car_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the cars' numeric features into all polynomial terms up to degree two."""
    return features.build_polynomial_features(_read_cars(spark, data_dir))


def car_price_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the median price for each listing's engine size and report the baseline holdout error."""
    priced_df = pricing.priced_listings(_load_harmonized_listings(spark, data_dir))
    df = materialize(priced_df.select(*KEY_COLUMNS, "engine", "price", "held_out"))
    predictions = pricing.with_engine_median(df, df.filter("NOT held_out")).select(
        *df.columns, "predicted_price"
    )
    with publish(spark, output_dir, "car_price_baseline") as output:
        output.write_report(
            "holdout_errors", pricing.held_out_errors(predictions, "predicted_price")
        )
    return predictions


def car_price_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the engine-size median baseline, overall and per brand."""
    train_df = materialize(
        _load_harmonized_listings(spark, data_dir)
        .filter("is_train = 1")
        .select("brand", "engine", "price")
    )
    return pricing.errors_by_brand(pricing.with_engine_median(train_df, train_df))


def car_price_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Fit and save a random forest, report its holdout error, and predict with the original and reloaded models."""
    priced_df = _load_priced_listings(spark, data_dir)
    model = pricing.training_set(priced_df.filter("NOT held_out")).fit(
        DeepForest(trees, depth)
    )
    with publish(spark, output_dir, "car_price_forest") as output:
        model.save(spark, output.path("model"))
        reloaded_model = TreeModel.load(spark, output.path("model"))
        predictions = reloaded_model.predict(
            model.predict(priced_df, "predicted_price"), "reloaded_price"
        )
        saved_df = output.write_table(
            "predictions", predictions.drop("is_train", *FEATURES)
        )
        output.write_report(
            "holdout_errors", pricing.held_out_errors(saved_df, "predicted_price")
        )
    return saved_df


def car_price_importances(
    spark: SparkSession,
    data_dir: str,
    trees: int = FOREST_TREES,
    depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Rank features by permutation importance, measured as the increase in the random forest's holdout MAPE."""
    return appraisal.price_importances(
        _load_priced_listings(spark, data_dir), DeepForest(trees, depth)
    )


def car_price_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.9,
    trees: int = FOREST_TREES,
    depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Compute prediction intervals for the scoring and holdout sets, and flag asking prices outside them.

    ``coverage`` is the target fraction of actual prices inside their interval. Saves the calibrated forest
    and reports empirical coverage on listings used for neither training nor calibration.
    """
    intervals, calibrated_model = appraisal.price_ranges(
        _load_harmonized_listings(spark, data_dir), DeepForest(trees, depth), coverage
    )
    with publish(spark, output_dir, "car_price_ranges") as output:
        calibrated_model.save(spark, output.path("model"))
        saved_df = output.write_table("ranges", intervals)
        output.write_report("holdout_coverage", appraisal.range_report(saved_df))
    return saved_df


def car_price_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = BOOSTING_ITERATIONS,
    depth: int = BOOSTING_DEPTH,
) -> DataFrame:
    """Fit and save gradient-boosted trees on price and on log price, and report each model's holdout error."""
    priced_df = _load_priced_listings(spark, data_dir)
    targets = {"predicted_raw": pricing.PRICE, "predicted_log": pricing.LOG_PRICE}
    with publish(spark, output_dir, "car_price_boosted") as output:

        def fit_and_save(name: str) -> TreeModel:
            model = pricing.fit_boosted(
                priced_df, targets[name], Boosting(iterations, depth)
            )
            model.save(spark, output.path(f"models/{name}"))
            return model

        predictions = priced_df
        for name, model in zip(
            targets,
            run_concurrently(spark, [partial(fit_and_save, name) for name in targets]),
        ):
            predictions = model.predict(predictions, name)
        saved_df = output.write_table(
            "predictions", predictions.drop("is_train", *FEATURES)
        )
        output.write_report(
            "holdout_errors",
            {name: pricing.held_out_errors(saved_df, name) for name in targets},
        )
    return saved_df


def car_price_boosting_rounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = BOOSTING_ITERATIONS,
    depth: int = BOOSTING_DEPTH,
    logarithmic: bool = False,
) -> DataFrame:
    """Return the holdout error after each boosting iteration and save the model at its best iteration."""
    target = pricing.LOG_PRICE if logarithmic else pricing.PRICE
    error_history, model = pricing.trace_boosting(
        _load_priced_listings(spark, data_dir), target, Boosting(iterations, depth)
    )
    with publish(spark, output_dir, "car_price_boosting_rounds") as output:
        model.save(spark, output.path("model"))
    return error_history


def car_price_boosted_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = BOOSTING_ITERATIONS,
    depth: int = TUNED_BOOSTING_DEPTH,
    learning_rates: Sequence[float] = (0.13, 0.14, 0.15),
) -> DataFrame:
    """Grid search the boosted model's learning rate on the holdout set and save the best model."""
    priced_df = _load_priced_listings(spark, data_dir)
    comparison, best_params, model = pricing.compare_learning_rates(
        priced_df, Boosting(iterations, depth), learning_rates
    )
    with publish(spark, output_dir, "car_price_boosted_grid") as output:
        model.save(spark, output.path("model"))
        output.write_report("best_settings", vars(best_params))
    return comparison


def car_price_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draws: int = 100,
    folds: int = 3,
    trees: Sequence[int] = (100, 200, 300, 400),
    depths: Sequence[int | None] = (5, 7, 9, 11, 13, 15, None),
    exhaustive: bool = False,
) -> DataFrame:
    """Run a cross-validated random search over the forest's hyperparameters and report the best configuration.

    The first candidate is always the default forest used by the other jobs. Sampled candidates vary ``trees``,
    ``depths``, minimum rows per split and leaf, features per split and bootstrapping. Unless ``exhaustive``
    is set, candidates start with a fraction of their trees and only the finalists are trained in full.
    The 20% holdout set is excluded, so it can still give an unbiased evaluation of the selected forest.
    """
    param_grid = {
        "trees": trees,
        "depth": depths,
        "min_split_rows": (2, 5, 10),
        "min_leaf_rows": (1, 2, 4),
        "feature_subset": ("all", "sqrt"),
        "bootstrap": (True, False),
    }
    candidates = list(
        dict.fromkeys(
            [DeepForest(FOREST_TREES, FOREST_DEPTH), *draw_forests(param_grid, draws)]
        )
    )
    train_df = _load_priced_listings(spark, data_dir).filter("NOT held_out")
    comparison, best_params = pricing.search_forests(
        train_df, candidates, folds, exhaustive
    )
    with publish(spark, output_dir, "car_price_forest_search") as output:
        output.write_report("best_settings", vars(best_params))
    return comparison


def car_price_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    iterations: int = 5000,
    patience: int = PATIENCE,
    boosting_depth: int = 4,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Rank a long boosting run, an unlimited-depth random forest and the baseline on the same holdout set.

    Boosting stops early after ``patience`` iterations without an improvement in holdout error, and the
    model is saved at its best iteration. Also reports each model's holdout MAPE and runtime.
    """
    boosting_params = Boosting(
        iterations, boosting_depth, learning_rate, feature_subset="onethird"
    )
    results = pricing.compare_models(
        _load_priced_listings(spark, data_dir),
        DeepForest(trees),
        boosting_params,
        patience,
    )
    metrics = {
        name: {"trees": result.trees, "mape": result.mape, "seconds": result.seconds}
        for name, result in results.items()
    }
    with publish(spark, output_dir, "car_price_model_comparison") as output:
        results["boosted"].model.save(spark, output.path("boosted_model"))
        output.write_report("models", metrics)
        return output.write_table("predictions", pricing.ranked_predictions(results))


def car_price_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = FOREST_TREES,
    depth: int | None = FOREST_DEPTH,
    iterations: int = BOOSTING_ITERATIONS,
    boosting_depth: int = BOOSTING_DEPTH,
    folds: int = 3,
) -> DataFrame:
    """Score both sources with a blend of the forest and boosted trees, fitting weights on out-of-fold predictions."""
    estimators = DeepForest(trees, depth), Boosting(iterations, boosting_depth)
    predictions = pricing.blend(
        _load_harmonized_listings(spark, data_dir), *estimators, folds
    )
    with publish(spark, output_dir, "car_price_blend") as output:
        saved_df = output.write_table("predictions", predictions)
        evaluation_df = saved_df.withColumn("held_out", col("fold_no") == 0)
        prediction_columns = ("forest_price", "boosted_price", "blended_price")
        output.write_report(
            "holdout_errors",
            {
                name: pricing.held_out_errors(evaluation_df, name)
                for name in prediction_columns
            },
        )
    return saved_df


def car_price_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int = 1,
    trees: int = FOREST_TREES,
    depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Fit a random forest on all priced listings and export its predictions for the scoring set as CSV.

    Each ``version`` is a separate output, and rerunning a version overwrites it.
    """
    model = pricing.training_set(_load_priced_listings(spark, data_dir)).fit(
        DeepForest(trees, depth)
    )
    predictions = pricing.quote_prices(model, _read_cars(spark, data_dir))
    with publish(spark, output_dir, f"car_prices_v{version}") as output:
        output.write_csv("submission", predictions)
    return output.read_csv("submission", predictions.schema)


def car_price_score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trees: int = FOREST_TREES,
    depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Append streaming price predictions for new cars to a table, and return it joined to the batch predictions.

    The first run fits and saves the model. Later runs with the same ``output_dir`` load that model
    and resume from the checkpoint, processing only new files.
    """
    base_dir = resolve_output_dir(spark, output_dir, "streamed_car_prices")
    cars = _read_cars(spark, data_dir)
    model_store = Editions(spark, base_dir, "models")
    if model_store.current() is None:
        with model_store.publish() as output:
            fitted_model = pricing.training_set(
                _load_priced_listings(spark, data_dir)
            ).fit(DeepForest(trees, depth))
            fitted_model.save(spark, output.path("model"))
            output.write_table(
                "body_types", harmonize.body_types(harmonize.rows_to_score(cars))
            )
    model = TreeModel.load(spark, model_store.current().path("model"))

    cars_stream = stream_table(spark, data_dir, "cars_to_score", files_per_batch)
    price_sink = Editions(spark, base_dir, "prices", sole_writer=True)
    follow_cars(
        cars_stream, model, price_sink, f"{base_dir}/progress"
    ).awaitTermination()
    batch_predictions = pricing.quote_prices(model, cars)
    stream_predictions = read_batches(price_sink, "sell_id bigint, price bigint")
    return stream_predictions.join(
        batch_predictions.select("sell_id", col("price").alias("batch_price")),
        "sell_id",
        "left",
    )
