"""Feature engineering for the harmonised listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit

from tablecraft.functions.columns import flag
from tablecraft.functions.numbers import quadratic_terms
from tablecraft.operators.association import (
    compute_anova_scores,
    compute_mutual_information,
)
from tablecraft.operators.cleaning import replace_unseen_categories
from tablecraft.operators.encoding import TargetCodes, fit_label_encoder
from tablecraft.operators.ordering import with_row_number
from tablecraft.operators.quantiles import QUARTILES, summarize
from tablecraft.operators.scaling import Scaler
from tablecraft.plans.cars.harmonize import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FLAG_FEATURES,
    KEY_COLUMNS,
    NUMERIC_FEATURES,
)
from tablecraft.session import run_concurrently

POLYNOMIAL_INPUTS = ("mileage", "model_date", "number_of_doors", "production_date")


def build_feature_matrix(listings: DataFrame) -> DataFrame:
    """Label-encode categorical features and min-max scale numeric ones, fitting on both sources together."""
    encoder, scaler = run_concurrently(
        listings.sparkSession,
        [
            lambda: fit_label_encoder(listings, CATEGORICAL_FEATURES),
            lambda: Scaler.min_max(listings, NUMERIC_FEATURES),
        ],
    )
    return encoder.encode(scaler.transform(listings)).selectExpr(
        *KEY_COLUMNS, "is_train", "price", *FEATURES
    )


def compute_feature_scores(priced_df: DataFrame) -> DataFrame:
    """Score each feature's association with the listing's price quartile.

    Continuous features are scored with ``anova_f`` and discrete features with ``mutual_information``.
    Scores are only comparable within the same ``method``.
    """
    quartiles = summarize(priced_df, "price").select(*QUARTILES).first()
    binned_df = priced_df.withColumn(
        "price_class", sum(flag(col("price") > lit(quartile)) for quartile in quartiles)
    )
    continuous_features = [
        name for name in NUMERIC_FEATURES if name not in FLAG_FEATURES
    ]
    anova_scores = compute_anova_scores(
        binned_df, continuous_features, "price_class"
    ).selectExpr("feature", "'anova_f' AS method", "used_rows", "f_score AS score")
    mi_scores = compute_mutual_information(
        binned_df, [*CATEGORICAL_FEATURES, *FLAG_FEATURES], "price_class"
    ).selectExpr(
        "feature",
        "'mutual_information' AS method",
        "used_rows",
        "mutual_information AS score",
    )
    return anova_scores.unionByName(mi_scores)


def build_polynomial_features(
    cars: DataFrame, input_columns: Sequence[str] = POLYNOMIAL_INPUTS
) -> DataFrame:
    """Return each car's min-max scaled inputs and all their degree-two products as a ``terms`` array."""
    scaled_df = Scaler.min_max(cars, input_columns).transform(cars)
    return scaled_df.select(
        "sell_id", array(*quadratic_terms(input_columns).values()).alias("terms")
    )


def with_merged_brands(crawled: DataFrame, cars: DataFrame) -> DataFrame:
    """Replace brands absent from the scoring set with ``OTHER``, keeping the original as ``source_brand``."""
    return replace_unseen_categories(
        crawled.withColumn("source_brand", col("brand")), "brand", cars
    )


def count_listings_by_brand(merged_df: DataFrame) -> DataFrame:
    """Count listings and distinct source brands per brand in the output of ``with_merged_brands``."""
    return merged_df.groupBy("brand").agg(
        count("*").alias("listings"),
        count_distinct("source_brand").alias("source_brands"),
    )


def with_target_encoding(
    listings: DataFrame, folds: int, smoothing: float
) -> tuple[DataFrame, DataFrame]:
    """Target-encode the categorical features using out-of-fold log prices.

    Return each listing's ``fold_no`` and ``*_code`` columns, and the encoding table fitted on all priced listings.
    """
    df = listings.select(
        *KEY_COLUMNS,
        *CATEGORICAL_FEATURES,
        expr("IF(is_train = 1, ln(price), NULL) AS log_price"),
    )
    priced_df = with_row_number(df.filter("log_price IS NOT NULL"), KEY_COLUMNS, "fold")
    priced_df = priced_df.withColumn("fold", (col("fold") - 1) % folds)
    encoder = TargetCodes.fit(
        priced_df, CATEGORICAL_FEATURES, "log_price", "fold", folds, smoothing
    )
    combined_df = priced_df.unionByName(
        df.filter("log_price IS NULL"), allowMissingColumns=True
    )
    columns = [
        *KEY_COLUMNS,
        "int(fold + 1) AS fold_no",
        *(f"{name}_code" for name in CATEGORICAL_FEATURES),
    ]
    encoded_df = encoder.encode(combined_df, "{}_code", "fold").selectExpr(*columns)
    return encoded_df, encoder.table.selectExpr(
        "value", "codes[0] AS code", "column_name"
    )
