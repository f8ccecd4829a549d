import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablecraft.plans.restaurants import jobs, sql
from tablecraft.sources.csv_files import read_csv
from tests.models.newton import fit_ridge
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_current_version,
    executed_plans,
    parametrize_sql_jobs,
    run_sql,
    run_sql_to_pandas,
    write_tables,
)


@parametrize_sql_jobs(
    {
        jobs.restaurant_chain_features: sql.RESTAURANT_CHAIN_FEATURES,
        jobs.restaurant_chain_sizes: sql.RESTAURANT_CHAIN_SIZES,
        jobs.restaurant_cuisine_features: sql.RESTAURANT_CUISINE_FEATURES,
        jobs.restaurant_cuisine_rarity: sql.RESTAURANT_CUISINE_RARITY,
        jobs.restaurant_cuisine_counts: sql.RESTAURANT_CUISINE_COUNTS,
        jobs.restaurant_cuisine_indicators: sql.RESTAURANT_CUISINE_INDICATORS,
        jobs.restaurant_city_features: sql.RESTAURANT_CITY_FEATURES,
        jobs.restaurant_ranking_features: sql.RESTAURANT_RANKING_FEATURES,
        jobs.restaurant_price_features: sql.RESTAURANT_PRICE_FEATURES,
        jobs.restaurant_city_price_levels: sql.RESTAURANT_CITY_PRICE_LEVELS,
        jobs.restaurant_price_fill_report: sql.RESTAURANT_PRICE_FILL_REPORT,
        jobs.restaurant_review_sentiment: sql.RESTAURANT_REVIEW_SENTIMENT,
        jobs.restaurant_review_dates: sql.RESTAURANT_REVIEW_DATES,
        jobs.restaurant_review_vocabulary: sql.RESTAURANT_REVIEW_VOCABULARY,
        jobs.restaurant_column_profile: sql.RESTAURANT_COLUMN_PROFILE,
        jobs.restaurant_linear_log_summary: sql.RESTAURANT_LINEAR_LOG_SUMMARY,
        jobs.restaurant_outlier_report: sql.RESTAURANT_OUTLIER_REPORT,
        jobs.restaurant_top_city_histograms: sql.RESTAURANT_TOP_CITY_HISTOGRAMS,
        jobs.restaurant_feature_table: sql.RESTAURANT_FEATURE_TABLE,
        jobs.restaurant_feature_correlations: sql.RESTAURANT_FEATURE_CORRELATIONS,
    }
)
def test_matches_sql(compare_with_sql, job, statement):
    compare_with_sql(job, statement)


def test_loads_train_and_test_files_from_primary_or_fallback_dir(spark, tmp_path):
    header = "row_id,restaurant_id,id_ta,city,cuisine_style,ranking,price_range,review_count,reviews"
    (tmp_path / "first").mkdir()
    (tmp_path / "first/train.csv").write_text(
        f'{header},rating\n2,c,v1,B,,1,,,,4\n1,c,v1,A,"",NaN,,,,3\n'
    )
    (tmp_path / "test.csv").write_text(f"{header}\n3,c,v1,A,,2,,,\n")

    venues_df = jobs.restaurant_load_dedup(
        spark, str(tmp_path / "first"), str(tmp_path), str(tmp_path)
    )
    actual_df = venues_df.select(
        "row_id", "city", "cuisine_style", "ranking", "rating", "is_train", "copies"
    )
    assert_rows(
        actual_df, [(1, "A", None, None, 3.0, 1, 2), (3, "A", None, 2.0, 0.0, 0, 1)]
    )
    shape = get_current_version(spark, tmp_path, "venues").read_report("shape")
    assert shape == {"rows": 2, "training_rows": 1, "columns": 12}


def test_files_with_custom_headers_get_row_ids_in_read_order(spark, tmp_path):
    header = "City,Restaurant_id,ID_TA,Cuisine Style,Ranking,Price Range,Number of Reviews,Reviews,Link"
    (tmp_path / "train.csv").write_text(
        f"{header},Rating\nB,c,v2,,1,,7.0,,x,4\nA,c,v1,,2,,,,x,3\nC,c,v2,,3,,,,x,5\n"
    )
    (tmp_path / "test.csv").write_text(f"{header}\nD,c,v1,,2,,12,,x\n")
    header_mapping = {"Number of Reviews": "review_count"}
    venues_df = jobs.restaurant_load_dedup(
        spark, str(tmp_path), headers=header_mapping, multiline=False
    )
    expected = [(1, "B", 7, 4.0, 2), (2, "A", None, 3.0, 1), (4, "D", 12, 0.0, 1)]
    assert_rows(
        venues_df.select("row_id", "city", "review_count", "rating", "copies"), expected
    )


def test_chain_and_price_features_match_hand_computed_values(spark, tmp_path):
    rows = [
        ("a", "Porto", "$"),
        ("a", "Oporto", "$$$$"),
        ("b", "Rome", "$"),
        (None, None, None),
    ]
    columns = ("row_id", "restaurant_id", "city", "price_range")
    data_dir = write_tables(
        tmp_path,
        restaurants=[dict(zip(columns, (key, *row))) for key, row in enumerate(rows)],
    )
    expected_chains = [
        (0, 2, "several", 2),
        (1, 2, "several", 2),
        (2, 1, "single", 1),
        (3, None, None, None),
    ]
    assert_rows(jobs.restaurant_chain_features(spark, data_dir), expected_chains)
    expected_prices = [
        (0, 1, "low", 0, 1.0),
        (1, 3, "high", 0, 1.0),
        (2, 1, "low", 0, 0.0),
        (3, 2, None, 1, None),
    ]
    assert_rows(jobs.restaurant_price_features(spark, data_dir), expected_prices)


@pytest.mark.parametrize(
    "job, output, table",
    [
        (jobs.restaurant_cuisine_indicators, "cuisine_indicators", "indicators"),
        (jobs.restaurant_feature_table, "restaurant_features", "features"),
    ],
)
def test_high_cardinality_cuisines_each_get_an_indicator_column(
    spark, tmp_path, job, output, table
):
    cuisine_lists = [[f"c{number}" for number in range(2001)], ["c7"]]
    rows = [
        {
            "row_id": key,
            "id_ta": str(key),
            "city": "Rome",
            "is_train": 1,
            "cuisine_style": str(cuisines),
        }
        for key, cuisines in enumerate(cuisine_lists)
    ]
    cities = [{"row_id": 1, "city_ascii": "Rome", "tourists": 1.0}]
    job(
        spark,
        write_tables(tmp_path / "tables", restaurants=rows, gazetteer=cities),
        str(tmp_path),
    )
    stored_pdf = pd.read_parquet(
        get_current_version(spark, tmp_path, output).path(table)
    ).sort_values("row_id")
    assert all(map(pd.api.types.is_numeric_dtype, stored_pdf.dtypes))
    assert stored_pdf.filter(like="serves_").sum(axis=1).tolist() == [2001, 1]


def test_feature_table_aggregates_by_city_once_and_does_not_shuffle_reviews(
    spark, awkward_dir, as_if_large
):
    with executed_plans(spark) as plans:
        jobs.restaurant_feature_table(spark, awkward_dir)
    assert sum(bool(re.search(r"Keys \[1\]: \[city#", plan)) for plan in plans) == 1
    (feature_plan,) = (
        plan for plan in plans if "count_in_chain#" in plan and "reviews#" in plan
    )
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", feature_plan)
    assert shuffle_inputs and not any(
        "reviews#" in columns for columns in shuffle_inputs
    )


def test_lexicon_allows_word_in_both_sentiment_lists(spark, tmp_path):
    (tmp_path / "positive.txt").write_text("sharp\n")
    (tmp_path / "negative.txt").write_text("sharp\nsharp\n")
    lexicon_df = jobs.lexicon_load(spark, str(tmp_path / "absent"), str(tmp_path))
    assert_rows(lexicon_df, [("positive", "sharp", 1), ("negative", "sharp", 2)])


def test_feature_table_is_numeric_and_reports_stage_row_counts(
    spark, awkward_dir, tmp_path, as_if_large
):
    features_df = jobs.restaurant_feature_table(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(features_df, awkward_dir, sql.RESTAURANT_FEATURE_TABLE)

    version = get_current_version(spark, tmp_path, "restaurant_features")
    dtypes = dict(version.read_table("features").dtypes)
    assert set(dtypes.values()) == {"bigint", "int", "double"}
    assert {
        "serves_Grill",
        "serves_grill_2",
        "serves_Tea_Room",
        "serves_Café",
    } < dtypes.keys()
    assert [shape["rows"] for shape in version.read_report("stages").values()] == [
        12,
        10,
        7,
        7,
        7,
    ]


def test_log_features_are_stored_for_all_rows(spark, awkward_dir, tmp_path):
    jobs.restaurant_linear_log_summary(spark, awkward_dir, str(tmp_path))
    stored_df = get_current_version(
        spark, tmp_path, "restaurants_with_logs"
    ).read_table("restaurants")
    assert_rows(
        stored_df.where("row_id = 3").select("log_ranking", "log_review_count"),
        [(math.log(5), None)],
    )


def test_ranking_component_matches_numpy_pca(spark, learnable_dir):
    statement = f"FROM ({sql.RESTAURANT_RANKING_FEATURES}) JOIN restaurants USING (row_id) ORDER BY row_id"
    pdf = run_sql_to_pandas(learnable_dir, statement)
    features_pdf = pdf[
        ["total_ranking", "standard_ranking", "norm_ranking_on_max_rank"]
    ]
    weights = np.abs(np.linalg.svd(features_pdf[pdf.is_train == 1].corr()).U[:, 0])
    actual_pdf = (
        jobs.restaurant_ranking_component(spark, learnable_dir)
        .orderBy("row_id")
        .toPandas()
    )
    assert actual_pdf.ranking_component.tolist() == pytest.approx(
        list(features_pdf @ weights), nan_ok=True
    )


def test_predicted_ratings_beat_median_baseline_and_are_exported(
    spark, learnable_dir, tmp_path
):
    pdf = jobs.restaurant_rating_submission(
        spark, learnable_dir, str(tmp_path), trees=30, depth=7
    ).toPandas()
    input_pdf = pd.read_parquet(f"{learnable_dir}/restaurants.parquet")
    train_pdf, holdout_pdf = (
        pdf[pdf.split_name == name] for name in ("train", "holdout")
    )
    mae = (holdout_pdf.predicted_rating - holdout_pdf.rating).abs().mean()

    assert sorted(pdf.row_id) == sorted(input_pdf.row_id)
    assert pdf.predicted_rating.between(
        train_pdf.rating.min(), train_pdf.rating.max()
    ).all()
    assert mae <= 0.8 * (holdout_pdf.rating - train_pdf.rating.median()).abs().mean()
    version = get_current_version(spark, tmp_path, "restaurant_ratings")
    assert version.read_report("holdout_errors")["mae"] == pytest.approx(mae)
    assert (
        read_csv(spark, version.csv_path("submission")).count()
        == (input_pdf.is_train == 0).sum()
    )


def test_item_weights_and_predictions_match_exact_ridge_solution(
    spark, learnable_dir, tmp_path
):
    rows = run_sql(learnable_dir, sql.RESTAURANT_ITEMS)[1]
    train = [
        (items, rating)
        for _, is_train, rating, items in rows
        if is_train and rating is not None
    ]
    intercept, weights = fit_ridge(*zip(*train), penalty=10)
    actual = jobs.restaurant_item_weights(spark, learnable_dir, str(tmp_path)).collect()
    counts = Counter(item for items, _ in train for item in items)
    assert {row[:2]: row.restaurants for row in actual} == {
        ("intercept", "intercept"): len(train),
        **counts,
    }
    expected = {("intercept", "intercept"): intercept, **weights}
    assert {row[:2]: row.weight for row in actual} == pytest.approx(expected, abs=1e-4)

    predictions = (
        get_current_version(spark, tmp_path, "restaurant_item_weights")
        .read_table("predictions")
        .collect()
    )
    ratings = {
        key: intercept + sum(weights.get(item, 0) for item in items)
        for key, is_train, _, items in rows
        if not is_train
    }
    assert {row.row_id: row.predicted_rating for row in predictions} == pytest.approx(
        ratings, abs=1e-3
    )


def test_item_weights_without_rated_rows_return_only_null_intercept(spark, empty_dir):
    assert_rows(
        jobs.restaurant_item_weights(spark, empty_dir),
        [("intercept", "intercept", 0, None)],
    )
