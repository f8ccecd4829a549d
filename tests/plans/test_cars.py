import math

import numpy as np
import pandas as pd
import pytest
from tablecraft.plans.cars import jobs, sql
from tablecraft.plans.cars.harmonize import FEATURES, KEY_COLUMNS
from tablecraft.sources.csv_files import read_csv
from tests.awkward_tables import CARS_TO_SCORE, at, make_offer, make_page_body
from tests.support import (
    assert_rows,
    get_current_version,
    executed_plans,
    parametrize_sql_jobs,
    run_sql_to_pandas,
    write_tables,
)

SMALL_FOREST = {"trees": 30, "depth": 10}
SMALL_BOOSTING = {"iterations": 30, "depth": 4}


@parametrize_sql_jobs(
    {
        jobs.car_source_comparison: sql.CAR_SOURCE_COMPARISON,
        jobs.car_body_type_match: sql.CAR_BODY_TYPE_MATCH,
        jobs.car_code_recode: sql.CAR_CODE_RECODE,
        jobs.car_ownership_months: sql.CAR_OWNERSHIP_MONTHS,
        jobs.car_text_features: sql.CAR_TEXT_FEATURES,
        jobs.car_brand_collapse: sql.CAR_BRAND_COLLAPSE,
        jobs.car_listing_harmonize: sql.HARMONIZED_LISTINGS,
        jobs.car_feature_matrix: sql.CAR_FEATURE_MATRIX,
        jobs.car_seller_mix: sql.CAR_SELLER_MIX,
        jobs.car_category_price_codes: sql.CAR_CATEGORY_PRICE_CODES,
        jobs.car_polynomial_features: sql.CAR_POLYNOMIAL_FEATURES,
        jobs.car_price_error_metrics: sql.CAR_PRICE_ERROR_METRICS,
    }
)
def test_matches_sql(compare_with_sql, job, statement):
    compare_with_sql(job, statement)


@pytest.fixture(scope="module")
def listings(learnable_dir):
    return run_sql_to_pandas(learnable_dir, sql.HARMONIZED_LISTINGS)


def error_ratio_to_baseline(predictions: pd.DataFrame, prediction_col: str) -> float:
    holdout = predictions[predictions.held_out]
    baseline = predictions[~predictions.held_out].price.median()
    return (holdout[prediction_col] / holdout.price - 1).abs().mean() / (
        baseline / holdout.price - 1
    ).abs().mean()


def make_single_page_rows(*offers) -> list[tuple]:
    return [(1, 1, "ALFA", "007", 1, at("2020-12-05"), make_page_body(*offers))]


def test_harmonization_and_checks_read_and_parse_each_page_once(spark, awkward_dir):
    with executed_plans(spark) as plans:
        jobs.car_listing_harmonize(spark, awkward_dir).collect()
    (scan_plan,) = (plan for plan in plans if "body_json" in plan)
    assert len({line for line in scan_plan.splitlines() if "parseJson" in line}) == 1


def test_recode_maps_every_code_to_display_label(spark, tmp_path):
    colors = """
        040001 чёрный EE1D19 красный 0000CC синий CACECB серебристый 007F00 зелёный FAFBFB белый 97948F серый
        22A0F8 голубой 660099 пурпурный 200204 коричневый C49648 бежевый DEA522 золотистый 4A2197 фиолетовый
        FFD600 жёлтый FF8649 оранжевый FFC0CB розовый""".split()
    labels_by_codes = {
        ("AUTOMATIC", 1, "ORIGINAL", "LEFT", None): (
            "автоматическая",
            "1\xa0владелец",
            "Оригинал",
            "Левый",
            None,
        ),
        ("MECHANICAL", 2, "DUPLICATE", "RIGHT", None): (
            "механическая",
            "2\xa0владельца",
            "Дубликат",
            "Правый",
            None,
        ),
        ("ROBOT", 3, "original", None, False): (
            "роботизированная",
            "3 или более",
            None,
            None,
            "Не растаможен",
        ),
        ("VARIATOR", 4, None, None, True): (
            "вариатор",
            "3 или более",
            None,
            None,
            "Растаможен",
        ),
    }
    offers = [
        make_offer(
            color,
            color_hex=color,
            documents={
                "owners_number": owners,
                "pts": title,
                "custom_cleared": cleared,
            },
            vehicle_info={
                "tech_param": {"transmission": transmission},
                "steering_wheel": wheel,
            },
        )
        for color, (transmission, owners, title, wheel, cleared) in zip(
            colors[::2], [*labels_by_codes] * 4
        )
    ]
    expected = [
        (color, "RUB", *labels)
        for color, labels in zip(colors[1::2], [*labels_by_codes.values()] * 4)
    ]
    actual = jobs.car_code_recode(
        spark, write_tables(tmp_path, offer_pages=make_single_page_rows(*offers))
    )
    assert_rows(actual.drop("page_id", "offer_pos"), expected)


def test_keywords_set_seller_type_flags(spark, tmp_path):
    showroom_keywords = "traid-in|трейд-ин|дилер|в кредит|клиент|без комис|страховани|в наличии|выгодное пр|автокредит"
    flags_by_keyword = {
        "торг": (1, 0),
        "не нуждаюсь": (1, 0),
        "кредит": (0, 0),
    } | dict.fromkeys(showroom_keywords.split("|"), (0, 1))
    cars = [
        {"sell_id": sell_id, "description": keyword.upper() + "я" * 200}
        for sell_id, keyword in enumerate(flags_by_keyword)
    ]
    actual = jobs.car_text_features(spark, write_tables(tmp_path, cars_to_score=cars))
    expected = [
        (sell_id, *flags) for sell_id, flags in enumerate(flags_by_keyword.values())
    ]
    assert_rows(actual.select("source_id", "private_seller", "showroom"), expected)


def test_equipment_features_match_hand_computed_values(spark, tmp_path, any_size):
    cases = {
        '{"b": false, "\\u0061bs": true, "B": true, "b": true}': (
            ["B", "abs", "b"],
            3,
            0,
            [0, 1, 2],
        ),
        '{"abs": true, "abs": false, "c": "true", "d": 1, "e": {"f": true}}': (
            [],
            0,
            0,
            [],
        ),
        " {} ": ([], 0, 0, []),
        **dict.fromkeys(
            [None, "", "null", "[true]", '{"c": true', '{"c": true} x'], ([], 0, 1, [])
        ),
    }
    cars = [
        {"sell_id": sell_id, "equipment_dict": text}
        for sell_id, text in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        cars_to_score=cars,
        offer_pages=make_single_page_rows(make_offer("a")),
    )
    expected = [
        (1, 1, ["tow-hook"], 1, 0, [3]),
        *((sell_id, 0, *row) for sell_id, row in enumerate(cases.values())),
    ]
    assert_rows(jobs.car_equipment_features(spark, data_dir, str(tmp_path)), expected)
    items = get_current_version(spark, tmp_path, "car_equipment").read_table("items")
    assert_rows(items, [("B", 0), ("abs", 1), ("b", 2), ("tow-hook", 3)])


def test_source_comparison_reports_examples_and_flag_counts(
    spark, awkward_dir, tmp_path
):
    comparison = jobs.car_source_comparison(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    version = get_current_version(spark, tmp_path, "car_source_comparison")
    assert (
        version.read_report("flagged_columns")
        == comparison[["types_differ", "many_more_values"]].sum().to_dict()
    )
    examples = version.read_report("examples")
    assert examples["crawled"].keys() | examples["scored"].keys() == set(
        comparison.column_name
    )


def test_harmonization_checks_show_aligned_types_and_imputed_nulls(
    spark, awkward_dir, tmp_path
):
    jobs.car_listing_harmonize(spark, awkward_dir, str(tmp_path))
    version = get_current_version(spark, tmp_path, "harmonized_listings")
    assert not version.read_table("sources_before").where("types_differ").isEmpty()
    assert version.read_table("sources_after").where("types_differ").isEmpty()
    profiles = (
        version.read_table(f"profile_{stage}_filling") for stage in ("before", "after")
    )
    assert [
        profile.where("column_name = 'owners'").first().null_rows
        for profile in profiles
    ] == [8, 0]


def test_feature_matrix_writes_features_labels_and_scoring_rows(
    spark, awkward_dir, tmp_path
):
    matrix = jobs.car_feature_matrix(spark, awkward_dir, str(tmp_path))
    version = get_current_version(spark, tmp_path, "car_feature_matrix")
    train_df = version.read_table("training_features").join(
        version.read_table("training_prices"), list(KEY_COLUMNS)
    )
    assert_rows(train_df, matrix.where("is_train = 1").select(*train_df.columns))
    assert (
        version.read_table("rows_to_score").count()
        == matrix.where("is_train = 0").count()
    )


def test_approximate_profile_is_close_to_exact_profile(spark, learnable_dir):
    cars = pd.read_parquet(f"{learnable_dir}/cars_to_score.parquet")
    profile = (
        jobs.car_column_profile_approx(spark, learnable_dir)
        .toPandas()
        .set_index("column_name")
    )
    assert profile.null_rows.to_dict() == cars.isna().sum().to_dict()
    assert profile.is_constant.to_dict() == (cars.nunique() == 1).to_dict()
    assert profile.distinct_estimate.to_dict() == pytest.approx(
        cars.nunique().to_dict(), rel=0.05
    )


def test_spot_check_samples_without_replacement_up_to_row_count(spark, awkward_dir):
    for size, expected_count in ((3, 3), (9, 5)):
        sample = jobs.car_spot_check_sample(spark, awkward_dir, size).toPandas()
        assert (
            sample.draw_no.tolist() == list(range(1, expected_count + 1))
            and sample.sell_id.is_unique
        )


def test_feature_scores_rank_age_above_doors_and_model_above_color(
    spark, learnable_dir
):
    scores = (
        jobs.car_feature_scores(spark, learnable_dir)
        .toPandas()
        .set_index("feature")
        .score
    )
    assert sorted(scores.index) == sorted(FEATURES)
    assert (
        scores.production_date > scores.number_of_doors
        and scores.model_name > scores.color
    )


def test_baseline_predicts_median_training_price_per_engine_size(
    spark, learnable_dir, listings, tmp_path
):
    result = jobs.car_price_baseline(spark, learnable_dir, str(tmp_path)).toPandas()
    assert (
        len(result) == (listings.price > 0).sum()
        and 0.15 < result.held_out.mean() < 0.25
    )
    medians = result.engine.map(
        result[~result.held_out].groupby("engine").price.median()
    )
    assert result.predicted_price.tolist() == pytest.approx(
        medians.tolist(), nan_ok=True
    )
    report = get_current_version(spark, tmp_path, "car_price_baseline").read_report(
        "holdout_errors"
    )
    assert report["mape"] == pytest.approx(
        (medians / result.price - 1)[result.held_out].abs().mean()
    )


def test_random_forest_halves_baseline_error_and_matches_reloaded_model(
    spark, learnable_dir
):
    result = jobs.car_price_forest(spark, learnable_dir, **SMALL_FOREST).toPandas()
    assert error_ratio_to_baseline(result, "predicted_price") <= 0.5
    assert (result.reloaded_price == result.predicted_price).all()


def test_boosting_halves_baseline_error_on_log_and_raw_targets(spark, learnable_dir):
    result = jobs.car_price_boosted(spark, learnable_dir, **SMALL_BOOSTING).toPandas()
    assert (
        error_ratio_to_baseline(result, "predicted_log") <= 0.5
        and error_ratio_to_baseline(result, "predicted_raw") <= 0.5
    )


def test_blend_weight_minimizes_out_of_fold_error(spark, learnable_dir, listings):
    result = jobs.car_price_blend(
        spark, learnable_dir, trees=10, depth=8, iterations=8, boosting_depth=4
    ).toPandas()
    assert (
        len(result) == ((listings.price > 0) | (listings.is_train == 0)).sum()
        and result.blended_price.gt(0).all()
    )
    assert (result.fold_no.isna() == result.price.isna()).all() and set(
        result.fold_no.dropna()
    ) == {0, 1, 2, 3}
    forest, boosted, price = np.log(
        result[result.fold_no > 0][["forest_price", "boosted_price", "price"]]
        .to_numpy()
        .T
    )
    best_weight = min(
        np.linspace(0, 1, 1001),
        key=lambda w: np.square(w * forest + (1 - w) * boosted - price).sum(),
    )
    (weight,) = set(result.forest_weight)
    assert weight == pytest.approx(best_weight, abs=1e-3)
    assert np.allclose(
        result.blended_price,
        result.forest_price**weight * result.boosted_price ** (1 - weight),
    )
    labeled = result.dropna().assign(held_out=lambda df: df.fold_no == 0)
    assert all(
        error_ratio_to_baseline(labeled, f"{model}_price") <= 0.5
        for model in ("forest", "boosted", "blended")
    )


def test_forest_search_evaluates_distinct_hyperparameter_sets(
    spark, learnable_dir, monkeypatch
):
    monkeypatch.setattr(jobs, "FOREST_TREES", 20)
    trials = jobs.car_price_forest_search(
        spark, learnable_dir, draws=11, trees=[16, 32], depths=[5, 9]
    ).toPandas()
    param_cols = [
        "trees",
        "depth",
        "min_split_rows",
        "min_leaf_rows",
        "feature_subset",
        "bootstrap",
    ]
    assert len(trials.drop_duplicates(param_cols)) == 12
    assert trials.trees[0] == 20 and pd.isna(trials.depth[0]) and trials.is_finalist[0]
    assert (
        trials.is_finalist == (trials.trees_fitted == trials.trees)
    ).all() and trials.is_finalist.sum() in (3, 4)
    assert trials.index[trials.is_best].tolist() == [
        trials.log_mse[trials.is_finalist].idxmin()
    ]
    assert trials.mape.between(0.05, 0.4).all()


def test_saved_target_encodings_match_unlabeled_rows(spark, tmp_path):
    cars = [car | {"brand": "ALFA"} for car in CARS_TO_SCORE]
    pages = make_single_page_rows(make_offer("a", 100), make_offer("b", 400))
    data_dir = write_tables(tmp_path / "tables", cars_to_score=cars, offer_pages=pages)
    encoded_df = jobs.car_category_price_codes(spark, data_dir, str(tmp_path)).select(
        "fold_no", "brand_code"
    )
    assert_rows(
        encoded_df,
        [(1, math.log(400)), (2, math.log(100)), *[(None, math.log(200))] * len(cars)],
    )
    saved_df = get_current_version(
        spark, tmp_path, "car_category_price_codes"
    ).read_table("codes")
    assert_rows(
        saved_df.where("column_name = 'brand'"), [("ALFA", math.log(200), "brand")]
    )


def test_equipment_premiums_control_for_car_model(spark, tmp_path):
    def make_equipped_offer(index: int) -> dict:
        is_expensive = index % 2
        has_sunroof = index % 3 == 0
        offer = make_offer(
            f"offer {index}", int(500_000 * 4**is_expensive * 1.2**has_sunroof)
        )
        offer["vehicle_info"]["model_info"]["code"] = f"model {is_expensive}"
        offer["vehicle_info"]["equipment"] = {
            "sunroof": has_sunroof,
            "leather": (index % 10 < 8) == bool(is_expensive),
        }
        return offer

    data_dir = write_tables(
        tmp_path,
        offer_pages=make_single_page_rows(*map(make_equipped_offer, range(60))),
    )
    actual = {
        item: stats
        for item, *stats in jobs.car_equipment_premiums(
            spark, data_dir, penalty=0.01
        ).collect()
    }
    assert actual == {
        "sunroof": pytest.approx([20, 0.2], abs=0.01),
        "leather": pytest.approx([30, 0.0], abs=0.01),
    }


def test_importances_cover_all_features_and_top_feature_is_significant(
    spark, learnable_dir
):
    importances = jobs.car_price_importances(
        spark, learnable_dir, **SMALL_FOREST
    ).toPandas()
    assert (
        sorted(importances.feature) == sorted(FEATURES)
        and importances.error_increase.is_monotonic_decreasing
    )
    assert importances.error_increase[0] > 3 * importances.standard_error[0]


def test_prediction_intervals_meet_holdout_coverage_and_include_all_cars(
    spark, learnable_dir, listings, tmp_path
):
    intervals = jobs.car_price_ranges(
        spark, learnable_dir, str(tmp_path), coverage=0.8, **SMALL_FOREST
    ).toPandas()
    unlabeled, holdout = (
        intervals[intervals.split_name == name] for name in ("score", "holdout")
    )
    assert (
        len(unlabeled) == len(listings) - (listings.price > 0).sum()
        and unlabeled.asking_price.isna().all()
    )
    assert intervals.predicted_price.between(
        intervals.low_price, intervals.high_price
    ).all()
    is_covered = holdout.price.between(holdout.low_price, holdout.high_price)
    assert (is_covered == (holdout.asking_price == "within")).all()
    assert is_covered.mean() == pytest.approx(0.8, abs=0.12)
    report = get_current_version(spark, tmp_path, "car_price_ranges").read_report(
        "holdout_coverage"
    )
    assert report["coverage"] == pytest.approx(is_covered.mean())


def test_submission_prices_are_close_to_comparable_listings(
    spark, learnable_dir, listings, tmp_path
):
    submission = jobs.car_price_submission(
        spark, learnable_dir, str(tmp_path), version=7, **SMALL_FOREST
    )
    assert_rows(
        read_csv(spark, f"{tmp_path}/car_prices_v7/latest/submission"), submission
    )
    assert_near_comparable_listings(submission, listings)


def test_stream_scoring_matches_batch_without_broadcast_joins(
    spark, learnable_dir, listings, as_if_large
):
    scored_df = jobs.car_price_score_stream(spark, learnable_dir, **SMALL_FOREST)
    assert scored_df.where("price IS DISTINCT FROM batch_price").isEmpty()
    assert_near_comparable_listings(scored_df, listings)


def assert_near_comparable_listings(submission, listings: pd.DataFrame) -> None:
    prices = submission.toPandas().set_index("sell_id").price
    cars = listings[listings.is_train == 0]
    join_keys = ["brand", "model_name", "production_date"]
    assert sorted(prices.index) == sorted(cars.source_id) and (prices % 1000 == 0).all()
    medians = (
        listings[listings.price > 0]
        .groupby(join_keys)
        .price.agg(typical="median", rows="size")
        .query("rows >= 3")
    )
    joined = cars.join(medians, on=join_keys, how="inner")
    assert (joined.source_id.map(prices) / joined.typical - 1).abs().median() <= 0.25
