import math
import random
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator

from tablecraft.operators.association import (
    compute_anova_scores,
    compute_correlations,
    compute_mutual_information,
    compute_pca_weights,
)
from tablecraft.operators.evaluation import (
    BinaryScoreEvaluator,
    compute_confusion_metrics,
    evaluate_regression,
)
from tablecraft.operators.profiling import classify_columns, profile_columns
from tests.support import NAN, assert_rows, make_df


def test_correlations_use_pairwise_complete_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(500):
        x = rng.gauss(1e6, 1)
        is_even = i % 2 == 0
        rows.append(
            (
                x,
                rng.random() - x if i % 3 else NAN,
                0.1 if is_even else x,
                x if is_even else None,
                None,
            )
        )
    columns = ["x", "against", "flat_on_even", "only_even", "never"]
    pandas_df = pd.DataFrame(rows, columns=columns, dtype=float)

    def get_expected_row(a, b):
        complete_df = pandas_df.dropna(subset=[a, b])
        is_defined = complete_df[a].nunique() > 1 and complete_df[b].nunique() > 1
        return (
            a,
            b,
            len(complete_df),
            complete_df[a].corr(complete_df[b]) if is_defined else None,
        )

    actual = compute_correlations(
        make_df(
            spark, rows, ", ".join(f"{name} double" for name in columns)
        ).repartition(3),
        columns,
    )
    assert_rows(
        actual,
        [
            get_expected_row(a, b)
            for a, b in combinations_with_replacement(sorted(columns), 2)
        ],
    )


def test_correlation_is_numerically_stable_far_from_column_mean(spark):
    df = spark.range(0, 300, 1, 4).selectExpr(
        "IF(id % 3 = 0, 9e12, id) AS x", "IF(id % 3 = 0, NULL, id % 7) AS y"
    )
    expected = df.toPandas().dropna().corr().x.y
    assert compute_correlations(df, ["x", "y"]).where(
        "feature_a != feature_b"
    ).first().correlation == pytest.approx(expected)


def test_pca_has_positive_first_weight_and_requires_defined_correlations(spark):
    df = spark.range(50).selectExpr("-id AS down", "id * 100 AS up", "1 AS flat")
    assert compute_pca_weights(df, ["down", "up"]) == pytest.approx(
        {"down": 0.5**0.5, "up": -(0.5**0.5)}
    )
    assert compute_pca_weights(df, ["down", "flat"]) is None


def test_anova_matches_known_values(spark):
    df = make_df(
        spark,
        [(1, 0.1, 0), (3, 0.1, 0), (6, 0.1, 1), (8, 0.1, 1)],
        "x int, flat double, y int",
    )
    assert_rows(
        compute_anova_scores(df, ["x", "flat"], "y"),
        [("x", 4, 12.5), ("flat", 4, None)],
    )
    assert_rows(compute_anova_scores(df.where("y = 0"), ["x"], "y"), [("x", 2, None)])


def test_mutual_information_matches_known_values(spark):
    df = spark.range(8).selectExpr(
        "id % 2 AS y", "string(id % 2) AS copy", "id DIV 4 AS unrelated", "'k' AS flat"
    )
    expected = [
        ("copy", 8, 2, math.log(2)),
        ("unrelated", 8, 2, 0.0),
        ("flat", 8, 1, 0.0),
    ]
    assert_rows(
        compute_mutual_information(df, ["copy", "unrelated", "flat"], "y"), expected
    )


def test_ranking_metrics_match_known_values(spark):
    valid_rows = [(0, 0.2), (1, 0.3), (0, 0.6), (1, 0.9)]
    invalid_rows = [(2, 0.1), (1, NAN), (None, 1.0)]
    df = make_df(spark, valid_rows + invalid_rows, "y int, score double")
    actual = BinaryScoreEvaluator(df, "y", "score").metrics(boundary=0.6)
    assert_rows(
        actual, [(2, 2, 1, 2, 0, 1, 0.75, 1.0, 0.5, 2 / 3, 0.75, (1 + 2 / 3) / 2, 0.75)]
    )
    assert_rows(
        compute_confusion_metrics(df.dropna(), "y", df.score > 0.6),
        [actual.first()[:10]],
    )


def test_ranking_metrics_with_one_class(spark):
    actual = BinaryScoreEvaluator(
        make_df(spark, [(0, -1.0)], "y int, score double"), "y", "score"
    ).metrics()
    assert_rows(actual, [(0, 1, 0, 1, 0, 0, 1.0, 0.0, 0.0, 0.0, None, None, None)])


def test_roc_auc_with_ties_matches_mllib(spark, any_size):
    df = spark.range(4000).selectExpr(
        "double(id % 5 = 0) AS label", "double(id * 31 % 97 - id % 5 * 9) AS score"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert BinaryScoreEvaluator(
        df, "label", "score"
    ).metrics().first().roc_auc == pytest.approx(evaluator.evaluate(df))


def test_regression_metrics_match_mllib_and_skip_missing_values(spark):
    valid_rows = [(0.0, 1.0), (2.0, 1.0), (10.0, 14.0)]
    df = make_df(
        spark,
        [*valid_rows, (99.0, None), (NAN, 1.0)],
        "label double, prediction double",
    )
    actual = evaluate_regression(df, "label", "prediction")
    assert actual.pop("mape") == pytest.approx(np.mean([0.5, 0.4]))
    expected = {
        name: RegressionEvaluator(metricName=name).evaluate(df.dropna())
        for name in actual
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("exact", [True, False])
def test_profile_columns(spark, exact):
    rows = [("", 0.0, None, [1]), ("a", -0.0, None, [1]), ("A", NAN, None, [2])]
    expected = [
        ("a b", "string", 3, 0, 3, 100.0, 3, False),
        ("zero", "double", 3, 1, 2, 66.7, 1, True),
        ("none", "int", 3, 3, 0, 0.0, 0, False),
        ("list", "array", 3, 0, 3, 100.0, 2, False),
    ]
    df = make_df(spark, rows, "`a b` string, zero double, none int, list array<int>")
    assert_rows(profile_columns(df, exact), expected)


def test_classify_columns_infers_roles_from_types_and_values(spark):
    df = spark.range(3).selectExpr(
        "id",
        "1 AS flat",
        "id % 2 AS two",
        "id AS n",
        "string(id % 2) AS word",
        "date_from_unix_date(id) AS day",
    )
    expected = {
        "id": "counter",
        "flat": "dropped",
        "two": "binary",
        "n": "numeric",
        "word": "categorical",
        "day": "time",
    }
    assert_rows(
        classify_columns(df, {"id": "counter"}).drop("distinct_values"),
        expected.items(),
    )
