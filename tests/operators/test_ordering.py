import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, lit, spark_partition_id

from tablecraft.operators import ordering
from tablecraft.operators.distributions import compute_approx_fences
from tablecraft.operators.ordering import (
    with_running_totals,
    get_top_fraction,
    with_row_number,
    with_rank,
)
from tablecraft.operators.quantiles import OutlierFences, median, summarize
from tablecraft.operators.sampling import (
    is_holdout,
    assign_random_fold,
    sample_rows,
    with_stratified_fold,
)
from tests.support import NAN, assert_rows, collect_with_shuffle_loss, make_df


@pytest.mark.parametrize(
    "group_by, slice_bits", [([], 6), (["team"], 6), (["team"], ordering.SLICE_BITS)]
)
def test_running_totals_match_window_function(
    spark, any_size, monkeypatch, group_by, slice_bits
):
    monkeypatch.setattr(ordering, "SLICE_BITS", slice_bits)
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 7) AS team", "id % 11 - 3 AS `a.b`"
    )
    window = Window.partitionBy(*group_by)
    sums = [
        F.sum(amount).over(spec)
        for amount in (lit(1), "`a.b`")
        for spec in (window.orderBy(desc("id")), window)
    ]
    assert_rows(
        with_running_totals(df, [desc("id")], ["a.b"], group_by), df.select("*", *sums)
    )


def test_row_number_distributes_large_group_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(spark.range(8000), ["id"], "position").withColumn(
        "task", spark_partition_id()
    )
    rows = numbered_df.collect()
    assert all(row.position == row.id + 1 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 4000


def test_running_totals_recover_from_shuffle_file_loss(spark, as_if_large):
    totals_df = with_running_totals(spark.range(2000), ["id"], ["id"]).select(
        "id", "id_through"
    )
    assert_rows(
        collect_with_shuffle_loss(totals_df, after_rows=500),
        [(n, n * (n + 1) // 2) for n in range(2000)],
    )


def test_ties_get_same_rank(spark, any_size):
    expected = [("a", 9, 1), ("b", 9, 1), ("c", 5, 3), ("d", None, None)]
    assert_rows(
        with_rank(make_df(spark, expected, "name string, score int"), "score", "place"),
        expected,
    )


@pytest.mark.parametrize("rows, kept", [(0, 0), (99, 1), (100, 2), (30_000, 301)])
def test_top_fraction_returns_requested_fraction_plus_one_row(spark, rows, kept):
    scored_df = spark.range(rows).selectExpr(
        "id", "IF(id % 50 = 0, NULL, id * 7919 % 1000) AS score"
    )
    top_rows = scored_df.orderBy(desc_nulls_last("score"), "id").take(kept)
    assert_rows(
        get_top_fraction(scored_df, "score", ["id"], 0.01),
        [(*row, rank) for rank, row in enumerate(top_rows, 1)],
    )


def test_top_fraction_falls_back_to_rows_with_null_scores(spark):
    scored_df = spark.range(300).selectExpr("id", "IF(id = 9, 1, NULL) AS score")
    assert_rows(
        get_top_fraction(scored_df, "score", ["id"], 0.01).select("id", "place"),
        [(9, 1), (0, 2), (1, 3), (2, 4)],
    )


@pytest.mark.parametrize(
    "rows_per_window", [ordering.ROWS_PER_WINDOW, 0], ids=["windowed", "sliced"]
)
def test_summary_statistics_match_numpy(spark, any_size, monkeypatch, rows_per_window):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", rows_per_window)
    rng = random.Random(3)
    groups = {
        "textbook": [1.0, 2.0, 3.0, 10.0],
        "around zero": [rng.gauss(0, 1) for _ in range(2001)] + [0.0, -0.0] * 20,
        "inside one band": [1e9 + 1000 * rng.random() for _ in range(500)],
        "tied": [float(rng.choice([1, 1, 1, 2, 500, 501])) for _ in range(302)],
        "extreme": [-1e100, -5e-324, 5e-324, 1e100, 2e100],
        "constant": [0.1] * 7,
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN]
    ]
    rows += [("single", 4.0), ("no values", None), (None, 1.0)]
    expected = [
        (
            name,
            2,
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, values in groups.items()
    ]
    expected += [
        ("single", 0, 1, 4.0, None, *[4.0] * 5),
        ("no values", 1, 0, *[None] * 7),
    ]
    assert_rows(
        summarize(
            make_df(spark, rows, "name string, value double").repartition(4),
            group_by=["name"],
        ),
        expected,
    )


def test_median_of_empty_input_is_null(spark):
    assert median(spark.range(0), "id") is None


def test_value_equal_to_fence_is_not_an_outlier(spark):
    df = make_df(
        spark,
        [("x", value) for value in [-2.5, -1, 2, 2, 3, 4, 4, 7, 7.5]],
        "name string, value double",
    )
    fences = OutlierFences(summarize(df, group_by=["name"]), ["name"])
    stats_df = fences.box_stats(df).select(
        "low_fence", "high_fence", "low_whisker", "high_whisker", "outlier_rows"
    )
    assert_rows(stats_df, [(-1.0, 7.0, -1.0, 7.0, 2)])
    assert_rows(fences.outlying_rows(df), [("x", -2.5), ("x", 7.5)])


def test_approx_quartiles_stay_within_rank_error(spark):
    num_rows = 200_000
    actual = compute_approx_fences(
        spark.range(0, num_rows, 1, 7).selectExpr("pow(id, 4) AS x"), ["x"]
    ).first()
    values = np.arange(num_rows, dtype=float) ** 4
    for quantile, estimate in zip(
        [0.25, 0.5, 0.75], [actual.q1, actual.median_value, actual.q3]
    ):
        assert abs((values < estimate).mean() - quantile) <= 0.001
    assert (actual.filled_rows, actual.outlier_rows) == (
        num_rows,
        (values > actual.high_fence).sum(),
    )


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    input_dfs = [spark.range(0, 5000, 1, 1), spark.range(4999, -1, -1, 7)]
    assert_rows(
        *(
            df.select("id", is_holdout(["id"]), assign_random_fold(["id"], 3))
            for df in input_dfs
        )
    )
    samples = [sample_rows(df, ["id"], 3).collect() for df in input_dfs]
    assert (
        samples[0]
        == samples[1]
        != sample_rows(input_dfs[0], ["id"], 3, seed=1).collect()
    )
    assert [row.draw_no for row in samples[0]] == [1, 2, 3]


def test_folds_are_balanced_and_independent_of_holdout(spark):
    group_counts = (
        spark.range(30_000)
        .groupBy(is_holdout(["id"]), assign_random_fold(["id"], 3))
        .count()
        .collect()
    )
    assert len(group_counts) == 6
    assert all(
        count == pytest.approx(2000 if held_out else 8000, rel=0.08)
        for held_out, _, count in group_counts
    )


def test_stratified_folds_split_each_class_in_key_order(spark, any_size):
    keys_by_label = {1: range(0, 100, 9), 0: [key for key in range(100) if key % 9]}
    expected = [
        (key, label, 5 * i // len(keys))
        for label, keys in keys_by_label.items()
        for i, key in enumerate(keys)
    ]
    assert_rows(
        with_stratified_fold(
            make_df(spark, expected, "key long, label int"), "label", "key", 5
        ),
        expected,
    )
