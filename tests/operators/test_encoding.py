import pytest
from pyspark.sql import functions as F

from tablecraft.operators import vocabulary
from tablecraft.operators.aggregates import (
    get_top_rows_per_group,
    get_min_max_rows,
    with_global_aggregates,
)
from tablecraft.operators.cleaning import (
    replace_unseen_categories,
    drop_non_numeric,
    deduplicate_by_key,
    union_train_and_test,
)
from tablecraft.operators.encoding import TargetCodes, fit_label_encoder
from tablecraft.operators.scaling import Scaler
from tablecraft.operators.vocabulary import ItemFlags, fit_multi_hot_encoder, rank_items
from tests.support import NAN, assert_rows, make_df


def test_label_encoder_assigns_consecutive_codes_in_code_point_order(spark, any_size):
    expected = [
        ("b", "😀", 2, 1),
        ("B", "ｚ", 1, 0),
        (None, "ｚ", -1, 0),
        ("", None, 0, -1),
    ]
    df = make_df(spark, expected, "`first name` string, `a.b` string")
    encoder = fit_label_encoder(df, df.columns)
    assert_rows(encoder.encode(df, "{} code"), expected)
    assert_rows(
        encoder.encode(
            make_df(spark, [("unseen", "😀")], "`first name` string, `a.b` string")
        ),
        [(-1, 1)],
    )


def test_target_encoding_shrinks_towards_prior_and_excludes_own_fold(spark, any_size):
    rows = [("a", 4.0, 0), ("a", 6.0, 1), ("", 0.0, 0), (None, 10.0, 1)]
    train_df = make_df(spark, rows, "`a.kind` string, y double, fold int")
    encoder = TargetCodes.fit(train_df, ["a.kind"], "y", "fold", folds=2, smoothing=2.0)
    expected = [("a", 5.0), ("", 10 / 3), ("c", 5.0), (None, 20 / 3)]
    assert_rows(
        encoder.encode(make_df(spark, expected, "`a.kind` string"), "{}_code"), expected
    )
    assert_rows(
        encoder.encode(train_df, fold="fold"),
        [(22 / 3, 4.0, 0), (8 / 3, 6.0, 1), (8.0, 0.0, 0), (2.0, 10.0, 1)],
    )


def test_target_encoding_is_null_without_out_of_fold_rows(spark):
    train_df = make_df(spark, [("a", 4.0, 0)], "kind string, y double, fold int")
    encoder = TargetCodes.fit(train_df, ["kind"], "y", "fold", folds=3, smoothing=1.0)
    assert [
        encoder.encode(train_df, fold=fold_col).first().kind
        for fold_col in ("fold", None)
    ] == [None, 4.0]


def test_scalers_map_missing_values_to_null_and_constants_to_zero(spark):
    df = make_df(
        spark,
        [(1.0, 0.1, None), (3.0, 0.1, None), (NAN, None, None)],
        "x double, same double, none int",
    )
    assert_rows(
        Scaler.min_max(df, df.columns).transform(df),
        [(0.0, 0.0, None), (1.0, 0.0, None), (None,) * 3],
    )
    assert_rows(
        Scaler.standard(df, df.columns).transform(df),
        [(-1.0, 0.0, None), (1.0, 0.0, None), (None,) * 3],
    )


@pytest.fixture
def menus(spark):
    """Return item lists with ten occurrences: five of ``Tea``, three of ``tea`` and two of ``Tea Room``."""
    item_lists = [["Tea"] * 4, ["Tea", "tea", "Tea Room"], ["tea", "tea", "Tea Room"]]
    return make_df(spark, enumerate(item_lists), "id long, items array<string>")


@pytest.mark.parametrize(
    "coverage, allowed, expected",
    [
        (0.5, None, ["Tea"]),
        (0.51, None, ["Tea", "tea"]),
        (0.51, ["tea", "Tea Room"], ["tea"]),
    ],
)
def test_vocabulary_includes_item_that_crosses_coverage_threshold(
    menus, coverage, allowed, expected
):
    vocabulary_df = fit_multi_hot_encoder(
        rank_items(menus, "items"), "id", coverage, allowed
    ).legend
    assert_rows(vocabulary_df.select("position", "item"), enumerate(expected, start=1))


@pytest.mark.parametrize(
    "sparse, columns",
    [(False, ["has_Tea", "has_tea_2", "has_Tea_Room"]), (True, ["has_positions"])],
)
def test_dense_and_sparse_multi_hot_encodings_match(spark, menus, sparse, columns):
    encoder = fit_multi_hot_encoder(
        rank_items(menus, "items"), "id", prefix="has_", sparse=sparse
    )
    unseen_df = make_df(
        spark, [(3, None), (4, ["Coffee"])], "id long, items array<string>"
    )
    encoded_df = encoder.encode(menus.union(unseen_df), "items")
    assert encoded_df.columns == ["id", *columns]
    expected = [[1, 0, 0], [1, 1, 1], [0, 1, 1], [0, 0, 0], [0, 0, 0]]
    assert_rows(encoder.gather(encoded_df, "all"), enumerate(expected))


def test_multi_hot_encoder_spans_multiple_bitmask_words_and_enforces_column_limit(
    spark, monkeypatch
):
    item_lists = [
        [f"item {i:03}" for i in range(0, 130, step)] for step in (1, 1, 63, 64)
    ]
    df = make_df(spark, enumerate(item_lists), "id long, items array<string>")
    ranked_items = rank_items(df, "items")
    encoder = fit_multi_hot_encoder(ranked_items, "id")
    vocabulary_items = [row.item for row in encoder.legend.collect()]
    expected = [
        [int(item in row_items) for item in vocabulary_items]
        for row_items in item_lists
    ]
    assert_rows(encoder.gather(encoder.encode(df, "items"), "all"), enumerate(expected))
    monkeypatch.setattr(vocabulary, "MAX_INDICATOR_COLUMNS", 129)
    with pytest.raises(ValueError, match="sparse=True"):
        fit_multi_hot_encoder(ranked_items, "id")


@pytest.mark.parametrize(
    "inline_items", [vocabulary.INLINE_ITEMS, 1], ids=["inline", "joined"]
)
def test_flagged_items_are_counted_once_per_row(spark, monkeypatch, inline_items):
    monkeypatch.setattr(vocabulary, "INLINE_ITEMS", inline_items)
    flag_rows = [
        ("good", True, False, False),
        ("it's", True, True, False),
        ("plain", False, False, False),
    ]
    word_lists = [["good", "good", "it's"], ["plain", None], [], None]
    df = make_df(spark, enumerate(word_lists), "id long, words array<string>")
    item_flags = ItemFlags(
        make_df(
            spark, flag_rows, "item string, up boolean, down boolean, never boolean"
        )
    )
    expected = [(0, 2, 1, 0), (1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert_rows(item_flags.with_counts(df, "words", "id").drop("words"), expected)


def test_deduplicate_by_key_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        [(3, None, "x"), (2, None, None), (5, "k", "y")],
        "position int, key string, note string",
    )
    assert_rows(
        deduplicate_by_key(df, "key", "position"),
        [(2, None, None, 2), (5, "k", "y", 1)],
    )


def test_union_train_and_test_aligns_columns_by_name(spark):
    train_df = make_df(spark, [("a", 1.5)], "name string, y double")
    test_df = make_df(spark, [("b",)], "name string")
    combined_df = union_train_and_test(train_df, test_df)
    assert_rows(combined_df, [("a", 1.5, 1), ("b", None, 0)])
    assert drop_non_numeric(combined_df).columns == ["y", "is_train"]


def test_replaces_unseen_categories_without_duplicating_rows(spark, any_size):
    known_df = make_df(spark, [("A",), ("A",), (None,)], "brand string")
    df = make_df(spark, [(1, "A"), (2, "a"), (3, None)], "id int, brand string")
    assert_rows(
        replace_unseen_categories(df, "brand", known_df),
        [(1, "A"), (2, "OTHER"), (3, "OTHER")],
    )


def test_min_max_and_top_rows_keep_all_ties(spark):
    scores = [("x", "a", 5), ("x", "b", 5), ("x", "c", 0), ("y", "d", None)]
    df = make_df(spark, scores, "team string, name string, n int")
    assert_rows(
        get_min_max_rows(df, ["n"]).select("name", "side"),
        [("a", "max"), ("b", "max"), ("c", "min")],
    )
    assert_rows(
        get_top_rows_per_group(df, "team", ["n"]),
        [("x", "a", "n", 5), ("x", "b", "n", 5)],
    )
    assert_rows(
        with_global_aggregates(df, total=F.sum("n")).select("total"), [(10,)] * 4
    )
