import pytest

from tablecraft.llm.bloom import MAX_BLOCKS, apply_bloom_filter
from tests.llm.support import (
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows, make_df


@pytest.mark.parametrize(
    "max_blocks, most_passing",
    [(MAX_BLOCKS, 10_200), (100, 30_000)],
    ids=["roomy", "overfull"],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, as_if_large, max_blocks, most_passing
):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), "id", max_blocks
    )
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < most_passing


def test_matches_null_and_duplicate_keys_and_preserves_columns(spark):
    df = with_conflicting_columns(
        make_df(spark, [(None,), ("a",), ("a",), ("b",)], "name string")
    )
    filtered_df = apply_bloom_filter(
        df, make_df(spark, [(None,), ("a",), ("a",)], "name string"), "name"
    )
    assert_rows(
        check_and_drop_conflicting_columns(filtered_df), [(None,), ("a",), ("a",)]
    )


def test_empty_key_set_filters_out_all_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), "id").collect() == []
