import pytest
from pyspark.sql.functions import array, explode, lit

from tablecraft.operators.partitioning import KeySpread
from tablecraft.session import settings
from tests.support import assert_rows, make_df, sum_shuffle_metric

SKEWED_KEYS = ["star"] * 400 + [None] * 400 + [f"key {i % 100}" for i in range(200)]


def make_keyed_df(spark, keys):
    return make_df(spark, enumerate(keys), "id long, key string")


def totals(rows):
    return (
        rows.withColumn("part", explode(array(*map(lit, "abcde"))))
        .groupBy("key", "part")
        .sum("id")
    )


@pytest.mark.parametrize(
    "keys", [SKEWED_KEYS, SKEWED_KEYS[799:], []], ids=["hot", "even", "empty"]
)
def test_skew_aware_aggregation_matches_plain_group_by(spark, any_size, keys):
    df = make_keyed_df(spark, keys)
    assert_rows(KeySpread.of(df, "key", lit(5)).aggregate(df, totals), totals(df))


def test_hot_keys_are_preaggregated_before_shuffle(spark):
    df = make_keyed_df(spark, SKEWED_KEYS).coalesce(2)
    key_spread = KeySpread.of(df, "key", lit(5))
    assert_rows(
        df.filter(key_spread.is_hot).select("key").distinct(), [("star",), (None,)]
    )
    assert sum_shuffle_metric(key_spread.aggregate(df, totals)) <= 200 + 2 * 2 * 5


def test_task_count_scales_with_exploded_row_count(spark):
    df = make_keyed_df(spark, SKEWED_KEYS)
    spark_conf = {
        "spark.sql.shuffle.partitions": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64",
    }
    with settings(spark, spark_conf):
        assert [KeySpread.of(df, "key", lit(fanout)).tasks for fanout in (1, 3)] == [
            2000,
            6000,
        ]
