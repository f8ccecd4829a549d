import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tablecraft.operators import joins, substrings
from tablecraft.operators.joins import lookup_join, salted_join, compute_set_containment
from tablecraft.operators.ranges import RangeIndex
from tablecraft.operators.substrings import (
    find_substring_matches,
    with_first_contained_term,
)
from tablecraft.session import settings
from tests.support import (
    assert_rows,
    collect_with_shuffle_loss,
    make_df,
    get_physical_plan,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are identical and another third have a null key."""
    return spark.range(0, 9000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
        "IF(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def facts(spark):
    return spark.range(0, 5000).selectExpr("int(id) AS key", "repeat('x', 50) AS fact")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, facts, how):
    assert_rows(salted_join(skewed, facts, "key", how), skewed.join(facts, "key", how))


def test_salted_join_distributes_hot_and_null_keys(skewed, facts, as_if_large):
    partition_sizes = (
        salted_join(skewed, facts, "key")
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 3000


def test_salted_join_recovers_from_shuffle_file_loss(skewed, facts, as_if_large):
    joined_df = salted_join(skewed.repartition(8), facts, "key")
    assert_rows(
        collect_with_shuffle_loss(joined_df, after_rows=4000),
        skewed.join(facts, "key", "left"),
    )


def test_lookup_join_broadcasts_only_within_size_threshold(spark, skewed, facts):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(skewed, facts.limit(100), "key")
        )
        assert "Broadcast" not in get_physical_plan(lookup_join(skewed, facts, "key"))


def test_set_containment(spark, any_size):
    members_df = make_df(
        spark,
        [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", None)],
        "name string, member int",
    )
    reference_df = make_df(spark, [(1,), (2,), (2,), (None,)], "member int")
    assert_rows(
        compute_set_containment(members_df, "name", "member", reference_df),
        [("a", 2, 2, True), ("b", 2, 1, False)],
    )


def test_range_index_matches_brute_force(spark, any_size):
    rng = random.Random(1)
    starts = [rng.randrange(-100, 4200) for _ in range(120)]
    ranges = [
        (
            start,
            start + rng.choice([-3, 0, 1, 15, 16, 90, 255, 256]),
            rng.choice("abcd"),
        )
        for start in starts
    ]
    ranges += [(-5, 9000, "wide"), (0, 4095, None), *ranges[:5]]
    points = [None, -1, *range(4097)]

    index = RangeIndex(
        make_df(spark, ranges, "low long, high long, tag string"),
        "low",
        "high",
        "tag",
        12,
        4,
    )
    actual = index.with_labels(
        make_df(spark, [(point,) for point in points], "point long"), "point", "tags"
    )

    def get_expected_tags(point):
        if point not in range(4096):
            return []
        return sorted(
            {tag for low, high, tag in ranges if tag and low <= point <= high}
        )

    assert_rows(actual, [(point, get_expected_tags(point)) for point in points])
    assert "NestedLoop" not in get_physical_plan(actual)


def test_substring_search_matches_brute_force(spark, any_size):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aя.😀", k=rng.randrange(14))) for _ in range(150)]
    terms = [text[rng.randrange(3) :] for text in texts[:80]] + ["absent"]
    actual = find_substring_matches(
        make_df(spark, [(text,) for text in [*texts, None]], "text string"),
        make_df(spark, [(term,) for term in [*terms, None]], "term string"),
    )
    assert_rows(
        actual,
        {(text, term) for text in texts for term in terms if term and term in text},
    )


def test_substring_search_detects_hot_keys_without_recomputing_joins(
    spark, as_if_large, monkeypatch
):
    plans = []
    find_hot_keys = joins._values_above_share

    def spy_find_hot_keys(df, *args):
        plans.append(get_physical_plan(df))
        return find_hot_keys(df, *args)

    monkeypatch.setattr(joins, "_values_above_share", spy_find_hot_keys)
    actual = find_substring_matches(
        make_df(spark, [("minivan",)], "text string"),
        make_df(spark, [("van",)], "term string"),
    )
    assert_rows(actual, [("minivan", "van")])
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


@pytest.mark.parametrize("inline_terms", [64, 1], ids=["inline", "joined"])
def test_first_contained_term_follows_priority_order(spark, monkeypatch, inline_terms):
    monkeypatch.setattr(substrings, "INLINE_TERMS", inline_terms)
    vocabulary_df = make_df(
        spark,
        [("", 0), ("van", 1), ("minivan", 2), ("coupe", 3)],
        "term string, priority int",
    )
    expected = [
        ("coupe minivan", "van"),
        ("a coupe", "coupe"),
        ("a coupe", "coupe"),
        ("truck", None),
        (None, None),
    ]
    df = make_df(spark, expected, "name string")
    assert_rows(with_first_contained_term(df, "name", vocabulary_df, "short"), expected)
