import random
from collections import Counter
from itertools import combinations

import pytest

from tablecraft.operators import components, pairs
from tablecraft.operators.components import connected_components
from tablecraft.operators.pairs import (
    find_frequent_pairs,
    count_candidate_pairs,
    pair_counts,
    build_cooccurrence_edges,
    find_top_pairs,
)
from tests.support import assert_rows, make_df


def random_lists(seed: int) -> list[list[str]]:
    """Generate mostly short lists with one high-frequency item, plus some long, duplicate and empty lists."""
    rng = random.Random(seed)
    items = [f"item {i}" for i in range(400)]
    item_lists = [
        rng.sample(items, rng.randrange(5)) + ["star"] * (rng.random() < 0.1)
        for _ in range(300)
    ]
    return [
        *item_lists,
        *item_lists[:6],
        *(rng.sample(items, length) for length in (32, 33, 34, 70)),
    ]


def make_lists_df(spark, item_lists):
    return make_df(spark, enumerate(item_lists), "id long, members array<string>")


def count_pairs(item_lists) -> Counter:
    return Counter(
        pair for members in item_lists for pair in combinations(sorted(members), 2)
    )


def expected_components(edges) -> dict:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def test_pair_counts_match_brute_force(spark):
    item_lists = random_lists(1)
    assert_rows(
        pair_counts(make_lists_df(spark, item_lists), "members"),
        [(*pair, n) for pair, n in count_pairs(item_lists).items()],
    )


@pytest.mark.parametrize("separator", ["|", "\t"])
def test_pair_counts_with_separator_match_brute_force(spark, any_size, separator):
    edge_cases = [["", " ", "a,b", "\\", "é", "😀"], ["", " "], [], None]
    item_lists = [
        *random_lists(1),
        *edge_cases,
        *(["Duo 1", "Duo 2", f"item {i}"] for i in range(2000)),
    ]
    expected = [(*pair, n) for pair, n in count_pairs(filter(None, item_lists)).items()]
    assert_rows(
        pair_counts(make_lists_df(spark, item_lists), "members", separator), expected
    )
    assert (
        pair_counts(
            make_lists_df(spark, [[], None, ["alone"]]), "members", separator
        ).collect()
        == []
    )


def test_frequent_pairs_are_exactly_those_meeting_min_support(spark, any_size):
    item_lists = random_lists(2)
    expected = [(*pair, n) for pair, n in count_pairs(item_lists).items() if n >= 2]
    assert_rows(
        find_frequent_pairs(make_lists_df(spark, item_lists), "id", "members", 2),
        expected,
    )


def expected_top_pairs(item_lists, k: int) -> list[tuple]:
    return [
        (*pair, n)
        for pair, n in sorted(
            count_pairs(item_lists).items(), key=lambda entry: (-entry[1], entry[0])
        )[:k]
    ]


@pytest.mark.parametrize(
    "k, kept",
    [(1, slice(None)), (30, slice(None)), (40, slice(-2, None)), (9, slice(0))],
)
def test_top_pairs_match_brute_force(spark, as_if_large, k, kept):
    item_lists = random_lists(6)[kept]
    assert find_top_pairs(
        make_lists_df(spark, item_lists), "id", "members", k
    ).collect() == expected_top_pairs(item_lists, k)


@pytest.mark.parametrize("meetings", [3, 0])
def test_top_pairs_avoid_exploding_long_lists_when_frequent_items_never_cooccur(
    spark, monkeypatch, meetings
):
    item_lists = [
        [f"star {list_id % 12}", *(f"extra {list_id} {i}" for i in range(60))]
        for list_id in range(240)
    ]
    item_lists += [["one", "two"]] * meetings
    pairs_per_call = []

    def spy_pair_counts(df, items):
        pairs_per_call.append(pairs.total_pairs(df, items))
        return pair_counts(df, items)

    monkeypatch.setattr(pairs, "pair_counts", spy_pair_counts)
    assert find_top_pairs(
        make_lists_df(spark, item_lists), "id", "members", 1
    ).collect() == expected_top_pairs(item_lists, 1)
    assert sum(pairs_per_call) <= len(item_lists)


def test_candidate_pairs_that_never_cooccur_have_zero_count(spark):
    df = make_lists_df(spark, [["b", "a", "c"], ["a", "b"], ["c"]])
    actual = count_candidate_pairs(df, "members", [("b", "a"), ("a", "b"), ("c", "z")])
    assert_rows(actual, [("a", "b", 2), ("c", "z", 0)])


@pytest.mark.parametrize("seed", [3, 4])
def test_cooccurrence_edges_yield_same_components_as_repeated_pairs(
    spark, any_size, seed
):
    item_lists = random_lists(seed)
    repeated_pairs = [pair for pair, n in count_pairs(item_lists).items() if n > 1]
    assert expected_components(
        build_cooccurrence_edges(
            make_lists_df(spark, item_lists), "id", "members"
        ).collect()
    ) == expected_components(repeated_pairs)


def test_cooccurrence_edge_count_is_linear_in_list_size(spark):
    large_lists = [
        [f"extra {i}" for i in range(start, start + 20_000)] for start in (0, 10_000)
    ]
    assert (
        build_cooccurrence_edges(
            make_lists_df(spark, large_lists), "id", "members"
        ).count()
        == 9_999
    )


@pytest.mark.parametrize(
    "few_edges", [components.FEW_EDGES, 0], ids=["one last chunk", "star steps"]
)
def test_connected_components_handle_long_chain_hub_and_degenerate_edges(
    spark, any_size, monkeypatch, few_edges
):
    monkeypatch.setattr(components, "FEW_EDGES", few_edges)
    chain = random.Random(5).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((150, spoke) for spoke in range(100, 150)),
        (1, 2),
        (2, 1),
        (1, 2),
    ]
    actual = connected_components(
        make_df(spark, [*edges, (7, 7), (8, None)], "a long, b long")
    )
    assert_rows(actual, expected_components(edges).items())
