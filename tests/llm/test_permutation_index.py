import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablecraft.llm import jobs, sql
from tablecraft.llm.permutation_index import (
    EXHAUSTIVE,
    SearchBudget,
    PermutationIndex,
    Pivots,
    Shard,
    nearest_neighbours,
    select_valid_vectors,
)
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import NAN, assert_rows, make_df


def make_vectors_df(spark, rows):
    df = with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    return select_valid_vectors(
        df.selectExpr("*", "0 AS id", "0 AS vector")
    ).checkpoint()


def build_index(spark, rows, **options) -> PermutationIndex:
    return PermutationIndex.build(make_vectors_df(spark, rows), **options)


def brute_force_knn(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest_ids = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable").tolist()
            if neighbour_id != query_id
        ][:k]
        rows += [
            (query_id, rank, neighbour_id, float(scores[neighbour_id]))
            for rank, neighbour_id in enumerate(nearest_ids, 1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("dimensions", [3, 64, 769])
@pytest.mark.parametrize("scale", [1e-160, 1.0, 1e150])
def test_vectors_within_rounding_error_are_ranked_by_exact_score(dimensions, scale):
    rng = np.random.default_rng(dimensions)
    base_vector, query = scale * rng.normal(size=(2, dimensions))
    vectors = np.tile(
        base_vector * (1 + 1e-16 * rng.normal(size=(100, dimensions))), (3, 1)
    )
    pivots = Pivots(np.eye(dimensions + 1)[:2], 2, scale * dimensions)
    shard = Shard.build(
        pa.table({"id": range(len(vectors)), "vector": list(vectors)}), pivots
    )
    exact_scores = (vectors * query).sum(axis=1)
    nearest_ids = np.argsort(-exact_scores, kind="stable")[:20]
    for min_score in (-math.inf, exact_scores[nearest_ids[-1]]):
        ids, scores, _ = shard.search(-1, query, np.arange(2), 20, 1.0, min_score)
        assert (
            ids.tolist() == nearest_ids.tolist()
            and scores.tolist() == exact_scores[nearest_ids].tolist()
        )


def test_inverted_index_computes_footrule_distance_of_truncated_permutations():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(50, 6))
    directions = rng.normal(size=(20, 6))
    pivots = Pivots(np.pad(directions, [(0, 0), (0, 1)]), depth=5, radius=10.0)
    shard = Shard.from_row(
        Shard.build(
            pa.table({"id": range(50), "vector": vectors.tolist()}), pivots
        ).to_row()
    )
    pivot_ranks = np.minimum(
        np.argsort(np.argsort(-vectors @ directions.T, axis=1), axis=1), 5
    )
    distances = shard.footrule(pivots.of_queries(vectors)[7])
    assert (
        distances.tolist() == np.abs(pivot_ranks - pivot_ranks[7]).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("spread", [0.0, 0.4], ids=["equal lengths", "unequal lengths"])
def test_calibrated_search_reaches_90_percent_recall_without_scoring_most_rows(
    spark, spread
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 24))
    vectors *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    index = build_index(spark, enumerate(vectors.tolist()), rows_per_shard=1500)
    queries = index.vectors.filter("id % 10 = 0")
    budget = index.calibrate(queries, 10, sample_size=50)
    assert index.shards.count() == 3 and budget.share < 0.4
    assert (
        recall(
            index.search(queries, 10, budget).collect(),
            brute_force_knn(vectors, 10, 10),
        )
        >= 0.9
    )


def test_queries_probe_few_files_when_vectors_are_clustered(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(41, 24))[np.arange(6000) % 41] + rng.normal(
        0, 0.3, (6000, 24)
    )
    index = build_index(spark, enumerate(vectors.tolist()), rows_per_file=60)
    queries = index.vectors.filter("id % 20 = 0")
    budget = index.calibrate(queries, 10, sample_size=50)
    assert (
        index.visits(queries, 10, budget).count() <= 0.15 * 300 * index.shards.count()
    )
    assert (
        recall(
            index.search(queries, 10, budget).collect(),
            brute_force_knn(vectors, 20, 10),
        )
        >= 0.9
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, 2.0, 3.0]),
        (5, [1.0, 0.0, 1.0]),
    ]
    neighbours = nearest_neighbours(make_vectors_df(spark, rows), col("id") % 2 == 0, 5)
    assert_rows(neighbours, [(0, 1, 1, 2.0), (0, 2, 3, 1.0), (2, 1, 5, 4.0)])
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        build_index(spark, rows)


def test_ties_among_many_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    vectors[::3] = 9 * vectors[0]
    index = build_index(
        spark, enumerate(vectors.tolist()), rows_per_shard=40, rows_per_file=30
    )
    assert_rows(
        index.search(index.vectors.filter("id % 6 = 0"), 5, SearchBudget(1, 0.0)),
        brute_force_knn(vectors, 6, 5),
    )
    assert_rows(
        index.search(index.vectors.filter("id % 7 = 0"), 5, EXHAUSTIVE),
        brute_force_knn(vectors, 7, 5),
    )


def test_excludes_invalid_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [3.0, 3.0]), (2, [3.0, 3.0])]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [-math.inf, 1.0]]
    index = build_index(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])],
        rows_per_file=1,
    )
    assert index.vectors.count() == 3
    assert_rows(
        index.search(index.vectors.filter("id = 0"), 20, SearchBudget(1, 0.0)),
        [(0, 1, 2, 3.0), (0, 2, 1, -2.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(spark, rows)
    assert (
        index.search(index.vectors, 5, index.calibrate(index.vectors, 5)).collect()
        == []
    )


def test_job_has_high_recall_and_exact_scores(spark, sample_dir):
    neighbours = jobs.find_nearest_embeddings(spark, sample_dir)
    columns, expected = run_sql(sample_dir, sql.EXACT_NEIGHBOURS)
    rows = neighbours.collect()
    exact_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    assert (
        neighbours.columns == columns
        and len(rows) == len(expected)
        and recall(rows, expected) >= 0.9
    )
    assert all(
        score
        == pytest.approx(exact_scores.get((query_id, neighbour_id), score), abs=1e-14)
        for query_id, _, neighbour_id, score in rows
    )
