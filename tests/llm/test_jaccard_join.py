import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import jaccard_join, jobs, sql
from tablecraft.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tablecraft.llm.part_enum import PartEnum
from tablecraft.llm.scratch import Scratch
from tests.llm.support import (
    assert_leading_columns_match_sql,
    documents,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_clusters(
    texts: list[str | None], threshold: Fraction = Fraction(3, 4), width: int = 5
) -> list[tuple]:
    tokenized = [(doc or "").encode().lower().split() for doc in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), labels[i]) for i in range(len(texts))]


def replace_random_words(
    words: list[str], num_replacements: int, seed: int
) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def make_templated_pages(count: int) -> list[str]:
    """Build pages of 8 paragraphs from a pool of 200. Every tenth copies the previous page except for the last paragraph."""
    rng = random.Random(count)
    pool = [random_words(seed, 30 + seed % 25) for seed in range(200)]
    pages = [rng.sample(pool, 8) for _ in range(count)]
    for i in range(1, count, 10):
        pages[i] = [*pages[i - 1][:7], pages[i][7]]
    return [text(*paragraphs) for paragraphs in pages]


def make_near_duplicate_texts() -> list[str | None]:
    """Build star clusters, a chain and nested texts, with many pairs on either side of the similarity threshold."""
    stars = [
        text(replace_random_words(random_words(seed % 3, 70), seed % 4, seed))
        for seed in range(60)
    ]
    stars += [
        text(replace_random_words(doc.split(), 1 + seed % 2, seed))
        for seed, doc in enumerate(stars * 2, start=100)
    ]
    chain = [
        text(random_words(10, 400)[start : start + 60])
        for start in [*range(0, 160, 8), *range(161, 300, 9)]
    ]
    nested = [
        text(random_words(11, length)) for length in (3, 4, 5, 6, 7, 8, 34, 44, 58, 300)
    ]
    edge_cases = [
        None,
        "",
        " ",
        "Short ONE",
        "short\tone",
        "short one É",
        "short one é",
        "la " * 9,
        "la " * 99,
    ]
    texts = [*stars, *chain, *nested, *edge_cases]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.sampled_from(["1/2", "3/4", "9/10", "1"]).map(Fraction),
    st.integers(1, 150),
    st.floats(0, 1),
    st.randoms(),
)
def test_smaller_similar_set_matches_guaranteed_probe_count_for_any_split(
    threshold, num_common, split_ratio, seed_rng
):
    num_differing = int(num_common / threshold) - num_common
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    features = rng.integers(0, 2**64, num_common + num_differing, np.uint64)
    num_left_only = int(num_differing * split_ratio)
    smaller, larger = sorted(
        (features[: num_left_only + num_common], features[num_left_only:]), key=len
    )
    scheme = PartEnum(threshold)
    probe_signatures = next(scheme.signatures(larger))
    match_mask = (
        probe_signatures.values
        == {band: values for band, values, _ in scheme.signatures(smaller)}[
            probe_signatures.band
        ]
    )
    singleton_mask = np.arange(scheme.parts) == rng.integers(
        0, scheme.parts, (len(match_mask), 1)
    )
    matched_probes = (match_mask & singleton_mask).any(axis=1).sum() + (
        match_mask & ~singleton_mask
    ).any(axis=1).sum()
    assert matched_probes >= scheme.assured_probes(len(larger)) > 0


def test_disjoint_sets_share_no_non_empty_signatures():
    rng = np.random.default_rng(1)
    scheme = PartEnum(Fraction(3, 4))
    sets = [
        rng.integers(0, 2**64, size, np.uint64) for size in [1, 2, 3, 5, 8, 30, 31] * 20
    ]
    values = np.concatenate(
        [
            values[non_empty]
            for features in sets
            for _, values, non_empty in scheme.signatures(features)
        ]
    )
    assert len(set(values)) == len(values)


@pytest.mark.parametrize(
    "setting, value",
    [
        ("SHINGLES_PER_TILE", 900),
        ("SHINGLES_PER_SMALLEST_TILE", 1),
        ("LEADERS_PER_SET", 0),
    ],
    ids=[
        "families of several tiles",
        "tiles by the family's share",
        "signatures alone",
    ],
)
def test_components_match_brute_force(spark, monkeypatch, setting, value):
    monkeypatch.setattr(jaccard_join, setting, value)
    assert_rows(
        jaccard_components(documents(spark, make_near_duplicate_texts())),
        brute_force_clusters(make_near_duplicate_texts()),
    )


def test_custom_threshold_and_shingle_width_on_large_table_code_path(
    spark, as_if_large
):
    texts = [text(random_words(seed, 3 + seed % 9, vocabulary=4)) for seed in range(80)]
    components_df = jaccard_components(
        documents(spark, texts), threshold=0.6, shingle_words=2
    )
    assert_rows(components_df, brute_force_clusters(texts, Fraction(3, 5), 2))


def test_splitting_families_into_batches_preserves_components(
    spark, monkeypatch, as_if_large
):
    def assign_arbitrary_families(join, sets, scratch):
        return sets.withColumns({"group": sets.node, "family": sets.node % 3})

    monkeypatch.setattr(jaccard_join._Join, "_gathered", assign_arbitrary_families)
    monkeypatch.setattr(jaccard_join, "MEMBERS_PER_LOT", 7)
    assert_rows(
        jaccard_components(documents(spark, make_near_duplicate_texts())),
        brute_force_clusters(make_near_duplicate_texts()),
    )


def test_candidate_count_scales_with_true_matches_for_templated_pages(
    spark, monkeypatch
):
    candidate_counts = []
    original_find_candidates = jaccard_join._Join._candidate_families

    def find_and_count(join, nodes, scratch):
        candidates = original_find_candidates(join, nodes, scratch)
        candidate_counts.append(candidates.groupBy().sum("members").first()[0])
        return candidates

    monkeypatch.setattr(jaccard_join._Join, "_candidate_families", find_and_count)
    monkeypatch.setattr(jaccard_join, "LEADERS_PER_SET", 0)
    expected = brute_force_clusters(make_templated_pages(1000))
    assert 900 < len({component for _, _, component in expected}) < 950
    assert_rows(
        jaccard_components(documents(spark, make_templated_pages(1000))), expected
    )
    jaccard_components(documents(spark, make_templated_pages(8000)))
    assert candidate_counts[0] <= 1000 / 8 and candidate_counts[1] <= 8000 / 8


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    row_counts, original_store = [], Scratch.store

    def store_and_count(scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_count)
    near_duplicates = [
        text(replace_random_words(random_words(1, 90), seed % 3, seed))
        for seed in range(3000)
    ]
    components_df = jaccard_components(documents(spark, near_duplicates))
    assert_rows(components_df.groupBy("component_id").count(), [(0, 3000)])
    assert max(row_counts) <= 2 * jaccard_join.CANDIDATE_SIGNATURES * len(
        near_duplicates
    )


@pytest.mark.parametrize(
    "with_excerpt", [False, True], ids=["no partner is small enough", "an excerpt is"]
)
def test_near_misses_are_verified_only_if_family_passes_size_filter(
    spark, monkeypatch, with_excerpt
):
    verified_counts = []
    original_verify = jaccard_join._Join._links_within_families

    def count_and_verify(join, nodes):
        verified_counts.append(nodes.count())
        return original_verify(join, nodes)

    monkeypatch.setattr(jaccard_join._Join, "_links_within_families", count_and_verify)
    # Each pair shares 80 of 100 shingles, which is below the threshold. The excerpt contains only those 80.
    excerpt = random_words(1, 84)
    texts = [
        text(excerpt, [f"ending{seed}"] * 4, random_words(seed, 15), [f"end{seed}"])
        for seed in range(2, 200)
    ]
    texts += [text(excerpt)] * with_excerpt
    expected = brute_force_clusters(texts)
    assert len({component for _, _, component in expected}) == (
        1 if with_excerpt else len(texts)
    )
    assert_rows(jaccard_components(documents(spark, texts)), expected)
    assert with_excerpt or verified_counts == [0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_doc_words = random_words(1, 150_000)
    expected = [
        (1, "a b"),
        (2, text(long_doc_words)),
        (None, "c d"),
        (7, None),
        (7, None),
        (7, "its own"),
        (9, "e f"),
    ]
    duplicates = [
        (1, "a b"),
        (3, text(long_doc_words, ["more"])),
        (None, "c d"),
        (None, "E f"),
        (9, "A B"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(check_and_drop_conflicting_columns(deduplicated_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.near_duplicate_groups(spark, sample_dir),
        sample_dir,
        sql.NEAR_DUPLICATE_GROUPS,
    )
