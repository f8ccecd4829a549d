from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import jobs, minhash_dedup, sql
from tablecraft.llm.minhash import MultiIndex
from tablecraft.llm.minhash_dedup import minhash_components
from tablecraft.llm.scratch import Scratch
from tablecraft.session import settings as session_settings
from tests.llm.support import (
    assert_leading_columns_match_sql,
    documents,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import (
    brute_force_clusters,
    replace_random_words,
    make_near_duplicate_texts,
)
from tests.support import assert_rows, assert_scalable, executed_plans


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 9),
    st.integers(3, 6),
    st.integers(0, 2),
    st.integers(1, 16),
    st.randoms(),
)
def test_signatures_within_hamming_radius_share_a_key(
    chunks, chunk_length, errors, bits, rng
):
    index = MultiIndex(chunks, chunk_length, errors, bits)
    signatures = np.tile(
        np.random.default_rng(rng.getrandbits(32)).integers(
            0, 2**bits, index.length, np.uint16
        ),
        (2, 1),
    )
    # Worst case: all chunks except one exceed the allowed number of mismatches by one.
    matching_chunk_idx = rng.randrange(chunks)
    for chunk_idx, chunk in enumerate(signatures[1].reshape(chunks, chunk_length)):
        chunk[
            rng.sample(range(chunk_length), errors + (chunk_idx != matching_chunk_idx))
        ] ^= 1
    assert (signatures[0] != signatures[1]).sum() == index.radius and index.are_close(
        *signatures
    )
    assert len(np.intersect1d(*index.keys(signatures))) == 1


@pytest.mark.parametrize("size", [20, 400])
def test_hamming_distances_follow_assumed_binomial_distribution(size):
    index = MultiIndex.for_threshold(0.85)
    rng = np.random.default_rng(size)
    shingle_sets = list(rng.integers(0, 2**64, (4000, size), np.uint64))
    distances = (
        index.sign(shingle_sets)
        != index.sign([shingles[: size * 85 // 100] for shingles in shingle_sets])
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(0.15 * index.length, rel=0.02)
    assert distances.var() == pytest.approx(0.15 * 0.85 * index.length, rel=0.1)
    assert distances.max() <= index.radius and index.miss_chance(0.85) < 1e-6


def test_unrelated_sets_have_no_key_collisions():
    index = MultiIndex.for_threshold(0.85)
    keys = index.keys(
        index.sign(
            list(np.random.default_rng(1).integers(0, 2**64, (2000, 30), np.uint64))
        )
    )
    assert len(np.unique(keys)) == keys.size


@pytest.mark.parametrize("leaders", [3, 0], ids=["with leaders", "tiles alone"])
def test_components_match_brute_force_clusters(
    spark, monkeypatch, as_if_large, leaders
):
    monkeypatch.setattr(minhash_dedup, "LEADERS_TO_CONFIRM", leaders)
    monkeypatch.setattr(minhash_dedup, "NODES_PER_TILE", 8)
    monkeypatch.setattr(minhash_dedup, "SHINGLES_PER_TILE", 900)
    small_batches = session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    )
    with small_batches, executed_plans(spark) as plans:
        assert_rows(
            minhash_components(documents(spark, make_near_duplicate_texts())).drop(
                "kept"
            ),
            brute_force_clusters(make_near_duplicate_texts()),
        )
    assert_scalable("".join(plans))


def test_supports_custom_threshold_shingle_size_and_index(spark):
    texts = [text(random_words(seed, 3 + seed % 9, vocabulary=4)) for seed in range(80)]
    components = minhash_components(
        documents(spark, texts), 0.6, shingle_words=2, index=MultiIndex(30, 3, bits=8)
    )
    assert_rows(components.drop("kept"), brute_force_clusters(texts, Fraction(3, 5), 2))


def test_near_duplicates_and_shared_passage_do_not_cause_pair_explosion(
    spark, monkeypatch
):
    row_counts, original_store = [], Scratch.store

    def store_and_count(scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_count)
    near_duplicates = [
        text(replace_random_words(random_words(1, 150), seed % 3, seed))
        for seed in range(3000)
    ]
    shared_passage_texts = [
        text(random_words(2, 80), random_words(seed, 30)) for seed in range(10, 3010)
    ]
    components = minhash_components(
        documents(spark, near_duplicates + shared_passage_texts), 0.85
    )
    assert_rows(
        components.groupBy("component_id").count(),
        [(0, 3000), *((doc_id, 1) for doc_id in range(3000, 6000))],
    )
    assert max(row_counts) <= MultiIndex.for_threshold(0.85).length * 6000


def test_handles_null_keys_duplicate_keys_and_long_texts(spark):
    long_passage = random_words(1, 150_000)
    component_by_row = {
        (1, "a b"): 1,
        (9, "A B"): 1,
        (2, text(long_passage)): 2,
        (3, text(long_passage, ["more"])): 2,
        (None, "c d"): None,
        (None, "E f"): 8,
        (8, "e f"): 8,
        (7, None): 7,
        (6, " "): 6,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [*component_by_row, *component_by_row])
    )
    expected = [
        (doc_id, component, doc_id == component)
        for (doc_id, _), component in component_by_row.items()
    ]
    assert_rows(minhash_components(docs).drop("n_shingles"), expected * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_input_without_shingles(spark, texts):
    assert_rows(
        minhash_components(documents(spark, texts)),
        [(doc_id, 0, doc_id, True) for doc_id in range(len(texts))],
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.minhash_duplicates(spark, sample_dir), sample_dir, sql.MINHASH_DUPLICATES
    )
