import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecraft.llm.blocks import Blocks
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.sketch import may_repeat, merge_sketches, sparse_sketch
from tablecraft.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    merge_spans,
    batch_by_bytes,
)
from tests.llm.support import make_documents_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9é \n\t\x00_.İ "), min_size=1))
def test_tokenization_matches_regex(texts):
    encoded = [text.encode() for text in texts]
    rules = [
        (WHITE_SPACE, False, rb"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, True, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]
    for separators, lower_case, pattern in rules:
        expected = [
            re.findall(pattern, text.lower() if lower_case else text)
            for text in encoded
        ]
        words = Words(encoded, separators, lower_case)
        assert words.array().to_pylist() == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab"]), min_size=1, max_size=12))
def test_fingerprints_match_iff_word_sequences_match(sequence):
    spans = [(start, end) for end in range(len(sequence) + 1) for start in range(end)]
    fingerprints = Words([b" ".join(sequence)], WHITE_SPACE).fingerprints(
        *np.array(spans).T, lanes=2
    )
    ngrams = [tuple(sequence[start:end]) for start, end in spans]
    for lane in fingerprints:
        assert len(set(ngrams)) == len(set(lane)) == len(set(zip(ngrams, lane)))


def test_span_removal_preserves_spacing_and_inserts_newline():
    words = Words([b"other", b" a  b c\td e f "], WHITE_SPACE)
    assert (
        words.without(1, *merge_spans(np.array([5, 2, 2]), np.array([6, 3, 4])))
        == b"a  b\ne"
    )


def test_batch_by_bytes_never_splits_a_text():
    assert list(batch_by_bytes([b"ab", b"cdefgh", b"", b"i"], size=4)) == [
        [b"ab", b"cdefgh"],
        [b"", b"i"],
    ]


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    rng, num_shards = np.random.default_rng(1), 3
    shared_hashes = rng.integers(0, 2**64, 2000, np.uint64)
    blocks = [
        np.concatenate(
            [rng.integers(0, 2**64, 20_000, np.uint64), rng.choice(shared_hashes, 900)]
        )
        for _ in range(4)
    ]
    sketches = [sparse_sketch(hashes, num_shards) for hashes in blocks]
    shard_results = [
        merge_sketches([sketch[shard] for sketch in sketches])
        for shard in range(num_shards)
    ]
    counts = Counter(np.concatenate(blocks).tolist())
    for hashes, block_results in zip(blocks, zip(*shard_results)):
        is_candidate = may_repeat(
            hashes,
            pa.table({"shard": range(num_shards), "answer": block_results}),
            num_shards,
        )
        is_duplicate = np.array([counts[value] > 1 for value in hashes.tolist()])
        assert (
            is_candidate[is_duplicate].all()
            and is_candidate[~is_duplicate].mean() < 0.01
        )


def test_hot_hash_uses_two_sketch_slots():
    assert [
        len(slots)
        for slots in sparse_sketch(np.full(100_000, 7, np.uint64), 5).values()
    ] == [8]


def test_blocks_distribute_identical_rows_and_are_cleaned_up_with_scratch_dir(
    spark, many_blocks
):
    with Scratch.passing(spark) as scratch:
        blocks = Blocks.of(
            make_documents_df(spark, [(1, "the same row")] * 600), scratch
        )
        block_sizes = blocks.table.groupBy("block").count()
        assert (
            block_sizes.agg(F.sum("count")).first()[0] == 600
            and block_sizes.agg(F.max("count")).first()[0] < 60
        )
    assert not Path(scratch.folder.removeprefix("file:")).exists()
    assert spark.catalog.listTables(pattern="tablecraft_*") == []
