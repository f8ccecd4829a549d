"""Substring deduplication: remove passages that repeat in a corpus, using a count-min sketch as a prefilter.

1. Merge the per-block sketches of word windows. This rules out most windows as unique.
2. Count the remaining candidates exactly, by 128-bit fingerprint.
3. Remove each block's candidates, except the false positives found by the exact count.

Only the few false positives are sent back to their blocks. This avoids joining on windows, so even
a passage shared by a third of all documents does not cause skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablecraft.llm.blocks import Blocks
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.sketch import estimate_repeats, may_repeat
from tablecraft.llm.tables import unique_column_name, with_edited_text
from tablecraft.llm.words import (
    WHITE_SPACE,
    Words,
    merge_spans,
    offsets,
    concat_ranges,
    batch_by_bytes,
    text_array,
    iter_utf8_bytes,
)

WINDOW_WORDS = 35
_RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, kept_text: string>"


def with_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, output_col: str = "repeats"
) -> DataFrame:
    """Add a struct column ``output_col`` with the result of removing repeated passages from ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window`` consecutive words that also occur at another position, in the same row or
    any other. All occurrences are removed, including both copies of a duplicate row. The fields are
    ``n_words``, ``n_removed`` and ``kept_text``, which is null if nothing was removed.

    Null text has no words, texts shorter than the window are unchanged, and long texts are scanned in full.
    All other columns pass through unchanged, except that an existing ``output_col`` is replaced.
    Empty input yields empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = Blocks.of(docs, Scratch.lasting(docs.sparkSession))
    num_shards = blocks.count
    estimates_df = estimate_repeats(
        blocks, lambda texts: _fingerprint_windows(texts, window, lanes=1)[0]
    )
    estimates_df = Scratch.lasting(docs.sparkSession).store(estimates_df)

    def count_candidates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints = _fingerprint_windows(rows["text"], window, lanes=2)
        high, low = fingerprints[
            :, may_repeat(fingerprints[0], responses, num_shards)
        ].astype(np.int64)
        counts = pa.table({"high": high, "low": low}).group_by(
            ["high", "low"], use_threads=False
        )
        counts = counts.aggregate([([], "count_all")])
        return counts.append_column("block", pa.repeat(rows["block"][0], len(counts)))

    false_positives_df = (
        blocks.meet(
            estimates_df,
            count_candidates,
            "high bigint, low bigint, count_all bigint, block bigint",
        )
        .groupBy("high", "low")
        .agg(F.sum("count_all").alias("occurrences"), F.min("block").alias("block"))
        .filter("occurrences = 1")
        .drop("occurrences")
    )

    def deduplicate_block(texts: pa.ChunkedArray, responses: pa.Table) -> pa.Array:
        return _remove_windows(
            texts, _flag_repeated_windows(texts, responses, window, num_shards), window
        )

    responses_df = estimates_df.unionByName(
        false_positives_df, allowMissingColumns=True
    )
    annotated_df = blocks.annotate(
        responses_df, deduplicate_block, _RESULT_SCHEMA, keep_text=True
    )
    return annotated_df.select(
        *blocks.originals(output_col), col("result").alias(output_col)
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the passages found by ``with_repeats`` from each document, keeping the same columns.

    Documents with all words removed are dropped. Documents with no words removed are returned
    unchanged, even if their text is null or empty.
    """
    temp_col = unique_column_name(docs, "repeats")
    stats = col(temp_col)
    retained_df = with_repeats(docs, window, temp_col).filter(
        (stats.n_removed == 0) | (stats.n_removed < stats.n_words)
    )
    return with_edited_text(retained_df, stats.kept_text).drop(temp_col)


def _window_counts(words: Words, window: int) -> np.ndarray:
    return np.maximum(words.counts - window + 1, 0)


def _fingerprint_windows(texts: pa.ChunkedArray, window: int, lanes: int) -> np.ndarray:
    """Return the fingerprints of all windows in text order, as an array of shape ``(lanes, num_windows)``."""
    fingerprints = []
    for batch in batch_by_bytes(iter_utf8_bytes(texts)):
        words = Words(batch, WHITE_SPACE)
        starts = concat_ranges(words.first[:-1], _window_counts(words, window))
        fingerprints.append(words.fingerprints(starts, starts + window, lanes))
    return np.concatenate(fingerprints, axis=1)


def _flag_repeated_windows(
    texts: pa.ChunkedArray, responses: pa.Table, window: int, num_shards: int
) -> np.ndarray:
    """Return a mask of the windows flagged by the sketch, excluding false positives."""
    fingerprints = _fingerprint_windows(texts, window, lanes=2)
    is_repeated = may_repeat(fingerprints[0], responses, num_shards)
    high, low = fingerprints.view(np.int64)
    false_positive_high, false_positive_low = (
        responses[name].drop_null().to_numpy() for name in ("high", "low")
    )
    false_positives = set(zip(false_positive_high, false_positive_low))
    candidates = np.flatnonzero(is_repeated)
    for idx in candidates[np.isin(high[candidates], false_positive_high)]:
        is_repeated[idx] = (high[idx], low[idx]) not in false_positives
    return is_repeated


def _remove_windows(
    texts: pa.ChunkedArray, is_repeated: np.ndarray, window: int
) -> pa.StructArray:
    n_words = []
    n_removed = [0] * len(texts)
    kept_texts = [None] * len(texts)
    for batch in batch_by_bytes(iter_utf8_bytes(texts)):
        words = Words(batch, WHITE_SPACE)
        text_offsets = offsets(_window_counts(words, window))
        for idx in np.unique(
            np.searchsorted(
                text_offsets, np.flatnonzero(is_repeated[: text_offsets[-1]]), "right"
            )
            - 1
        ):
            positions = np.flatnonzero(
                is_repeated[text_offsets[idx] : text_offsets[idx + 1]]
            )
            starts, ends = merge_spans(positions, positions + window)
            n_removed[len(n_words) + idx] = int((ends - starts).sum())
            kept_texts[len(n_words) + idx] = words.without(idx, starts, ends)
        n_words += words.counts.tolist()
        is_repeated = is_repeated[text_offsets[-1] :]
    fields = [
        pa.array(n_words, pa.int64()),
        pa.array(n_removed, pa.int64()),
        text_array(kept_texts),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])
