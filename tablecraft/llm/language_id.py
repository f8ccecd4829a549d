"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the
language whose tree, frozen after training, encodes it in the fewest bits.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_distinct, lit, pmod, xxhash64

from tablecraft.functions.columns import ColumnLike, column, recode
from tablecraft.llm.tables import unique_column_name
from tablecraft.llm.words import SLICE_BYTES, offsets, batch_by_bytes, iter_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 5000
# Clean unseen text in a trained language costs up to 4 bits per byte. The limit is twice that, the cost of a raw byte.
MAX_BITS_PER_BYTE = 8.0
# Start-of-text padding; this byte never occurs in UTF-8.
START = b"\xff"


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. Each n-gram is a context and its next byte, packed into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count, in the next shorter context, of the bytes seen after each context. Used for exclusion.
    weight_below: np.ndarray


class ContextTree:
    """A PPM model over byte contexts of every length up to ``order``, with escape method C and full exclusion."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, starts, num_symbols = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            backoff_counts = np.ones(len(level_ngrams))
            if self._levels:
                lower_level = self._levels[-1]
                backoff_counts = lower_level.counts[
                    np.searchsorted(
                        lower_level.grams, _last_bytes(level_ngrams, length)
                    )
                ]
            totals = np.add.reduceat(level_counts, starts)
            backoff_totals = np.add.reduceat(backoff_counts, starts)
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    num_symbols,
                    backoff_totals,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte given the preceding bytes.

        If the byte is unseen in a context, the model escapes to the next shorter one and excludes the
        bytes already ruled out. After the empty context, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        num_excluded = excluded_weight = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            level_ngrams = _last_bytes(ngrams[pending], length + 1)
            context_idx, has_context = _search_sorted(level.contexts, level_ngrams >> 8)
            ngram_idx, seen = _search_sorted(level.grams, level_ngrams)
            escape = level.kinds[context_idx] * has_context - num_excluded
            total = level.totals[context_idx] * has_context - excluded_weight + escape
            bits[pending] += np.log2(
                np.maximum(total, 1)
                / np.where(seen, level.counts[ngram_idx], np.maximum(escape, 1))
            )
            num_excluded = (level.kinds[context_idx] * has_context)[~seen]
            excluded_weight = (level.weight_below[context_idx] * has_context)[~seen]
            pending = pending[~seen]
        bits[pending] += np.log2(256 - excluded_weight)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, with ``languages`` in sorted order."""

    languages: Sequence[str]
    trees: Sequence[ContextTree]
    order: int

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the total code length, in bits, of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_indices, starts in _iter_ngram_batches(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            for language_idx, tree in enumerate(self.trees):
                np.add.at(
                    bits[:, language_idx],
                    text_indices,
                    np.add.reduceat(tree.bits(unique_ngrams)[codes], starts),
                )
        return bits


def train(
    docs: DataFrame,
    order: int = 3,
    rows_per_language: int = 5000,
    max_grams: int = 5_000_000,
) -> LanguageModel:
    """Train a model on ``text`` labelled by ``lang``, skipping rows with a null label or a null or empty text.

    Languages with more than ``rows_per_language`` distinct texts are downsampled to about that many by
    text hash; duplicates count once. Every ``order``-byte context in the sample is kept with its next
    byte. The whole model is sent to each task, so exceeding ``max_grams`` n-grams in total raises an error.
    Empty input produces a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6")
    labelled = docs.select(col("lang").cast("string"), "text").where(
        "lang IS NOT NULL AND text != ''"
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sample_keys = labelled.select("lang", sample_key.alias("draw"))
    language_stats = (
        sample_keys.groupBy("lang")
        .agg(count_distinct("draw"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not language_stats:
        return LanguageModel([], [], order)
    # Always include the text with the lowest sample key, so a very small sample cannot miss a language.
    fractions = {
        language: max(rows_per_language / num_texts, min_key)
        for language, num_texts, min_key in language_stats
    }
    sample = labelled.where(
        sample_key <= recode("lang", fractions, "double")
    ).distinct()

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in batch_by_bytes(
                    iter_utf8_bytes(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                ):
                    for ngrams, _, _ in _iter_ngram_batches(texts, order):
                        ngrams, counts = np.unique(ngrams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    counts = (
        sample.mapInArrow(count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .limit(max_grams + 1)
        .toArrow()
    )
    if len(counts) > max_grams:
        raise ValueError(
            f"the model has over {max_grams} grams; raise max_grams, or lower order or rows_per_language"
        )
    languages = sorted(counts["lang"].unique().to_pylist())
    count_tables = (
        counts.filter(pc.field("lang") == language) for language in languages
    )
    trees = [
        ContextTree(table["gram"].to_numpy(), table["n"].to_numpy(), order)
        for table in count_tables
    ]
    return LanguageModel(languages, trees, order)


def identify_language(text: ColumnLike, model: LanguageModel) -> Column:
    """Return a struct with the most likely ``lang`` for the full text, its ``score`` and its ``bits_per_byte``.

    The score is the language's posterior probability under a uniform prior, and ties are broken
    alphabetically. Null texts and texts without letters get ``und`` with score 0 and null
    ``bits_per_byte``, as does every text if the model has no languages.
    """

    @arrow_udf("struct<lang: string, score: double, bits_per_byte: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        valid_idx = np.flatnonzero(has_letter & bool(model.languages))
        best = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        rate = np.full(len(texts), np.nan)
        if len(valid_idx):
            bits = np.concatenate(
                [
                    model.code_lengths(batch)
                    for batch in batch_by_bytes(iter_utf8_bytes(texts))
                ]
            )[valid_idx]
            min_bits = bits.min(axis=1)
            best[valid_idx] = bits.argmin(axis=1)
            score[valid_idx] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            rate[valid_idx] = (
                min_bits / pc.binary_length(texts).take(valid_idx).to_numpy()
            )
        fields = [
            pa.array([*model.languages, UNDETERMINED]).take(best),
            score,
            pa.array(rate, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])

    # Mark the UDF nondeterministic so it runs only once when both a filter and a projection use its result.
    return predict_language.asNondeterministic()(column(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose ``text`` is confidently identified as a known language (in ``languages``, if given).

    Drops texts without letters, texts that score similarly in several languages, and texts that exceed
    ``max_bits_per_byte`` (by default the cost of raw bytes) in every language. A model with no
    languages cannot apply the last two checks, so it drops only texts without letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    temp_column = unique_column_name(docs, "guess")
    prediction = col(temp_column)
    is_accepted = (prediction.score >= min_score) & (
        prediction.bits_per_byte <= max_bits_per_byte
    )
    if languages is not None:
        is_accepted &= prediction.lang.isin(*languages)
    return (
        docs.withColumn(temp_column, identify_language("text", model))
        .where(is_accepted)
        .drop(temp_column)
    )


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in a sorted array, and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def _iter_ngram_batches(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of the texts, in batches of bounded size.

    Each batch holds the n-grams, the source text index of each chunk, and each chunk's start offset in the n-grams.
    """
    chunk_size = 2 * SLICE_BYTES
    text_indices = np.array(
        [i for i, text in enumerate(texts) for _ in range(0, len(text), chunk_size)],
        np.intp,
    )
    padded = (START * 7 + text for text in texts)
    chunks = (
        text[start : start + chunk_size + 7]
        for text in padded
        for start in range(0, len(text) - 7, chunk_size)
    )
    for batch in batch_by_bytes(chunks, chunk_size):
        byte_windows = [
            np.ndarray(len(chunk) - 7, ">i8", chunk, strides=1) for chunk in batch
        ]
        starts = offsets([len(chunk) for chunk in byte_windows])[:-1]
        yield _last_bytes(
            np.concatenate(byte_windows, dtype=np.int64), order + 1
        ), text_indices[: len(batch)], starts
        text_indices = text_indices[len(batch) :]
