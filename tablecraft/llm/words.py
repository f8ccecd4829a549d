"""Vectorised word tokenisation and hashing for the texts within a single task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Separator bytes for the two tokenisation rules.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Approximate batch size for text processing, which bounds the size of all temporary arrays.
SLICE_BYTES = 1 << 20

_LOWER_CASE = bytes(range(256)).lower()
# The increment and the two multipliers of the SplitMix64 generator; all are odd.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def text_array(texts: Sequence[bytes | None]) -> pa.Array:
    """Build an Arrow string array, the inverse of ``iter_utf8_bytes``. As in Spark, invalid UTF-8 is preserved."""
    return pa.array(texts, pa.binary()).view(pa.string())


def batch_by_bytes(
    texts: Iterable[bytes], size: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Batch consecutive texts without splitting them, ending each batch once it reaches ``size`` bytes."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text) + 1
        if batch_bytes >= size:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def binary_array(data: bytes, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow array of the slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def digests(values: pa.Array) -> np.ndarray:
    """Return the 128-bit hashes of binary values as a uint64 array of shape ``(2, n)``."""
    hash_bytes = b"".join(
        map(xxhash.xxh3_128_digest, values.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(hash_bytes, "<u8").reshape(-1, 2).T


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted. Requires at least one span."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > running_max_end[:-1]
    return starts[np.append(True, has_gap)], running_max_end[np.append(has_gap, True)]


class Words:
    """Tokenised texts with batch-wide word indices. Text ``t`` has ``counts[t]`` words starting at ``first[t]``."""

    def __init__(
        self, texts: Sequence[bytes], separators: bytes, lower_case: bool = False
    ):
        self._data = b"\n".join([b"", *texts, b""])
        self._separators = separators
        self._case = _LOWER_CASE if lower_case else None
        in_word = np.frombuffer(
            self._data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2]
        self._text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    def array(self) -> pa.Array:
        """Return all words as an Arrow array, with ASCII letters lowercased if ``lower_case`` is set."""
        return binary_array(
            self._data.translate(self._case, self._separators),
            offsets(self._ends - self._starts),
        )

    def fingerprints(
        self, starts: np.ndarray, ends: np.ndarray, lanes: int = 1
    ) -> np.ndarray:
        """Return 64-bit hashes of the word spans ``[start, end)``, with one row per lane (one or two).

        Uses a polynomial rolling hash over the word hashes. It is computed from prefix sums, so the
        cost is independent of span length.
        """
        encoded = self.array().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_hashes = digests(encoded.dictionary)
        result = np.empty((lanes, len(starts)), np.uint64)
        for lane, base in enumerate((_GOLDEN, _SECOND_MIX)[:lanes]):
            powers = np.cumprod(np.full(len(word_ids), base, np.uint64))
            inverse_powers = np.cumprod(
                np.full(len(word_ids), pow(base, -1, 1 << 64), np.uint64)
            )
            prefix_sums = np.zeros(len(word_ids) + 1, np.uint64)
            np.cumsum(word_hashes[lane][word_ids] * powers, out=prefix_sums[1:])
            result[lane] = mix64(
                (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
            )
        return result

    def without(self, text_index: int, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """Return the text at ``text_index`` with the given word spans removed.

        Spans must already be merged and are relative to the text's first word. The remaining segments
        keep their internal whitespace and are joined with newlines.
        """
        first_word = self.first[text_index]
        text_end = self._text_starts[text_index + 1] - 1
        next_starts = [
            (
                self._starts[first_word + end]
                if end < self.counts[text_index]
                else text_end
            )
            for end in ends
        ]
        segments = zip(
            [self._text_starts[text_index], *next_starts],
            [*self._starts[first_word + starts], text_end],
        )
        return b"\n".join(
            filter(None, (self._data[start:end].strip() for start, end in segments))
        )
