"""b-bit MinHash signatures (Li and König, 2010) with multi-index hashing (Norouzi, Punjani and Fleet, 2012).

The signatures of two sets differ at each position with probability at most one minus their Jaccard
similarity, so similar sets have a small Hamming distance. Signatures are split into chunks. Two
signatures that differ at more than ``chunk_errors`` positions in every chunk are more than ``radius``
apart. Each chunk therefore emits one key per combination of ``chunk_errors`` omitted positions, which
guarantees that any two signatures within the radius share a key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tablecraft.llm.words import mix64, offsets

_MAX_CHUNKS = 24
# Keys covering fewer than three positions would cause collisions between unrelated sets in a large corpus.
_CHUNK_LENGTHS = (8, 7, 6, 5, 4)


@dataclass(frozen=True)
class MultiIndex:
    """Index layout for signatures of ``chunks * chunk_length`` values, each ``bits`` wide (at most 16)."""

    chunks: int
    chunk_length: int
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if not (
            self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_length
            and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "a chunk needs more places than errors, and a place from 1 to 16 bits"
            )

    @classmethod
    def for_threshold(
        cls, threshold: float, max_false_negative_rate: float = 1e-6
    ) -> "MultiIndex":
        """Return the layout with the longest (most selective) keys that satisfies ``max_false_negative_rate``."""
        for chunk_length in _CHUNK_LENGTHS:
            for num_chunks in range(8, _MAX_CHUNKS + 1):
                if (index := cls(num_chunks, chunk_length)).miss_chance(
                    threshold
                ) <= max_false_negative_rate:
                    return index
        raise ValueError(
            f"no layout of up to {_MAX_CHUNKS} chunks serves a threshold of {threshold}; pass your own"
        )

    @property
    def length(self) -> int:
        """The number of hash values in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity have signatures over ``radius`` apart."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(self.length, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (self.length - distance)
            for distance in range(self.radius + 1, self.length + 1)
        )

    def sign(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one signature row of ``length`` values per set of 64-bit hashes. Each set must be non-empty."""
        min_hashes = np.empty((self.length, len(sets)), np.uint32)
        if sets:
            hashes = np.concatenate(sets).astype(np.uint32) | 1
            starts = offsets([len(s) for s in sets])[:-1]
            for position, multiplier in enumerate(
                _hash_constants(self.length).astype(np.uint32)
            ):
                np.minimum.reduceat(
                    hashes * multiplier, starts, out=min_hashes[position]
                )
        return (mix64(min_hashes.T.astype(np.uint64)) >> (64 - self.bits)).astype(
            np.uint16, order="C"
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit keys per signature, one for each chunk and combination of omitted positions."""
        terms = mix64(signatures + _hash_constants(self.length)).reshape(
            len(signatures), self.chunks, self.chunk_length
        )
        omissions = combinations(range(self.chunk_length), self.chunk_errors)
        chunk_sums = terms.sum(axis=2)
        return np.hstack(
            [
                chunk_sums - terms[:, :, list(omitted)].sum(axis=2)
                for omitted in omissions
            ]
        ).view(np.int64)

    def are_close(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Check whether signatures are within ``radius`` of ``others``, row by row or against a single signature."""
        return (signatures != others).sum(axis=-1, dtype=np.int32) <= self.radius


def _hash_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
