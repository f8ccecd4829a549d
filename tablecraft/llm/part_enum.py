"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of 64-bit features.

Sets that meet the similarity threshold have similar sizes and a bounded symmetric difference. Set sizes are
grouped into bands. For each band, the feature domain is hashed into partitions, and each partition into
parts. A signature hashes a set's features in all but one part of a partition. Two sets therefore share all
signatures of a partition in which they are identical, and one signature if they differ there by one feature.

A set finds smaller matching sets with *probes*: each partition's signatures are split arbitrarily into two
probes, and a candidate matches a probe if it has any of its signatures. Each differing feature invalidates
at most one probe. There are more probes than differences, so the most frequent probes can be skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tablecraft.llm.words import mix64

# Extra partitions let even small sets skip their empty subsets, whose signatures match unrelated sets.
_EXTRA_PARTITIONS = 4


class Signatures(NamedTuple):
    """A set's signatures for one size band, one row per partition. ``filled`` marks those of non-empty subsets."""

    band: int
    values: np.ndarray
    filled: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``threshold``.

    With more ``parts`` and fewer partitions, each signature covers more features. At a threshold of 0.75 the
    defaults cover about four, which rarely all come from a single passage shared by two texts.
    """

    threshold: Fraction
    parts: int = 5
    partitions_per_difference: Fraction = Fraction(2, 3)

    def __post_init__(self):
        if self.parts < 2 or 2 * self.partitions_per_difference < 1:
            raise ValueError(
                "a partition needs at least two parts, and can absorb at most two differences"
            )

    def bands(self, size: int) -> tuple[int, int]:
        """Return the upper bounds of the band containing ``size`` and the next. Any larger match is in one of them."""
        upper_bound = 0
        while upper_bound < size:
            upper_bound = self._largest_partner(upper_bound + 1)
        return upper_bound, self._largest_partner(upper_bound + 1)

    def signatures(self, features: np.ndarray) -> Iterator[Signatures]:
        """Yield the signatures of a non-empty set of unsigned features, for its size band and then the next."""
        for band in self.bands(len(features)):
            num_bins = self._partitions(band) * self.parts
            bin_ids = (features % num_bins).astype(np.intp)
            bin_sums = np.zeros(num_bins, np.uint64)
            np.add.at(bin_sums, bin_ids, features)
            salts = mix64(np.arange(num_bins, dtype=np.uint64) + (band << 32)).reshape(
                -1, self.parts
            )
            is_non_empty = (
                self._without_each_part(np.bincount(bin_ids, minlength=num_bins)) > 0
            )
            yield Signatures(
                band, mix64(self._without_each_part(bin_sums) + salts), is_non_empty
            )

    def assured_probes(self, size: int) -> int:
        """Return how many probes in a set's own band every similar set of at most ``size`` is guaranteed to match."""
        return 2 * self._partitions(self.bands(size)[0]) - self._most_differences(size)

    def _without_each_part(self, bin_values: np.ndarray) -> np.ndarray:
        partitions = bin_values.reshape(-1, self.parts)
        return partitions.sum(axis=1, keepdims=True) - partitions

    def _partitions(self, band: int) -> int:
        return (
            math.ceil(self._most_differences(band) * self.partitions_per_difference)
            + _EXTRA_PARTITIONS
        )

    def _largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between two similar sets of at most ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * size * (denominator - numerator) // (denominator + numerator)
