"""Ratio, scaling, binning and rounding expressions that handle zeros, constant columns and nulls."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    floor,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tablecraft.functions.columns import ColumnLike, column


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(column(numerator), column(denominator)), lit(0.0))


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return a percentage rounded half to even to one decimal place, or null if ``denominator`` is 0."""
    return bround(try_divide(column(numerator) * 100.0, column(denominator)), 1)


def round_half_even(value: ColumnLike, digits: int = 0) -> Column:
    """Round half to even and cast to long. For example, ``digits=-3`` rounds to the nearest thousand."""
    return bround(column(value), digits).try_cast("long")


def rescale(value: ColumnLike, offset: ColumnLike, scale: ColumnLike) -> Column:
    """Compute ``(value - offset) / scale``, preserving nulls. A zero scale, as for a constant column, yields 0."""
    value = column(value)
    return when(value.isNotNull(), ratio_or_zero(value - column(offset), scale))


def shifted_log(value: ColumnLike, minimum: ColumnLike) -> Column:
    """Compute ``ln(1 + value)``, first subtracting ``floor(minimum)`` if the minimum is negative."""
    return log1p(column(value) - least(floor(column(minimum)), lit(0)))


def bin_number(
    value: ColumnLike, low: ColumnLike, high: ColumnLike, num_bins: int
) -> Column:
    """Return the value's 1-based bin index among ``num_bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``. If both bounds are equal, all values fall in the first bin.
    """
    low = column(low)
    offset = ratio_or_zero(num_bins * (column(value) - low), column(high) - low)
    return least(floor(offset) + 1, lit(num_bins)).cast("int")


def quadratic_terms(names: Sequence[str]) -> dict[str, Column]:
    """Return the input columns followed by all their degree-two products, keyed as ``a`` and ``a*b``."""
    factors = {name: column(name) for name in names}
    products = {
        f"{a}*{b}": factors[a] * factors[b]
        for a, b in combinations_with_replacement(names, 2)
    }
    return factors | products


def seeded_uniform(keys: Sequence[ColumnLike], seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the row's keys with the seed.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    key_hash = xxhash64(lit(seed), *map(column, keys), lit(seed))
    return shiftrightunsigned(key_hash, 11) / float(2**53)
