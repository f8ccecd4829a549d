"""Histograms with equal-width bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence

from tablecraft.functions.columns import ColumnLike, column, nan_to_null, quoted
from tablecraft.functions.numbers import bin_number
from tablecraft.operators.aggregates import value_counts
from tablecraft.operators.joins import Lookup


def compute_histograms(
    df: DataFrame,
    value: ColumnLike,
    group_by: Sequence[str],
    num_bins: int,
    empty_bins: bool = False,
) -> DataFrame:
    """Compute a histogram for each non-null group, using ``num_bins`` equal-width bins over the group's range.

    Returns the group columns, ``bin_no``, ``bin_start`` and ``rows``. Null and NaN values are skipped.
    Empty bins are included only if ``empty_bins`` is set.
    """
    group_cols = [quoted(name) for name in group_by]
    values_df = df.select(*group_cols, nan_to_null(value).alias("_value")).dropna()
    bounds_df = values_df.groupBy(*group_cols).agg(
        F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )
    bounds_lookup = Lookup.of(bounds_df, group_by)
    binned_df = bounds_lookup.attach(values_df, "inner").select(
        *group_cols,
        "_low",
        "_high",
        bin_number("_value", "_low", "_high", num_bins).alias("bin_no"),
        lit(1).alias("rows")
    )
    if empty_bins:
        all_bins = explode(sequence(lit(1), lit(num_bins))).alias("bin_no")
        binned_df = binned_df.unionByName(
            bounds_lookup.table.select("*", all_bins, lit(0).alias("rows"))
        )
    bin_start = (
        col("_low") + (col("bin_no") - 1) * (col("_high") - col("_low")) / num_bins
    )
    return (
        binned_df.groupBy(*group_cols, "_low", "_high", "bin_no")
        .agg(F.sum("rows").alias("rows"))
        .select(*group_cols, "bin_no", bin_start.alias("bin_start"), "rows")
    )


def largest_groups(df: DataFrame, key: str, how_many: int) -> list:
    """Return the ``how_many`` most frequent non-null keys, ordered by descending count, then ascending key."""
    counts_df = value_counts(df, key, "_rows").orderBy(desc("_rows"), column(key))
    return [row[0] for row in counts_df.take(how_many)]
