"""Running totals, row numbers and ranks for windows too large for a single task."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    struct,
)

from tablecraft.functions.columns import ColumnLike, column, quoted
from tablecraft.operators.joins import Lookup, lookup_join
from tablecraft.sources.workspace import materialize, materialize_with_metrics

# Maps the (running total, group total) output column names to the expression to sum.
RunningTotalSpecs = Mapping[tuple[str, str], Column]

ROWS_PER_WINDOW = 1_000_000
SLICE_BITS = 16

ORDINAL, GROUP_SIZE = "ordinal", "group_size"
_ROW, _SLICE, _GROUP = "_row", "_slice", "_group"
_CUTOFF_ACCURACY = 2000


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    sum_cols: Sequence[str] = (),
    group_by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based row number (``ORDINAL``), ``GROUP_SIZE``, and running and group totals for ``sum_cols``.

    ``<name>_through`` is the running total including the current row, and ``<name>_total`` is the group total.
    ``order_by`` must be unique within each group, and ``sum_cols`` must not contain nulls.

    A regular window sorts an entire group in one task, so it is used only when the caller guarantees a
    small ``largest_group``. Otherwise rows are range-partitioned, sorted and split into slices of up to
    ``2 ** SLICE_BITS`` rows. Each slice computes local running totals and adds the sum of the preceding
    slices, which requires only one offset per slice and group.
    """
    group_cols = [column(name) for name in group_by]
    order_cols = [column(key) for key in order_by]
    specs = {(ORDINAL, GROUP_SIZE): lit(1)}
    specs |= {(f"{name}_through", f"{name}_total"): column(name) for name in sum_cols}
    if largest_group is not None and largest_group <= ROWS_PER_WINDOW:
        return df.withColumns(_build_window_sums(specs, group_cols, order_cols))

    indexed_df = (
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn(_ROW, monotonically_increasing_id())
        .withColumns(
            {
                _SLICE: shiftright(_ROW, SLICE_BITS),
                _GROUP: struct(lit(0).alias("_"), *group_cols),
            }
        )
    )
    # Range partition boundaries are sampled, so materialize to keep the slices stable across both reads.
    sliced_df, metrics = materialize_with_metrics(indexed_df, last_slice=F.max(_SLICE))
    if metrics["last_slice"]:
        totals_df = _sum_across_partitions(sliced_df, specs)
    else:
        totals_df = sliced_df.withColumns(_build_window_sums(specs, [_GROUP], [_ROW]))
    return totals_df.selectExpr(*map(quoted, [*df.columns, *chain(*specs)]))


def _sum_across_partitions(sliced_df: DataFrame, specs: RunningTotalSpecs) -> DataFrame:
    slice_sums = {names: F.sum(expr) for names, expr in specs.items()}
    global_sums = _build_window_sums(slice_sums, [_GROUP], [_SLICE])
    offsets_df = sliced_df.groupBy(_SLICE, _GROUP).agg(
        F.min(_ROW).alias("_first_row"),
        *(global_sums[total].alias(total) for _, total in specs),
        *(
            (global_sums[running] - slice_sums[running, total]).alias(
                f"_before_{running}"
            )
            for running, total in specs
        ),
    )
    local_sums = _build_window_sums(specs, [_SLICE, _GROUP], [_ROW])
    # Row IDs are consecutive within a slice, so computing only row numbers needs no second shuffle.
    local_sums[ORDINAL] = col(_ROW) - col("_first_row") + 1
    joined_df = Lookup.of(offsets_df, [_SLICE, _GROUP]).attach(
        sliced_df, "inner", even_keys=True
    )
    return joined_df.withColumns(
        {
            running: local_sums[running] + column(f"_before_{running}")
            for running, _ in specs
        }
    )


def _build_window_sums(
    specs: RunningTotalSpecs, partition: list[ColumnLike], order: list[ColumnLike]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition).orderBy(*order)
    frame_ends = (Window.currentRow, Window.unboundedFollowing)
    return {
        name: F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        for names, expr in specs.items()
        for name, frame_end in zip(names, frame_ends)
    }


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within each group."""
    return (
        with_running_totals(df, order_by, group_by=group_by)
        .drop(GROUP_SIZE)
        .withColumnRenamed(ORDINAL, output)
    )


def with_rank(df: DataFrame, measure: str, output: str) -> DataFrame:
    """Rank rows by descending ``measure``. As in SQL ``RANK``, ties share a rank and leave gaps.

    Only distinct values are sorted, regardless of how many rows tie. A null measure gets a null rank.
    """
    materialized_df = materialize(df)
    counts_df = (
        materialized_df.filter(column(measure).isNotNull())
        .groupBy(column(measure))
        .agg(count("*").alias("_tied"))
    )
    ranks_df = with_running_totals(
        counts_df, [column(measure).desc()], ["_tied"]
    ).select(column(measure), (col("_tied_through") - col("_tied") + 1).alias(output))
    return lookup_join(materialized_df, ranks_df, measure).select(
        *map(quoted, [*df.columns, output])
    )


def get_top_fraction(
    df: DataFrame,
    measure: str,
    tie_breakers: Sequence[ColumnLike],
    fraction: float,
    output: str = "place",
) -> DataFrame:
    """Return the top ``floor(n * fraction) + 1`` of ``n`` rows, numbered by descending ``measure``.

    Nulls sort last, and ties at the cutoff do not add extra rows. Rows are prefiltered using an
    approximate quantile, with a safety margin of ten times its error bound.
    """
    score = coalesce(column(measure).cast("double"), lit(-math.inf))
    safe_quantile = max(0.0, 1 - fraction - 10 / _CUTOFF_ACCURACY)
    row_count, min_score = df.agg(
        count("*"), percentile_approx(score, safe_quantile, _CUTOFF_ACCURACY)
    ).first()
    candidates_df = df.filter(score >= lit(min_score))
    ranked_df = with_row_number(
        candidates_df, [column(measure).desc_nulls_last(), *tie_breakers], output
    )
    return ranked_df.filter(
        column(output) <= math.floor(row_count * Fraction(str(fraction))) + 1
    )
