"""Point-in-range lookups against labelled ranges, implemented as equi-joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.operators.joins import build_partitioned_lookups


class RangeIndex:
    """A multi-level block index over labelled, inclusive ranges of unsigned ``bits``-bit integers.

    Ranges may be duplicated, overlap and have any width; those with ``start > end`` are ignored. Ranges
    with the same label are merged first. The index has one level every ``step_bits`` bits, and each merged
    range is assigned to the finest level whose block size covers its width, so it spans at most two blocks.
    This limits a block to about ``2 ** step_bits`` ranges per label, regardless of skew. Lookups never
    duplicate input rows.
    """

    def __init__(
        self,
        ranges_df: DataFrame,
        start: str,
        end: str,
        label: str,
        bits: int = 32,
        step_bits: int = 8,
    ):
        levels = range(step_bits, bits, step_bits)
        valid_df = ranges_df.filter(column(start) <= column(end)).select(
            column(label).alias("label"),
            greatest(column(start).cast("long"), lit(0)).alias("first"),
            least(column(end).cast("long"), lit(2**bits - 1)).alias("last"),
        )
        merged_df = _merge_within_blocks(
            _split_into_blocks(
                valid_df.filter("label IS NOT NULL AND first <= last"), levels[-1]
            )
        )
        finest_level = coalesce(
            *(when(col("last") - col("first") < 2**level, level) for level in levels)
        )
        index_df = (
            merged_df.withColumn("level", finest_level)
            .selectExpr(
                "*",
                "explode(sequence(shiftright(first, level), shiftright(last, level))) AS _block",
            )
            .groupBy("level", "_block")
            .agg(collect_list(struct("first", "last", "label")).alias("_pieces"))
        )
        _, self._levels = build_partitioned_lookups(index_df, "level", levels, "_block")

    def with_labels(self, df: DataFrame, value: ColumnLike, output: str) -> DataFrame:
        """Add the sorted distinct labels of all ranges containing ``value``, or an empty array if none match."""
        joined_df = df.withColumn("_number", column(value))
        candidate_cols = [f"_pieces_{level}" for level in self._levels]
        for name, (level, lookup) in zip(candidate_cols, self._levels.items()):
            keyed_df = joined_df.withColumn("_block", shiftright("_number", level))
            join_keys_df = df.select(shiftright(column(value), level).alias("_block"))
            joined_df = (
                lookup.expecting(join_keys_df)
                .attach(keyed_df)
                .withColumnRenamed("_pieces", name)
            )
        candidates_sql = f"flatten(array_compact(array({', '.join(candidate_cols)})))"
        matches = expr(
            f"filter({candidates_sql}, piece -> piece.first <= _number AND _number <= piece.last)"
        )
        return joined_df.withColumn(output, sort_array(matches["label"])).drop(
            "_number", "_block", *candidate_cols
        )


def _split_into_blocks(ranges_df: DataFrame, block_bits: int) -> DataFrame:
    """Split each range into one row per block it overlaps, clipped to the block boundaries."""
    blocks = sequence(shiftright("first", block_bits), shiftright("last", block_bits))
    block_start = shiftleft("block", block_bits)
    return ranges_df.withColumn("block", explode(blocks)).select(
        "label",
        "block",
        greatest("first", block_start).alias("first"),
        least("last", block_start + (2**block_bits - 1)).alias("last"),
    )


def _merge_within_blocks(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges with the same label and block.

    Only the longest range per start value is sorted, so the block size bounds the rows in a window partition.
    """
    window = Window.partitionBy("label", "block").orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.groupBy("label", "block", "first")
        .agg(F.max("last").alias("last"))
        .withColumn("after_gap", col("first") > max_previous_end + 1)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy("label", "block", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
