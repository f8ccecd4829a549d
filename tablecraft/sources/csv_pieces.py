"""Split a large multiline CSV file at record boundaries so that it can be parsed in parallel.

A task that starts mid-file cannot tell whether it is inside a quoted field, so it evaluates its lines for both
initial states. The actual state is then resolved from the small summaries of the preceding splits.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    last,
    lit,
    monotonically_increasing_id,
)

from tablecraft.sources.files import child_names
from tablecraft.sources.workspace import create_scratch_dir, stage

# As in Spark's parser, only a leading quote opens a quoted field; stray quotes are treated as literals.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"[^,\n]*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!")[^,\n]*+)'
_REMAINING_CELLS_PATTERN = rf"(?:[,\n]{_CELL_PATTERN})*+\z"


class CsvChunk(NamedTuple):
    """A ``folder`` with one file of complete records that begin in the source split at byte offset ``start``."""

    start: int
    folder: str


def split_at_record_boundaries(
    spark: SparkSession, path: str, line_separator: str
) -> list[CsvChunk]:
    """Copy a file into chunks of roughly one input split each, in file order. The first contains the header."""
    separator_char = line_separator[-1]
    line = col("value")
    has_quote = line.contains('"')
    lines_df = stage(
        spark.read.text(path, lineSep=separator_char).select(
            line,
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            (
                has_quote & ~line.rlike(rf"\A{_CELL_PATTERN}{_REMAINING_CELLS_PATTERN}")
            ).alias("opens"),
            (
                has_quote
                & line.rlike(rf"\A{_QUOTED_TAIL_PATTERN}{_REMAINING_CELLS_PATTERN}")
            ).alias("closes"),
        )
    )
    boundaries, chunk_start, in_quotes = [], 0, False
    for split_start, *transitions in sorted(
        _compute_quote_transitions(lines_df).collect()
    ):
        first_record_end, in_quotes = transitions[in_quotes]
        boundaries.append((split_start, first_record_end, chunk_start))
        chunk_start = chunk_start if first_record_end is None else split_start

    # Lines up to a split's first record boundary belong to the previous chunk.
    boundaries_df = spark.createDataFrame(
        boundaries, "split bigint, first_end bigint, open_piece bigint"
    )
    chunked_df = lines_df.join(broadcast(boundaries_df), "split").selectExpr(
        "IF(serial > first_end, split, open_piece) AS piece", "split", "serial", "value"
    )
    # Readers detect line endings from the first one, which must be outside quotes, so later chunks start with a blank line.
    later_boundaries = boundaries_df.filter("split > 0 AND first_end IS NOT NULL")
    blank_lines = later_boundaries.select(
        "split", "split", lit(-1), lit(line_separator[:-1])
    )
    output_dir = create_scratch_dir(spark, "csv-pieces")
    sorted_df = (
        chunked_df.union(blank_lines)
        .repartition(len(boundaries), "piece")
        .sortWithinPartitions("piece", "split", "serial")
    )
    writer = (
        sorted_df.select("piece", "value")
        .write.partitionBy("piece")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(output_dir, compression="none", lineSep=separator_char)
    partition_dirs = (
        name for name in child_names(spark, output_dir) if name.startswith("piece=")
    )
    return sorted(
        CsvChunk(int(name.removeprefix("piece=")), f"{output_dir}/{name}")
        for name in partition_dirs
    )


def _compute_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute each split's first record boundary and final quote state, starting outside and then inside quotes.

    A line with both ``opens`` and ``closes`` toggles the state. A line with only one of them sets it.
    """
    running_window = (
        Window.partitionBy("split")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_toggle_counts = lines_df.withColumn(
        "flips", F.sum(expr("int(opens AND closes)")).over(running_window)
    )
    base_state = last(
        expr("IF(opens != closes, int(opens) - flips, NULL)"), ignorenulls=True
    ).over(running_window)
    state_exprs = (
        f"pmod(coalesce(last_set, {initial_state}) + flips, 2) = 1"
        for initial_state in (0, 1)
    )
    transitions = (
        expr(f"struct(min(IF({state}, NULL, serial)), max_by({state}, serial))")
        for state in state_exprs
    )
    return (
        with_toggle_counts.withColumn("last_set", base_state)
        .groupBy("split")
        .agg(*transitions)
    )
