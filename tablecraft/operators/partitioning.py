"""Skew-aware repartitioning by key before rows are exploded, to avoid shuffling the larger output."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tablecraft.functions.columns import column
from tablecraft.operators.joins import Keys, normalize_keys
from tablecraft.session import get_conf_bytes

# Estimated size of a row with a few string and numeric columns. Only affects the task count.
ROW_BYTES = 64
# Sketch counters per task. Keeps the error in a key's count below a fifth of the average rows per task.
COUNTERS_PER_TASK = 16
# Upper limit supported by ``approx_top_k``.
_MAX_COUNTERS = 1_000_000


@dataclass(frozen=True)
class KeySpread:
    """A partitioning plan: the partition ``keys``, the number of ``tasks`` and the ``is_hot`` key predicate.

    A key is hot if its row count exceeds the average per task, so there are at most ``tasks`` hot
    keys. Null is treated as a regular key.
    """

    keys: list[Column]
    tasks: int
    is_hot: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Keys, growth: Column) -> "KeySpread":
        """Build a plan for ``df``, where each row expands to ``growth`` rows, in one pass that shuffles only a sketch.

        Spark would derive the task count from the input size. This applies the same settings to the expanded
        size, then doubles the count because each task holds both the partial and the final aggregate.
        """
        spark, keys = df.sparkSession, [column(key) for key in normalize_keys(keys)]
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_counters = min(2 * shuffle_partitions * COUNTERS_PER_TASK, _MAX_COUNTERS)
        key_hash = xxhash64(*keys)
        row_count, expanded_count, top_keys = (
            df.select(key_hash.alias("key"), growth.alias("growth"))
            .selectExpr(
                "count(*)",
                "zeroifnull(sum(growth))",
                f"approx_top_k(key, {num_counters}, {num_counters})",
            )
            .first()
        )
        target_partitions = math.ceil(
            expanded_count
            * ROW_BYTES
            / get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        )
        num_tasks = 2 * min(
            max(target_partitions, spark.sparkContext.defaultParallelism),
            shuffle_partitions,
        )
        hot_hashes = sorted(
            key for key, count in top_keys[:num_tasks] if count * num_tasks > row_count
        )
        return cls(keys, num_tasks, key_hash.isin(hot_hashes))

    def aggregate(
        self, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the same result as ``aggregate_fn(df)``, handling hot keys separately.

        ``aggregate_fn`` must expand each row and group by the partition keys plus additional columns.
        Rows with non-hot keys are repartitioned first, then expanded and aggregated within their partition.
        Rows with hot keys are expanded and partially aggregated map-side to avoid overloading one task.
        """
        repartitioned_df = df.filter(~self.is_hot).repartition(self.tasks, *self.keys)
        return aggregate_fn(repartitioned_df).unionByName(
            aggregate_fn(df.filter(self.is_hot))
        )
