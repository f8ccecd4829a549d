"""Making several passes over a corpus without ever shuffling its text.

The documents are stored once, in blocks that each fit a task. A pass sends small questions from each
block to whichever tasks can answer them for the whole corpus, and the next pass meets the answers
where the block lies.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablecraft.functions.columns import column
from tablecraft.llm.scratch import Scratch
from tablecraft.session import get_conf_bytes

# Every block writes to every shard, so smaller blocks are used only to keep all cores busy.
BLOCK_BYTES = 8 << 20
MIN_BLOCK_BYTES = 1 << 16
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Blocks:
    """Documents bucketed by ``block``, with a unique ``row`` id, ``text``, and the other columns in ``rest``."""

    table: DataFrame
    count: int
    names: Sequence[str]

    @classmethod
    def of(cls, docs: DataFrame, scratch: Scratch) -> "Blocks":
        """Split each partition into blocks of ``BLOCK_BYTES``, or of the session's advisory partition size if larger.

        Rows are assigned by position rather than content, so duplicates cannot skew block sizes.
        """
        spark = docs.sparkSession
        row_bytes = zeroifnull(octet_length("text")) + _BYTES_PER_ROW
        sizes_df = docs.select(
            spark_partition_id().alias("part"), row_bytes.alias("bytes")
        )
        sizes_df = sizes_df.groupBy("part").agg(F.sum("bytes").alias("bytes"))
        total_bytes, max_partition_bytes = (
            size or 1 for size in sizes_df.agg(F.sum("bytes"), F.max("bytes")).first()
        )
        bytes_per_core = max(
            total_bytes // spark.sparkContext.defaultParallelism, MIN_BLOCK_BYTES
        )
        advisory_bytes = get_conf_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        block_bytes = min(max(advisory_bytes, BLOCK_BYTES), bytes_per_core)
        blocks_per_partition = max(round(max_partition_bytes / block_bytes), 1)
        num_blocks = math.ceil(total_bytes / block_bytes)

        other_cols = [
            column(name).alias(f"c{i}")
            for i, name in enumerate(docs.columns)
            if name != "text"
        ]
        indexed_df = docs.select(
            monotonically_increasing_id().alias("row"),
            "text",
            struct(*other_cols or [lit(0)]).alias("rest"),
        )
        block_id = spark_partition_id().cast("long") * blocks_per_partition + pmod(
            xxhash64("row"), lit(blocks_per_partition)
        )
        num_buckets = min(
            num_blocks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        return cls(
            scratch.store_bucketed(
                indexed_df.withColumn("block", block_id), "block", num_buckets
            ),
            num_blocks,
            docs.columns,
        )

    def ask(
        self,
        build_requests: Callable[[pa.ChunkedArray], dict[int, bytes]],
        build_responses: Callable,
    ) -> DataFrame:
        """Send requests from each block to shards and return the responses as ``block``, ``shard``, ``answer`` rows.

        ``build_requests`` maps a block's texts to one serialized request per target shard. ``build_responses``
        takes all requests received by a shard and returns one response per request, in the same order.
        """

        def map_block(key: tuple, rows: pa.Table) -> pa.Table:
            requests = build_requests(rows["text"])
            return pa.table(
                {
                    "block": pa.repeat(key[0], len(requests)),
                    "shard": pa.array(requests.keys(), pa.int64()),
                    "question": pa.array(requests.values(), pa.binary()),
                }
            )

        def reduce_shard(requests: pa.Table) -> pa.Table:
            responses = pa.array(
                build_responses(requests["question"].to_pylist()), pa.binary()
            )
            return requests.select(["block", "shard"]).append_column(
                "answer", responses
            )

        texts_by_block = self.table.select("block", "text").groupBy("block")
        requests_df = texts_by_block.applyInArrow(
            map_block, "block bigint, shard bigint, question binary"
        )
        return requests_df.groupBy("shard").applyInArrow(
            reduce_shard, "block bigint, shard bigint, answer binary"
        )

    def meet(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the ``block`` and ``text`` columns with ``messages_df`` by block and apply ``func`` to each group."""
        texts_by_block = self.table.select("block", "text").groupBy("block")
        return texts_by_block.cogroup(messages_df.groupBy("block")).applyInArrow(
            func, schema
        )

    def annotate(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.ChunkedArray, pa.Table], pa.Array],
        data_type: str,
        keep_text: bool = False,
    ) -> DataFrame:
        """Like ``meet``, but ``func`` returns one value per text, appended to the stored columns as ``result``."""
        output_cols = [
            name for name in self.table.columns if keep_text or name != "text"
        ]

        def with_result(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return rows.select(output_cols).append_column(
                "result", func(rows["text"], block_messages)
            )

        schema = StructType(
            [
                *self.table.select(output_cols).schema,
                *StructType.fromDDL(f"result {data_type}"),
            ]
        )
        return (
            self.table.groupBy("block")
            .cogroup(messages_df.groupBy("block"))
            .applyInArrow(with_result, schema)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti-join the documents with ``excluded_df`` on ``block`` and ``row``, returning the original columns."""

        def drop_excluded(rows: pa.Table, excluded_rows: pa.Table) -> pa.Table:
            return rows.filter(
                pc.invert(pc.is_in(rows["row"], excluded_rows["row"].combine_chunks()))
            )

        cogrouped = self.table.groupBy("block").cogroup(excluded_df.groupBy("block"))
        return cogrouped.applyInArrow(drop_excluded, self.table.schema).select(
            self.originals()
        )

    def original(self, name: str) -> Column:
        """Return an expression that selects an original input column from the output of ``annotate``."""
        return col("text" if name == "text" else f"rest.c{self.names.index(name)}")

    def originals(self, *exclude: str) -> list[Column]:
        """Return all input columns not in ``exclude``, aliased to their original names."""
        excluded_names = {name.lower() for name in exclude}
        return [
            self.original(name).alias(name)
            for name in self.names
            if name.lower() not in excluded_names
        ]
