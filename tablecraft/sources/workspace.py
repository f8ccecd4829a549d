"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablecraft.sources.files import create_temp_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablecraft-")
    if (
        checkpoint_dir is None
        or urlparse(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path on shared storage."""
    return f"{get_shared_dir(spark).rstrip('/')}/tablecraft/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a path inside a new ``make_unique_path`` directory that is deleted when the application exits."""
    scratch_dir = make_unique_path(spark, prefix)
    create_temp_dir(spark, scratch_dir)
    return f"{scratch_dir}/contents"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect global aggregates in the same pass."""
    return store_with_metrics(materialize, df, aggregates)


def store_with_metrics(
    write_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` with ``write_fn`` and return its result and the global aggregates observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return write_fn(df.observe(observation, *metric_exprs)), observation.get


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that later reads of a wide table can prune columns."""
    return write_table(df, create_scratch_dir(df.sparkSession, "staged"))
