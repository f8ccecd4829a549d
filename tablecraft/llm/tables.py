"""Helpers for reading corpus tables, locating tokenizer files, and updating and sampling DataFrames."""

import os
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, pmod, xxhash64

from tablecraft.session import get_conf_bytes

DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` from ``<data_dir>/<table_name>.parquet``.

    If the table fits in one input split and has too few files to use the available cores, it is
    repartitioned by the first requested column. Larger tables keep their input partitioning.
    """
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if (
        size_bytes <= get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        and len(df.inputFiles()) * 2 < num_cores
    ):
        df = df.repartition(num_cores, columns[0])
    return df.select(*columns)


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default model under ``$TOKENIZER_DIR``."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Replace ``text`` where ``edited_text`` is not null, and update the integer ``n_chars`` column if present."""
    updates = {"text": coalesce(edited_text, "text")}
    if (length_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        updates["n_chars"] = coalesce(length(edited_text).cast(length_type), "n_chars")
    return docs.withColumns(updates)


def sample_by_hash(
    df: DataFrame, row_count: int, sample_size: int, *keys: Column | str
) -> DataFrame:
    """Deterministically sample ``sample_size`` of the ``row_count`` rows, or return all rows if there are fewer.

    Most rows are filtered out map-side; otherwise every partition would send ``sample_size`` rows to one task.
    """
    key_hash = xxhash64(*keys)
    return (
        df.filter(pmod(key_hash, lit(max(row_count, 1))) < 2 * sample_size + 50)
        .orderBy(key_hash)
        .limit(sample_size)
    )
