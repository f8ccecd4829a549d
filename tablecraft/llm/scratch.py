"""Scratch storage for corpus-sized intermediate tables, which should free shared storage as early as possible."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import settings
from tablecraft.sources.files import temporary_folder
from tablecraft.sources.workspace import make_unique_path, create_scratch_dir

# Config key for the database in which bucketed tables are temporarily registered. Defaults to the current database.
DATABASE_SETTING = "spark.tablecraft.scratchDatabase"

_SCOPED_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_MATERIALIZE_SETTINGS = {
    # Split skewed keys across tasks when joining materialized tables, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class Scratch:
    """A new folder under ``spark.checkpoint.dir``. Tables stored in it outlive any executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def lasting(cls, spark: SparkSession) -> "Scratch":
        """Get scratch space to back a returned DataFrame, retained until the application or a ``limit`` block ends."""
        return cls(spark, _SCOPED_FOLDER.get() or create_scratch_dir(spark, "corpus"))

    @classmethod
    @contextmanager
    def limit(cls, spark: SparkSession) -> Iterator[None]:
        """On exit, delete all ``lasting`` tables that this thread stored inside the ``with`` block."""
        with cls.passing(spark) as scratch:
            token = _SCOPED_FOLDER.set(scratch.folder)
            try:
                yield
            finally:
                _SCOPED_FOLDER.reset(token)

    @classmethod
    @contextmanager
    def passing(cls, spark: SparkSession) -> Iterator["Scratch"]:
        """Yield scratch space that is deleted on exit. Its tables must not be read after the ``with`` block."""
        with temporary_folder(spark, make_unique_path(spark, "corpus")) as folder:
            yield cls(spark, folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with settings(self.spark, _MATERIALIZE_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``, so aggregations and joins on that key do not shuffle it.

        Bucketing requires a catalog table, so one is registered temporarily. The table is external,
        so the returned DataFrame can still read its files after it is dropped.
        """
        table_name = f"tablecraft_{uuid.uuid4().hex}"
        qualified_name = ".".join(
            filter(None, [self.spark.conf.get(DATABASE_SETTING, None), table_name])
        )
        path = f"{self.folder}/{table_name}"
        df.write.bucketBy(num_buckets, key).saveAsTable(
            qualified_name, "parquet", path=path, compression="zstd"
        )
        try:
            return self.spark.table(qualified_name)
        finally:
            self.spark.sql(f"DROP TABLE {qualified_name}")
