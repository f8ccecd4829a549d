"""Read and write input tables in the session catalog, optionally partitioned by month."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.functions.dates import month_start
from tablecraft.sources.tables import SCHEMAS


class Period(NamedTuple):
    """An inclusive range of months. ``first`` and ``last`` are month start dates; ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def parse(cls, bounds: Sequence[str | None]) -> "Period":
        """Parse a start and end month such as ``["2018-01", "2018-06"]``."""
        first, last = (
            month and datetime.strptime(month, "%Y-%m").date() for month in bounds
        )
        if first and last and first > last:
            raise ValueError(
                f"the period from {first:%Y-%m} to {last:%Y-%m} ends before it begins"
            )
        return cls(first, last)

    def holds(self, month: ColumnLike) -> Column:
        """Return a predicate for whether a month start date is within the period. Nulls evaluate to false."""
        in_period = column(month).isNotNull()
        if self.first:
            in_period &= column(month) >= self.first
        if self.last:
            in_period &= column(month) <= self.last
        return in_period


class MonthlyPartitioning(NamedTuple):
    """A partition spec in which the ``partition`` column holds the month of the ``time`` column.

    The month may be a date or a string such as ``2018-03``. Pruning also works for daily partitions.
    """

    time: str
    partition: str


def store_table(
    df: DataFrame, name: str, monthly: MonthlyPartitioning | None = None
) -> None:
    """Save all rows to a new catalog table. Fails if the table already exists.

    Rows with a null timestamp get their own partition. Spark splits a large month across several tasks.
    """
    if monthly is None:
        df.write.saveAsTable(name)
    else:
        with_month_df = df.withColumn(monthly.partition, month_start(monthly.time))
        with_month_df.hint("rebalance", monthly.partition).write.partitionBy(
            monthly.partition
        ).saveAsTable(name)


def read_catalog_table(spark: SparkSession, name: str, schema_key: str) -> DataFrame:
    """Read a catalog table or view and cast it to the input schema ``SCHEMAS[schema_key]``."""
    return _cast_to_schema(spark.table(name), schema_key)


def read_months(
    spark: SparkSession,
    name: str,
    schema_key: str,
    monthly: MonthlyPartitioning,
    periods: Iterable[Period],
) -> DataFrame:
    """Like ``read_catalog_table``, but keep only rows in any of ``periods``, pruning partitions if there are any."""
    df, periods = spark.table(name), list(periods)
    existing_cols = {col_name.lower() for col_name in df.columns}
    for date_col in monthly:
        if date_col == monthly.time or date_col.lower() in existing_cols:
            df = df.filter(
                reduce(
                    or_,
                    (period.holds(month_start(date_col)) for period in periods),
                    lit(False),
                )
            )
    return _cast_to_schema(df, schema_key)


def _cast_to_schema(df: DataFrame, schema_key: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[schema_key])
    return df.select(
        *(column(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
