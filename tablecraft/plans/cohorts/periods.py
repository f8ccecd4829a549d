"""Cohort conversion by purchase period, computed from a shop's catalog tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, when

from tablecraft.plans.cohorts.conversion import (
    Cohorts,
    deduplicate_paid_carts,
    aggregate_monthly_purchases,
)
from tablecraft.plans.cohorts.segmentation import segment_users
from tablecraft.session import run_concurrently
from tablecraft.sources.tables import read_table
from tablecraft.sources.warehouse import (
    MonthlyPartitioning,
    Period,
    read_months,
    read_catalog_table,
    store_table,
)

USER_TABLES = ("shop_users", "addresses", "geo_places", "ip_ranges")
MONTH_COLUMN = "purchase_month"


@dataclass(frozen=True)
class ShopTables:
    """Qualified table ``names`` for ``USER_TABLES`` and for ``carts``, which may be partitioned by ``month_column``."""

    spark: SparkSession
    names: Mapping[str, str]
    month_column: str = MONTH_COLUMN

    def __post_init__(self):
        if missing := [
            table for table in (*USER_TABLES, "carts") if table not in self.names
        ]:
            raise ValueError(f"no table is named for {', '.join(missing)}")

    @classmethod
    def store(cls, spark: SparkSession, data_dir: str, database: str) -> "ShopTables":
        """Copy all input rows unchanged into new tables in an existing ``database``."""
        qualified_names = {
            table: f"{database}.{table}" for table in (*USER_TABLES, "carts")
        }
        partitioning = {"carts": MonthlyPartitioning("purchased_at", MONTH_COLUMN)}
        copy_tasks = [
            partial(
                store_table,
                read_table(spark, data_dir, table),
                qualified_name,
                partitioning.get(table),
            )
            for table, qualified_name in qualified_names.items()
        ]
        run_concurrently(spark, copy_tasks)
        return cls(spark, qualified_names)

    def conversion_by_period(self, periods: Mapping[str, Period]) -> DataFrame:
        """Return ``carts``, ``users`` and conversion for each home-market cohort and named period.

        Carts are scanned once and aggregated by month, regardless of the number of periods or their overlap.
        """
        users = segment_users(
            *(
                read_catalog_table(self.spark, self.names[table], table)
                for table in USER_TABLES
            )
        )
        partitioning = MonthlyPartitioning("purchased_at", self.month_column)
        carts = read_months(
            self.spark, self.names["carts"], "carts", partitioning, periods.values()
        )
        cohorts = Cohorts(users.filter("is_home"))
        period_labels = [
            when(period.holds("purch_month"), name) for name, period in periods.items()
        ]
        totals = (
            cohorts.cells(aggregate_monthly_purchases(deduplicate_paid_carts(carts)))
            .withColumn(
                "period_name",
                explode(array_compact(array(*period_labels).cast("array<string>"))),
            )
            .groupBy("period_name", "reg_month")
            .agg(F.sum("carts").alias("carts"))
        )
        return cohorts.with_conversion(totals).select(
            "period_name", "reg_month", "users", "carts", "convers"
        )
