"""A persisted conversion matrix that is updated incrementally, without reprocessing earlier carts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.plans.cohorts.conversion import (
    Cohorts,
    merge_purchase_aggregates,
    deduplicate_paid_carts,
    aggregate_monthly_purchases,
)
from tablecraft.sources.editions import Editions

SCHEMA = """
    reg_month date, purch_month date, users bigint, carts bigint, late_carts bigint,
    last_load_month date, convers double"""
_MATRIX_TABLE = "matrix"
_LATEST_CARTS_TABLE = "newest_carts"
_LOAD_NAME_FORMAT = "through-%Y%m%dT%H%M%S.%f"


class CohortMatrixStore:
    """Stores one matrix version per load, so an interrupted merge leaves the previous version intact."""

    def __init__(self, output: Editions, cohorts: Cohorts):
        self.editions = output
        self.cohorts = cohorts

    def read(self) -> DataFrame:
        """Return the current matrix, which is empty before the first load."""
        return self.editions.read_table(_MATRIX_TABLE, SCHEMA)

    def merge(self, load_name: str, purchases: DataFrame) -> None:
        """Merge a load's ``aggregate_monthly_purchases`` output into the matrix, with no cutoff for late data.

        Loads must contain disjoint sets of carts. Merging the same ``load_name`` again is a no-op.
        """
        if not self.editions.has(load_name):
            merged = self._with_added(purchases)
            with self.editions.publish(load_name) as version:
                version.write_table(_MATRIX_TABLE, merged)

    def catch_up(self, carts: DataFrame) -> None:
        """Merge the carts appended to the export since the last refresh.

        Duplicates of a cart share the same ``loaded_at``, so it serves as the high watermark between loads.
        New carts may still arrive exactly at the watermark, so the ids already merged at that timestamp are
        stored with the matrix. The first run starts by backfilling the history before the latest month.
        """
        max_loaded_at = carts.agg(F.max("loaded_at")).first()[0]
        if max_loaded_at is None:
            return
        if self.editions.current() is None:
            self._merge_through(
                datetime(max_loaded_at.year, max_loaded_at.month, 1)
                - timedelta(microseconds=1),
                carts,
            )
        watermark = datetime.strptime(self.editions.current().label, _LOAD_NAME_FORMAT)
        unmerged_at_watermark = carts.filter(
            _loaded_at_filter_sql("=", watermark)
        ).join(self._newest_carts(), "id", "left_anti")
        if max_loaded_at > watermark or not unmerged_at_watermark.isEmpty():
            new_carts = carts.filter(_loaded_at_filter_sql(">", watermark))
            self._merge_through(
                max_loaded_at, new_carts.unionByName(unmerged_at_watermark)
            )

    def _merge_through(self, watermark: datetime, unmerged_carts: DataFrame) -> None:
        batch = unmerged_carts.filter(_loaded_at_filter_sql("<=", watermark))
        merged = self._with_added(
            aggregate_monthly_purchases(deduplicate_paid_carts(batch))
        )
        seen_carts = self._newest_carts().union(batch.select("id", "loaded_at"))
        with self.editions.publish(watermark.strftime(_LOAD_NAME_FORMAT)) as version:
            version.write_tables(
                {
                    _MATRIX_TABLE: merged,
                    _LATEST_CARTS_TABLE: seen_carts.filter(
                        _loaded_at_filter_sql("=", watermark)
                    ).distinct(),
                }
            )

    def _newest_carts(self) -> DataFrame:
        return self.editions.read_table(
            _LATEST_CARTS_TABLE, "id bigint, loaded_at timestamp_ntz"
        )

    def _with_added(self, purchases: DataFrame) -> DataFrame:
        existing = self.read()
        incoming = self.cohorts.cells(purchases)
        cells = merge_purchase_aggregates(
            existing.select(*incoming.columns).unionByName(incoming),
            ["reg_month", "purch_month"],
        )
        return self.cohorts.with_conversion(cells).select(*existing.columns)


def _loaded_at_filter_sql(operator: str, timestamp: datetime) -> str:
    return f"loaded_at {operator} TIMESTAMP_NTZ '{timestamp}'"
