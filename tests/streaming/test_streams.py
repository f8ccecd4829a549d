from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tablecraft.plans.cars.jobs import car_price_score_stream
from tablecraft.plans.cohorts.jobs import cohort_matrix_stream
from tablecraft.plans.cohorts.sql import COHORT_MATRIX
from tablecraft.plans.cohorts.stored_matrix import CohortMatrixStore
from tablecraft.plans.listings.jobs import listing_ingest_stream
from tablecraft.plans.listings.offers import (
    LISTING_COLUMNS,
    UNREADABLE_PAGE,
    filter_by_kind,
)
from tablecraft.plans.listings.sql import LISTINGS_WITH_FETCH_TIMES
from tablecraft.sources.tables import SCHEMAS
from tests.awkward_tables import CARTS, OFFER_PAGES, TABLES, UNPARSEABLE_BODIES
from tests.support import make_arrow_table, assert_matches_sql


class FileStreamSource:
    """The edge-case tables, with one table set up as a streaming source directory."""

    def __init__(self, root: Path, stream_table: str):
        self.data_dir = str(root / "tables")
        self.output_dir = str(root / "output")
        self._folder = root / "tables" / f"{stream_table}.parquet"
        self._schema = SCHEMAS[stream_table]
        self._folder.mkdir(parents=True)
        for name in TABLES.keys() - {stream_table}:
            pq.write_table(
                make_arrow_table(TABLES[name], SCHEMAS[name]),
                f"{self.data_dir}/{name}.parquet",
            )

    def deliver(self, *batches: list) -> None:
        for rows in batches:
            file_count = len(list(self._folder.iterdir()))
            pq.write_table(
                make_arrow_table(rows, self._schema),
                self._folder / f"part-{file_count}.parquet",
            )

    def forget_last_commit(self, output_name: str) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.output_dir, output_name, "progress", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_carts_are_counted_exactly_once_across_batches_and_crash_recovery(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(tmp_path, "carts")
    source.deliver(CARTS[7:], CARTS[1:9])
    original_merge = CohortMatrixStore.merge

    def merge_then_crash(store, load_name, purchases_df):
        original_merge(store, load_name, purchases_df)
        if load_name == "batch-1":
            raise OSError("the application was killed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CohortMatrixStore, "merge", merge_then_crash)
        cohort_matrix_stream(
            spark, source.data_dir, source.output_dir, files_per_batch=1
        )

    source.deliver(CARTS[:4])
    resumed_df = cohort_matrix_stream(
        spark, source.data_dir, source.output_dir, files_per_batch=1
    )
    assert_matches_sql(resumed_df, source.data_dir, COHORT_MATRIX)


def test_pages_are_flattened_exactly_once_across_restarts(spark, tmp_path):
    source = FileStreamSource(tmp_path, "offer_pages")
    source.deliver(OFFER_PAGES[8:], OFFER_PAGES[2:8])
    listing_ingest_stream(spark, source.data_dir, source.output_dir, files_per_batch=1)
    source.forget_last_commit("streamed_listings")

    source.deliver(OFFER_PAGES[:2])
    resumed_df = listing_ingest_stream(spark, source.data_dir, source.output_dir)
    assert_matches_sql(resumed_df, source.data_dir, LISTINGS_WITH_FETCH_TIMES)
    stored_df = spark.read.parquet(f"{source.output_dir}/streamed_listings/rows")
    assert set(LISTING_COLUMNS) < set(stored_df.columns)
    assert filter_by_kind(UNREADABLE_PAGE, stored_df).count() == len(UNPARSEABLE_BODIES)
