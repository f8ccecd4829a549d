"""Listing jobs that read the ``offer_pages`` table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from tablecraft.plans.listings import crawl
from tablecraft.plans.listings.current_offers import CurrentOffersStore
from tablecraft.plans.listings.offers import (
    KIND,
    LISTING,
    UNREADABLE_PAGE,
    parse_listings_with_rejects,
    filter_by_kind,
)
from tablecraft.sources.editions import Editions, resolve_output_dir, publish
from tablecraft.sources.tables import read_table, stream_table
from tablecraft.streaming.listings import start_listings_stream, build_sink_rows


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_pages", spread=True)


def listing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all stored pages into the 33-column listing table and export it as CSV.

    The IDs of unreadable pages are written to a separate partition, and both row counts are reported.
    A rerun replaces the output. Returns the listings as read back from the CSV.
    """
    observation = Observation()
    row_counts = [
        count_if(col(KIND) == kind).alias(f"{kind}s")
        for kind in (LISTING, UNREADABLE_PAGE)
    ]
    parsed_df = parse_listings_with_rejects(_read_pages(spark, data_dir)).observe(
        observation, *row_counts
    )
    with publish(spark, output_dir, "listings") as version:
        version.write_csv("rows", parsed_df, partition_by=[KIND])
        version.write_report("rows_written", observation.get)
    return filter_by_kind(LISTING, version.read_csv("rows", parsed_df.schema))


def listing_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append listings from new page files to a table, then return its main columns.

    The stream processes all available files and stops. A rerun with the same ``output_dir`` resumes from the checkpoint.
    """
    stream_dir = resolve_output_dir(spark, output_dir, "streamed_listings")
    pages_df = stream_table(spark, data_dir, "offer_pages", files_per_batch)
    start_listings_stream(
        pages_df, f"{stream_dir}/rows", f"{stream_dir}/progress"
    ).awaitTermination()
    sink_df = spark.read.schema(build_sink_rows(pages_df).schema).parquet(
        f"{stream_dir}/rows"
    )
    detail_columns = [
        "brand",
        "model_name",
        "trim_name",
        "color",
        "production_date",
        "mileage",
        "hidden",
        "price",
    ]
    return filter_by_kind(LISTING, sink_df).select(
        "page_id", "offer_pos", "fetched_at", *detail_columns
    )


def listing_latest_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert offers into the current offers table, splitting the pages into ``batches`` ranges of ``page_id``."""
    store = CurrentOffersStore(Editions(spark, output_dir, "current_offers"))
    store.catch_up(_read_pages(spark, data_dir), batches)
    return store.read()


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of crawled offers with the total reported by the site for each brand."""
    return crawl.compute_crawl_coverage(_read_pages(spark, data_dir))


def car_brand_catalog(
    spark: SparkSession, data_dir: str, min_listings: int = crawl.MIN_BRAND_LISTINGS
) -> DataFrame:
    """List all brands, and flag foreign brands with at least ``min_listings`` listings for crawling."""
    return crawl.build_brand_catalog(_read_pages(spark, data_dir), min_listings)
