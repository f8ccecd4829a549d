"""Build the listings table from a stream of stored offer pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.listings.offers import KIND, parse_listings_with_rejects
from tablecraft.streaming.sinks import append_to_table


def start_listings_stream(
    pages_df: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends parsed listings to a table, with unparseable pages in a separate partition.

    Both go through one sink, so each page is parsed once and committed once. The query is stateless.
    """
    return append_to_table(
        build_sink_rows(pages_df),
        table_dir,
        checkpoint_dir,
        interval,
        partition_by=[KIND],
    )


def build_sink_rows(pages_df: DataFrame) -> DataFrame:
    """Build the rows that ``start_listings_stream`` writes: all listing columns plus the fetch timestamp."""
    return parse_listings_with_rejects(pages_df, page_columns=["page_id", "fetched_at"])
