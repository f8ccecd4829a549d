"""Crawl planning and coverage checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    translate,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tablecraft.functions.columns import replace_aliases
from tablecraft.functions.json_fields import (
    extract_json_path,
    cast_variant,
    with_parsed_json,
)
from tablecraft.operators.aggregates import with_global_aggregates
from tablecraft.plans.listings.offers import parse_listings

MIN_BRAND_LISTINGS = 300
DOMESTIC_VENDOR = "DOMESTIC"


def compute_crawl_coverage(pages_df: DataFrame) -> DataFrame:
    """Count stored pages, unreadable pages, and received versus site-reported offers per requested brand.

    For offer counts, pages fetched more than once are deduplicated to the latest readable fetch.
    """
    parsed_df = (
        with_parsed_json(pages_df, "body_json", "page")
        .withColumns(
            {
                "received": array_size(
                    extract_json_path("page", "offers", "array<boolean>")
                ),
                "announced": extract_json_path("page", "pagination.total_offers_count"),
            }
        )
        .withColumn("announced", cast_variant("announced", "bigint"))
    )
    fetch_order = when(col("received").isNotNull(), struct("fetched_at", "page_id"))
    page_stats_df = parsed_df.groupBy("mark_code", "search_id", "page_no").agg(
        count("*").alias("stored_pages"),
        count_if(col("received").isNull()).alias("bad_pages"),
        max_by(struct("received", "announced"), fetch_order).alias("kept"),
    )
    page_counts = [F.sum(name).alias(name) for name in ("stored_pages", "bad_pages")]
    search_stats_df = page_stats_df.groupBy("mark_code", "search_id").agg(
        *page_counts,
        F.sum("kept.received").alias("received"),
        F.max("kept.announced").alias("announced")
    )
    offer_counts = [
        zeroifnull(F.sum(name)).alias(name) for name in ("received", "announced")
    ]
    return (
        search_stats_df.groupBy("mark_code")
        .agg(count("*").alias("searches"), *page_counts, *offer_counts)
        .withColumn("coverage", try_divide("received", "announced"))
    )


def build_brand_catalog(
    pages_df: DataFrame,
    min_listings: int = MIN_BRAND_LISTINGS,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count listings per brand, and flag foreign brands with at least ``min_listings`` as ``kept`` for modelling.

    Display names are normalized to codes such as ``GRAND_MOTOR``; ``aliases`` overrides codes that do not
    follow this convention. ``kept_listings`` is the expected row count for a crawl of the flagged brands.
    """
    brand_code = replace_aliases(
        translate(upper("brand_name"), " -", "__"), aliases or {}
    )
    is_domestic = col("vendor").eqNullSafe(DOMESTIC_VENDOR)
    brands_df = (
        parse_listings(pages_df, ["brand_name", "vendor"])
        .filter("brand_name IS NOT NULL")
        .groupBy(brand_code.alias("brand"))
        .agg(count("*").alias("listings"), bool_or(is_domestic).alias("is_domestic"))
        .withColumn("kept", (col("listings") >= min_listings) & ~col("is_domestic"))
    )
    return with_global_aggregates(
        brands_df, kept_listings=expr("sum(IF(kept, listings, 0))")
    )
