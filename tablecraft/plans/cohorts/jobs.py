"""Segment and cohort jobs over ``shop_users``, ``addresses``, ``geo_places``, ``ip_ranges`` and ``carts``."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.functions.columns import string_literal
from tablecraft.plans.cohorts import conversion, segmentation
from tablecraft.plans.cohorts.conversion import MATRIX_COLUMNS, MIN_COHORT_SIZE, Cohorts
from tablecraft.plans.cohorts.periods import MONTH_COLUMN, ShopTables
from tablecraft.plans.cohorts.stored_matrix import CohortMatrixStore
from tablecraft.sources.editions import Editions, resolve_output_dir, publish
from tablecraft.sources.tables import read_table, stream_table
from tablecraft.sources.warehouse import Period
from tablecraft.streaming.cohort_matrix import start_cohort_stream

PERIODS = {
    "2017": ("2017-01", "2017-12"),
    "2018": ("2018-01", "2018-12"),
    "all": (None, None),
}


def _load_segmented_users(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("shop_users", "addresses", "geo_places", "ip_ranges")
    )
    return segmentation.segment_users(*tables)


def _load_home_cohorts(spark: SparkSession, data_dir: str) -> Cohorts:
    return Cohorts(_load_segmented_users(spark, data_dir).filter("is_home"))


def _build_home_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_home_cohorts(spark, data_dir).matrix(
        read_table(spark, data_dir, "carts")
    )


def user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user is in the home market based on address, phone or last sign-in IP."""
    return _load_segmented_users(spark, data_dir).select(
        "user_id", *segmentation.SIGNALS, "is_home"
    )


def segment_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users matched by each home-market signal to show its coverage."""
    return segmentation.count_users_by_signal(_load_segmented_users(spark, data_dir))


def user_ip_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries whose IP ranges contain each user's last sign-in IP."""
    index = segmentation.build_country_index(read_table(spark, data_dir, "ip_ranges"))
    geolocated_users = segmentation.with_ip_countries(
        read_table(spark, data_dir, "shop_users"), index
    )
    return geolocated_users.select(
        col("id").alias("user_id"), "ip_number", "country_codes"
    )


def cohort_conversion(
    spark: SparkSession, data_dir: str, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Rank home-market cohorts by paid carts per registered user in the sign-up month."""
    return conversion.rank_by_first_month_conversion(
        _build_home_matrix(spark, data_dir), min_cohort_size
    )


def cohort_total_conversion(
    spark: SparkSession, data_dir: str, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Rank home-market cohorts by lifetime paid carts per registered user."""
    return conversion.rank_by_lifetime_conversion(
        _build_home_matrix(spark, data_dir), min_cohort_size
    )


def cohort_matrix_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export home-market conversion by sign-up and purchase month as CSV, in long and pivoted formats.

    A rerun replaces both files together. Returns the long format, read back from its CSV.
    """
    matrix = _build_home_matrix(spark, data_dir).select(*MATRIX_COLUMNS)
    with publish(spark, output_dir, "cohort_matrix") as version:
        version.write_csv("cells", matrix)
        version.write_csv(
            "pivot",
            conversion.pivot_conversion(version.read_csv("cells", matrix.schema)),
        )
    return version.read_csv("cells", matrix.schema)


def cohort_period_report(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    periods: Mapping[str, Sequence[str | None]] = PERIODS,
    tables: Mapping[str, str] | None = None,
    month_column: str = MONTH_COLUMN,
) -> DataFrame:
    """Report each home-market cohort's conversion per purchase period, reading from catalog tables.

    Each period is a (first month, last month) pair; either bound may be ``None``. ``tables`` maps the five
    inputs to qualified table names. If the carts table is partitioned by ``month_column``, partitions
    outside the requested periods are pruned. If ``tables`` is omitted, the inputs in ``data_dir`` are first
    written with that layout to a new database under ``output_dir``.
    """
    parsed_periods = {name: Period.parse(bounds) for name, bounds in periods.items()}
    if tables is not None:
        return ShopTables(spark, tables, month_column).conversion_by_period(
            parsed_periods
        )
    database = f"shop_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {string_literal(resolve_output_dir(spark, output_dir, database))}"
    )
    return ShopTables.store(spark, data_dir, database).conversion_by_period(
        parsed_periods
    )


def cohort_segment_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion of home-market users and all other users by sign-up and purchase month."""
    return conversion.compare_segments(
        _load_segmented_users(spark, data_dir), read_table(spark, data_dir, "carts")
    )


def cohort_year_over_year(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Compare conversion year over year for each monthly home-market cohort."""
    return conversion.compare_year_over_year(
        _load_home_cohorts(spark, data_dir), read_table(spark, data_dir, "carts"), year
    )


def cohort_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for each home-market cohort, by purchase month and overall."""
    return _load_home_cohorts(spark, data_dir).estimated_buyers(
        read_table(spark, data_dir, "carts")
    )


def cohort_matrix_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored home-market matrix with carts loaded since the last refresh.

    The first run backfills the history before the latest load month and then merges that month.
    Late-arriving carts update their original purchase months.
    """
    carts = read_table(spark, data_dir, "carts")
    store = CohortMatrixStore(
        Editions(spark, output_dir, "refreshed_cohort_matrix"),
        _load_home_cohorts(spark, data_dir),
    )
    store.catch_up(carts)
    return store.read()


def cohort_matrix_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored home-market matrix from the stream of cart files, then return it.

    Processes all available files and stops. A rerun with the same ``output_dir`` resumes from the checkpoint.
    """
    base_dir = resolve_output_dir(spark, output_dir, "streamed_cohort_matrix")
    store = CohortMatrixStore(
        Editions(spark, base_dir, "editions", sole_writer=True),
        _load_home_cohorts(spark, data_dir),
    )
    carts = stream_table(spark, data_dir, "carts", files_per_batch)
    start_cohort_stream(carts, store, f"{base_dir}/progress").awaitTermination()
    return store.read().select(*MATRIX_COLUMNS)
