"""Schemas and readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tablecraft.functions.columns import nested_literal

# The first column of each table is its row key or the key of its parent entity.
SCHEMAS = {
    "shop_users": "id bigint, phone string, last_sign_in_ip string, created_at timestamp_ntz",
    "addresses": "addressable_id bigint, city_id bigint",
    "geo_places": "id bigint, place_kind string, parent_id bigint, country_code string, place_name string",
    "ip_ranges": "ip_from bigint, ip_to bigint, country_code string",
    "carts": """
        id bigint, user_id bigint, cart_state string, purchased_at timestamp_ntz, loaded_at timestamp_ntz""",
    "movies": """
        row_id bigint, imdb_id string, original_title string, budget bigint, revenue bigint, runtime int,
        actors string, director string, genres string, production_companies string, overview string,
        release_date string, release_year int, vote_average double, vote_count bigint""",
    "restaurants": """
        row_id bigint, restaurant_id string, id_ta string, city string, cuisine_style string,
        ranking double, price_range string, review_count int, reviews string, rating double, is_train int""",
    "gazetteer": """
        row_id bigint, city_ascii string, capital string, population double, country string,
        tourists double, local_cuisines array<string>""",
    "lexicon_lines": "line_id bigint, list_name string, line_text string",
    "credit_applications": """
        client_id bigint, app_date date, education int, age int, income bigint, balance double,
        bureau_score double, bureau_requests int, declined_count int, has_car int, has_passport int,
        steady_job int, home_type string, work_type string, region_name string, form_version int,
        defaulted int, is_train int""",
    "offer_pages": """
        page_id bigint, search_id bigint, mark_code string, model_code string, page_no int,
        fetched_at timestamp_ntz, body_json string""",
    "cars_to_score": """
        sell_id bigint, body_type string, brand string, car_url string, color string, description string,
        engine_displacement string, engine_power string, equipment_dict string, fuel_type string,
        mileage bigint, model_date int, model_name string, trim_name string, number_of_doors int,
        parsing_unixtime bigint, price_currency string, production_date int, vehicle_transmission string,
        vendor string, owners string, ownership string, title_doc string, drive string, wheel string,
        car_condition string, customs string""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with expensive per-row work: a table with fewer partitions than half the cores
    is then repartitioned across all cores. A table with enough parallelism is never shuffled.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 2 < parallelism:
            return df.repartition(parallelism, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as labels or settings, from literals without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
