"""Load, deduplicate and normalize the restaurant training and test files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tablecraft.functions.columns import replace_aliases
from tablecraft.functions.lists import parse_list_string
from tablecraft.operators.cleaning import (
    deduplicate_by_key,
    normalize_missing,
    union_train_and_test,
)
from tablecraft.sources.csv_files import CsvLayout, import_csv
from tablecraft.sources.files import Locations
from tablecraft.sources.tables import SCHEMAS

# City names that the gazetteer spells differently.
CITY_ALIASES = {"Oporto": "Porto"}


def read_restaurant_files(
    spark: SparkSession,
    train_paths: Locations,
    test_paths: Locations,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Union the training and test files, flagged by ``is_train``. The test file has no rating.

    Each file is read from its first existing candidate path. If a file has no ``row_id``, IDs are
    assigned in read order, with test IDs following the training IDs.
    """
    schema = StructType.fromDDL(SCHEMAS["restaurants"])

    def read_split(paths: Locations, start_id: int, *excluded_cols: str) -> DataFrame:
        expected_schema = StructType(
            [field for field in schema if field.name not in excluded_cols]
        )
        return import_csv(spark, paths, expected_schema, layout, "row_id", start_id)

    train_df = read_split(train_paths, 1, "is_train")
    test_start_id = 1 + (train_df.agg(F.max("row_id")).first()[0] or 0)
    return union_train_and_test(
        train_df, read_split(test_paths, test_start_id, "is_train", "rating")
    )


def deduplicate_venues(restaurants: DataFrame) -> DataFrame:
    """Keep the first row per venue in each file, with the original row count in ``copies``.

    Empty strings and NaN become null, and test rows get the placeholder rating 0.
    """
    cleaned_df = normalize_missing(restaurants, empty_text=True)
    filled_df = cleaned_df.withColumn(
        "rating", when(col("is_train") == 0, 0.0).otherwise(col("rating"))
    )
    return deduplicate_by_key(filled_df, ["id_ta", "is_train"], "row_id")


def normalize_restaurants(restaurants: DataFrame) -> DataFrame:
    """Prepare for feature engineering: convert NaN to null, resolve city aliases and parse the ``cuisines`` array."""
    return normalize_missing(restaurants).withColumns(
        {
            "city": replace_aliases("city", CITY_ALIASES),
            "cuisines": parse_list_string("cuisine_style"),
        }
    )


def table_shape(df: DataFrame, weight: str = "1") -> Column:
    """Return an aggregate expression for row, training row and column counts as JSON, to detect dropped rows.

    Each row is weighted by the SQL expression ``weight``.
    """
    row_count, train_count = (
        f"zeroifnull(sum({expr}))"
        for expr in (weight, f"IF(is_train = 1, {weight}, 0)")
    )
    return F.expr(
        f"to_json(struct({row_count} AS rows, {train_count} AS training_rows, {len(df.columns)} AS columns))"
    )
