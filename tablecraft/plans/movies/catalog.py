"""Film catalog readers and derived columns shared by all film jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, month
from pyspark.sql.types import StructType

from tablecraft.functions.dates import month_first_date, month_name, season
from tablecraft.functions.lists import split_names
from tablecraft.functions.text import append_parenthetical
from tablecraft.operators.cleaning import normalize_missing
from tablecraft.operators.reshaping import explode_named_values
from tablecraft.sources.csv_files import CsvLayout, import_csv
from tablecraft.sources.tables import SCHEMAS, read_table

# Maps each credit type to its pipe-delimited source column.
CREDIT_COLUMNS = {
    "actor": "actors",
    "director": "director",
    "genre": "genres",
    "studio": "production_companies",
}


def read_films(
    spark: SparkSession, source: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read films from a CSV file or directory named ``*.csv``, or otherwise from a directory of input tables."""
    return (
        read_film_file(spark, source, layout)
        if source.endswith(".csv")
        else read_table(spark, source, "movies")
    )


def read_film_file(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read films from a CSV file, parsing it once. Rows are numbered from 1 if there is no ``row_id`` column."""
    return import_csv(
        spark, path, StructType.fromDDL(SCHEMAS["movies"]), layout, "row_id"
    )


def with_derived_columns(movies: DataFrame) -> DataFrame:
    """Add ``profit``, ``release_day``, ``release_month`` and ``season``, each null if unknown."""
    return (
        movies.withColumns(
            {
                "profit": expr("revenue - budget"),
                "release_day": month_first_date("release_date"),
            }
        )
        .withColumn("release_month", month("release_day"))
        .withColumn("season", season("release_month"))
    )


def build_typed_catalog(movies: DataFrame) -> DataFrame:
    """Parse raw rows into label, profit, name array and release date columns. Empty strings become null."""
    return with_derived_columns(normalize_missing(movies, empty_text=True)).select(
        "row_id",
        append_parenthetical("original_title", "imdb_id").alias("label"),
        "profit",
        (col("profit") > 0).alias("is_profitable"),
        *(
            split_names(column, distinct=subject == "actor").alias(f"{subject}_list")
            for subject, column in CREDIT_COLUMNS.items()
        ),
        "release_day",
        "release_month",
        month_name("release_month").alias("month_name"),
        "season",
    )


def names(subject: str) -> Column:
    """Return an array of a film's distinct values for a credit type, ``year``, ``month`` or ``season``."""
    if subject in CREDIT_COLUMNS:
        return split_names(CREDIT_COLUMNS[subject])
    scalar_column = {
        "year": "release_year",
        "month": "release_month",
        "season": "season",
    }[subject]
    return array(col(scalar_column).cast("string"))


def explode_names(films: DataFrame, subject: str) -> DataFrame:
    """Return one row per film and name, with the name in a column named after ``subject``."""
    return films.withColumn(subject, explode(names(subject)))


def explode_name_lists(
    films: DataFrame, name_arrays: Mapping[str, Column], kind: str, name: str
) -> DataFrame:
    """Explode several arrays to one row per film and non-null element, so they can share one aggregation."""
    unpivoted = films.select("*", explode_named_values(kind, "_names", name_arrays))
    return (
        unpivoted.withColumn(name, explode("_names"))
        .filter(col(name).isNotNull())
        .drop("_names")
    )


def explode_subjects(
    films: DataFrame, *subjects: str, kind: str = "subject", name: str = "name"
) -> DataFrame:
    """Apply ``explode_name_lists`` to the ``names`` of the given subjects."""
    return explode_name_lists(
        films, {subject: names(subject) for subject in subjects}, kind, name
    )
