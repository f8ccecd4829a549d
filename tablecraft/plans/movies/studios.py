"""Studio-level film aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, length, struct

from tablecraft.functions.text import word_count
from tablecraft.operators.aggregates import best_by
from tablecraft.plans.movies.catalog import explode_names


def get_most_profitable_years(films: DataFrame) -> DataFrame:
    """Return each studio's most profitable release year and its totals for that year."""
    totals = struct("release_year", "films", "total_profit", "total_revenue")
    return (
        explode_names(
            films.filter("release_year IS NOT NULL AND profit IS NOT NULL"), "studio"
        )
        .groupBy("studio", "release_year")
        .agg(
            count("*").alias("films"),
            F.sum("profit").alias("total_profit"),
            F.sum("revenue").alias("total_revenue"),
        )
        .groupBy("studio")
        .agg(best_by(totals, "total_profit", "release_year").alias("best_year"))
        .select("studio", "best_year.*")
    )


def with_text_lengths(films: DataFrame) -> DataFrame:
    """Add ``title_chars``, ``title_words`` and ``overview_words``."""
    return films.withColumns(
        {
            "title_chars": length("original_title"),
            "title_words": word_count("original_title"),
            "overview_words": word_count("overview"),
        }
    )


def compute_mean_text_lengths(films: DataFrame) -> DataFrame:
    """Compute the film count and mean title and overview lengths per studio."""
    means = [
        avg(column).alias(f"mean_{column}")
        for column in ("title_chars", "title_words", "overview_words")
    ]
    return (
        explode_names(with_text_lengths(films), "studio")
        .groupBy("studio")
        .agg(count("*").alias("films"), *means)
    )
