"""Film-level and release date queries. All functions accept the output of ``with_derived_columns``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)

from tablecraft.functions.columns import nan_to_null
from tablecraft.functions.text import space_tokens
from tablecraft.operators.aggregates import (
    best_by,
    get_min_max_rows,
    value_counts,
    with_global_aggregates,
)
from tablecraft.operators.joins import compute_set_containment
from tablecraft.operators.ordering import get_top_fraction
from tablecraft.operators.quantiles import median
from tablecraft.operators.reshaping import explode_named_values
from tablecraft.plans.movies.catalog import names, explode_name_lists

TOP_FRACTION = 0.01
MONTHS = range(1, 13)


def compute_summary_stats(films: DataFrame) -> DataFrame:
    """Return one row of runtime and budget statistics, with film, distinct ID, profitable and summer counts."""
    return films.agg(
        count("*").alias("films"),
        count_distinct("imdb_id").alias("distinct_ids"),
        avg("runtime").alias("mean_runtime"),
        lit(median(films, "runtime")).cast("double").alias("median_runtime"),
        avg("budget").alias("mean_budget"),
        count_if(col("profit") > 0).alias("profitable_films"),
        count_if(col("season") == "summer").alias("summer_films"),
    )


def find_min_max_films(films: DataFrame) -> DataFrame:
    """Return the films with the minimum or maximum budget, runtime or profit, including ties."""
    min_max_rows = get_min_max_rows(films, ["budget", "runtime", "profit"])
    return min_max_rows.select(
        "measure", "side", "row_id", "imdb_id", "original_title", "amount"
    )


def find_best_and_worst_films(
    films: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the top-grossing, most and least profitable film per year, per studio and for the given year range."""
    period = when(
        col("release_year").between(first_year, last_year), f"{first_year}-{last_year}"
    )
    scopes = {"year": names("year"), "period": array(period), "studio": names("studio")}
    ranking_specs = {
        "top_revenue": ("revenue", False),
        "top_profit": ("profit", False),
        "lowest_profit": ("profit", True),
    }
    agg_exprs = [
        best_by(
            struct("row_id", "original_title", col(measure).alias("amount")),
            measure,
            "row_id",
            lowest,
        ).alias(name)
        for name, (measure, lowest) in ranking_specs.items()
    ]
    return (
        explode_name_lists(films, scopes, "scope", "scope_value")
        .groupBy("scope", "scope_value")
        .agg(*agg_exprs)
        .select(
            "scope",
            "scope_value",
            explode_named_values("question", "winner", list(ranking_specs)),
        )
        .filter("winner IS NOT NULL")
        .select("scope", "scope_value", "question", "winner.*")
    )


def aggregate_monthly_profit(films: DataFrame) -> DataFrame:
    """Return the film count and total profit per ``release_year`` and non-null ``release_month``."""
    monthly_totals = films.groupBy("release_year", "release_month").agg(
        count("*").alias("films"), F.sum("profit").alias("profit")
    )
    return monthly_totals.filter("release_month IS NOT NULL")


def pivot_monthly_profit(films: DataFrame) -> DataFrame:
    """Pivot total profit to one row per year with columns ``m01`` to ``m12``. Months with no data are null."""
    return (
        films.dropna(subset=["release_year", "release_month", "profit"])
        .groupBy("release_year")
        .pivot("release_month", list(MONTHS))
        .sum("profit")
        .toDF("release_year", *(f"m{month:02d}" for month in MONTHS))
    )


def count_best_month_years(films: DataFrame) -> DataFrame:
    """For each of the twelve months, count its releases and the years in which it was the most profitable."""
    best_month = best_by(
        "release_month",
        when(col("release_year").isNotNull(), col("profit")),
        "release_month",
    )
    monthly_stats = aggregate_monthly_profit(films).select(
        "release_month",
        "films",
        (
            col("release_month") == best_month.over(Window.partitionBy("release_year"))
        ).alias("won"),
    )
    all_months = films.sparkSession.range(1, 13, 1, 1).selectExpr(
        "int(id)", "0", "false"
    )
    max_years_won = F.max("years_won").over(Window.partitionBy())
    return (
        monthly_stats.union(all_months)
        .groupBy("release_month")
        .agg(F.sum("films").alias("films"), count_if("won").alias("years_won"))
        .withColumn(
            "is_best", (col("years_won") > 0) & (col("years_won") == max_years_won)
        )
    )


def count_title_words(films: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each lowercased ``token`` in the film titles."""
    return value_counts(
        films.select(explode(space_tokens("original_title")).alias("token")),
        "token",
        "occurrences",
    )


def build_title_vocabulary(films: DataFrame) -> DataFrame:
    """Return the output of ``count_title_words`` with a ``vocabulary_size`` column."""
    return with_global_aggregates(count_title_words(films), vocabulary_size=count("*"))


def best_rated(films: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Return the top ``fraction`` of films by rating with their ranks, breaking ties by highest vote count."""
    ratings = films.select(
        "row_id",
        "original_title",
        nan_to_null("vote_average").alias("vote_average"),
        "vote_count",
    )
    ranked = get_top_fraction(
        ratings, "vote_average", [desc_nulls_last("vote_count"), "row_id"], fraction
    )
    return ranked.select(
        "row_id", "place", "original_title", "vote_average", "vote_count"
    )


def count_top_rated_titles_by_set(
    title_sets: DataFrame,
    set_key: str,
    films: DataFrame,
    fraction: float = TOP_FRACTION,
) -> DataFrame:
    """For each ``set_key``, count the distinct ``original_title`` values that match a top-rated film."""
    containment = compute_set_containment(
        title_sets, set_key, "original_title", best_rated(films, fraction)
    )
    return containment.toDF(set_key, "titles", "titles_in_top", "all_in_top")
