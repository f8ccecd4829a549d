"""Aggregations and rankings for actors, directors, genres and studios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tablecraft.functions.lists import split_names
from tablecraft.operators.aggregates import (
    get_top_rows_per_group,
    best_by,
    is_above_mean,
    value_counts,
)
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.ordering import with_rank
from tablecraft.operators.partitioning import KeySpread
from tablecraft.operators.reshaping import explode_named_values
from tablecraft.operators.substrings import find_substring_matches
from tablecraft.plans.movies.catalog import (
    CREDIT_COLUMNS,
    names,
    explode_names,
    explode_subjects,
)
from tablecraft.sources.tables import create_literal_table
from tablecraft.sources.workspace import materialize


def aggregate_credits(films: DataFrame) -> DataFrame:
    """Aggregate mentions, film counts, success rate, profit and revenue per credited name."""
    name_arrays = {
        subject: sort_array(split_names(column, distinct=False))
        for subject, column in CREDIT_COLUMNS.items()
    }
    # Sorting makes duplicate names adjacent. Flag the first occurrence so each film counts once per name.
    mentions = (
        films.select(
            "profit", "revenue", explode_named_values("subject", "listed", name_arrays)
        )
        .select("*", posexplode("listed").alias("position", "credit_name"))
        .withColumn(
            "is_first", expr("credit_name IS DISTINCT FROM get(listed, position - 1)")
        )
    )
    profitable_count = count_if(col("is_first") & (col("profit") > 0))
    return mentions.groupBy("subject", "credit_name").agg(
        count("*").alias("mentions"),
        count_if("is_first").alias("films"),
        profitable_count.alias("profitable_films"),
        (profitable_count / count_if("is_first")).alias("success_rate"),
        expr("sum(profit) FILTER (WHERE is_first) AS total_profit"),
        expr("sum(revenue) FILTER (WHERE is_first) AS total_revenue"),
    )


def rank_high_budget_actors(films: DataFrame) -> DataFrame:
    """Rank actors by their number of films with an above-average budget."""
    high_budget_films = films.filter(is_above_mean(films, "budget"))
    return with_rank(
        value_counts(explode_names(high_budget_films, "actor"), "actor", "films"),
        "films",
        "place",
    )


def find_top_names(films: DataFrame) -> DataFrame:
    """Return the name (``winner``) with the highest ``score`` per subject and measure, including ties."""
    measures = {
        "films": "count(*)",
        "profitable_films": "count_if(profit > 0)",
        "high_budget_films": "count_if(is_high_budget)",
        "winter_films": "count_if(season = 'winter')",
        "total_profit": "sum(profit)",
        "total_revenue": "sum(revenue)",
        "mean_title_length": "avg(title_length)",
    }
    enriched_films = films.withColumns(
        {
            "is_high_budget": is_above_mean(films, "budget"),
            "title_length": length("original_title"),
        }
    )
    scores = (
        explode_subjects(
            enriched_films, *CREDIT_COLUMNS, "year", "month", name="winner"
        )
        .groupBy("subject", "winner")
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    return get_top_rows_per_group(scores, "subject", list(measures)).select(
        "subject", "measure", "winner", "score"
    )


def find_top_names_by_dimension(films: DataFrame) -> DataFrame:
    """Return the top actor, director and studio per genre, year and season by film count, revenue and profit.

    Credits are shuffled once, by name, before being exploded across their film's dimension values.
    """
    group_keys = ["slice_kind", "slice_value", "subject"]
    measures = {
        "films": count("*"),
        "total_revenue": F.sum("revenue"),
        "total_profit": F.sum("profit"),
    }

    def aggregate_by_dimension(film_credits: DataFrame) -> DataFrame:
        exploded = explode_subjects(
            film_credits,
            "genre",
            "year",
            "season",
            kind="slice_kind",
            name="slice_value",
        )
        return exploded.groupBy(*group_keys, "leader").agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    # Each credit fans out to one row per genre, plus one for the year and one for the season.
    films_with_fanout = films.withColumn("_slices", size(names("genre")) + 2)
    film_credits = explode_subjects(
        films_with_fanout, "actor", "director", "studio", name="leader"
    )
    return (
        KeySpread.of(film_credits, ["subject", "leader"], growth=col("_slices"))
        .aggregate(film_credits, aggregate_by_dimension)
        .groupBy(*group_keys)
        .agg(
            *(
                best_by(
                    struct("leader", col(name).alias("amount")), name, "leader"
                ).alias(name)
                for name in measures
            )
        )
        .select(*group_keys, explode_named_values("measure", "leading", list(measures)))
        .filter(col("leading").isNotNull())
        .select(*group_keys, "measure", "leading.*")
    )


def find_top_genre_per_actor(films: DataFrame) -> DataFrame:
    """Return each actor's most frequent genre and total film count."""
    # Every film is also counted under a null genre, which yields the actor's total in the same pass.
    genre_or_null = explode(concat(names("genre"), array(lit(None))))
    genre_film_count = when(col("genre").isNotNull(), col("films"))
    return (
        explode_names(films.select("actors", genre_or_null.alias("genre")), "actor")
        .groupBy("actor", "genre")
        .agg(count("*").alias("films"))
        .groupBy("actor")
        .agg(
            best_by("genre", genre_film_count, "genre").alias("genre"),
            F.max(genre_film_count).alias("genre_films"),
            F.max("films").alias("films"),
        )
        .filter("genre IS NOT NULL")
    )


def aggregate_by_search_term(
    films: DataFrame, subject: str, terms: Sequence[str] | None = None
) -> DataFrame:
    """For each search ``term``, aggregate the films with a ``subject`` name that contains it.

    ``terms`` defaults to all of the subject's names. A supplied term with no matches has a film count of 0.
    Substring matches are computed once over the distinct names and then joined back to the films.
    """
    credit_list_totals = materialize(
        films.groupBy(CREDIT_COLUMNS[subject]).agg(
            count("*").alias("films"),
            F.sum("profit").alias("profit"),
            F.sum(length("original_title")).alias("title_chars"),
            count("original_title").alias("titles"),
        )
    )
    exploded = credit_list_totals.withColumn("text", explode(names(subject)))
    requested_terms = create_literal_table(
        films.sparkSession, [{"term": term} for term in terms or ()], "term string"
    )
    matches = find_substring_matches(
        exploded,
        exploded.selectExpr("text AS term") if terms is None else requested_terms,
    )
    return (
        lookup_join(
            exploded,
            matches.groupBy("text").agg(collect_list("term").alias("terms")),
            "text",
            "inner",
        )
        .select(*credit_list_totals.columns, explode("terms").alias("term"))
        .distinct()
        .unionByName(requested_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            zeroifnull(F.sum("films")).alias("films"),
            zeroifnull(F.sum("profit")).alias("total_profit"),
            try_divide(F.sum("title_chars"), F.sum("titles")).alias(
                "mean_title_length"
            ),
        )
    )
