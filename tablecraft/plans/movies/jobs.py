"""Film jobs. ``source`` is the directory containing the ``movies`` table, or a film file named ``*.csv``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.cleaning import normalize_missing
from tablecraft.operators.distributions import describe_features
from tablecraft.plans.movies import collaborations, credits, films, studios
from tablecraft.plans.movies.answer_sheet import (
    BEST_RATED_TABLE,
    QuestionParams,
    build_answer_sheet,
)
from tablecraft.plans.movies.candidates import score_options
from tablecraft.plans.movies.catalog import (
    explode_names,
    read_film_file,
    read_films,
    build_typed_catalog,
    with_derived_columns,
)
from tablecraft.sources.csv_files import CsvLayout
from tablecraft.sources.editions import publish
from tablecraft.sources.tables import create_literal_table

# Example quiz options. Values within an option are pipe-delimited.
QUIZ_DIRECTORS = ("Lakir vel Vazagav", "Lavir J. Tifako", "Gulir Kirileř", "Nobody")
QUIZ_PAIRS = (
    "Talal Bobaba|Muter Totikex",
    "Betur Bufeliq|Vadun Vazotoř",
    "Talal Bobaba|Nobody",
)
QUIZ_TITLE_SETS = ("A|Of", "The Brostalx|Harm Dresulv", "A|Nowhere")


def _load_films(spark: SparkSession, source: str) -> DataFrame:
    return with_derived_columns(read_films(spark, source))


def movie_file_import(
    spark: SparkSession,
    film_file: str,
    output_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    multiline: bool = True,
    line_separator: str | None = None,
) -> DataFrame:
    """Import a film CSV with a custom layout into a directory that the other film jobs can use as input.

    Records without a ``row_id`` are numbered in file order, and empty strings and NaN become null. See
    ``CsvLayout`` for the options.
    """
    movies = read_film_file(
        spark, film_file, CsvLayout(headers, multiline, line_separator)
    )
    with publish(spark, output_dir, "imported_films") as edition:
        imported_movies = edition.write_table(
            "movies.parquet", normalize_missing(movies, empty_text=True)
        )
    return imported_movies


def movie_catalog_load(
    spark: SparkSession,
    source: str,
    headers: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Parse raw film rows into typed columns: label, profit, name arrays, and release day, month and season.

    The options apply to CSV sources; see ``CsvLayout``.
    """
    return build_typed_catalog(read_films(spark, source, CsvLayout(headers, multiline)))


def movie_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the catalog's summary statistics as a single row."""
    return films.compute_summary_stats(_load_films(spark, source))


def movie_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of each numeric feature in the catalog."""
    numeric_columns = [
        "budget",
        "revenue",
        "profit",
        "runtime",
        "release_year",
        "vote_average",
        "vote_count",
    ]
    return describe_features(_load_films(spark, source), numeric_columns)


def movie_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Find the films with the minimum or maximum budget, runtime or profit."""
    return films.find_min_max_films(_load_films(spark, source))


def movie_best_and_worst(
    spark: SparkSession, source: str, first_year: int = 2012, last_year: int = 2014
) -> DataFrame:
    """Find the top-grossing, most and least profitable film per year, per studio and for the given year range."""
    return films.find_best_and_worst_films(
        _load_films(spark, source), first_year, last_year
    )


def movie_profit_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot total profit by release year and calendar month to show seasonality."""
    return films.pivot_monthly_profit(_load_films(spark, source))


def movie_best_month_wins(spark: SparkSession, source: str) -> DataFrame:
    """Count each month's releases and how often it was the most profitable month of its year."""
    return films.count_best_month_years(_load_films(spark, source))


def movie_title_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Compute case-insensitive word counts for the film titles."""
    return films.build_title_vocabulary(read_films(spark, source))


def movie_top_percent(
    spark: SparkSession, source: str, share: float = films.TOP_FRACTION
) -> DataFrame:
    """Return the top ``share`` of films by rating (1% by default) in rank order."""
    return films.best_rated(read_films(spark, source), share)


def movie_top_percent_sets(
    spark: SparkSession,
    source: str,
    share: float = films.TOP_FRACTION,
    title_sets: Sequence[str] | None = None,
) -> DataFrame:
    """Check whether each director's titles are all in the top ``share`` of films by rating (1% by default).

    If ``title_sets`` is provided, check those pipe-delimited title lists instead.
    """
    movies = read_films(spark, source)
    if title_sets is None:
        return films.count_top_rated_titles_by_set(
            explode_names(movies, "director"), "director", movies, share
        )
    rows = [
        {"title_set": titles, "original_title": title}
        for titles in title_sets
        for title in titles.split("|")
    ]
    requested_titles = create_literal_table(
        spark, rows, "title_set string, original_title string"
    )
    return films.count_top_rated_titles_by_set(
        requested_titles, "title_set", movies, share
    )


def movie_credit_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate film counts, success rate, profit and revenue for each actor, director, genre and studio."""
    return credits.aggregate_credits(_load_films(spark, source))


def movie_high_budget_actors(spark: SparkSession, source: str) -> DataFrame:
    """Rank actors by their number of films with an above-average budget."""
    return credits.rank_high_budget_actors(read_films(spark, source))


def movie_question_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the top actor, director, genre, studio, year and month for each of seven measures."""
    return credits.find_top_names(_load_films(spark, source))


def movie_slice_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Report the top actor, director and studio within each genre, year and season."""
    return credits.find_top_names_by_dimension(_load_films(spark, source))


def movie_actor_top_genre(spark: SparkSession, source: str) -> DataFrame:
    """Find each actor's most frequent genre."""
    return credits.find_top_genre_per_actor(read_films(spark, source))


def movie_studio_best_year(spark: SparkSession, source: str) -> DataFrame:
    """Find each studio's most profitable release year."""
    return studios.get_most_profitable_years(_load_films(spark, source))


def movie_studio_text_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean title and overview lengths per studio."""
    return studios.compute_mean_text_lengths(read_films(spark, source))


def movie_studio_search_totals(
    spark: SparkSession, source: str, terms: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate films by substring match on studio name. ``terms`` defaults to all studio names."""
    return credits.aggregate_by_search_term(_load_films(spark, source), "studio", terms)


def movie_director_search_totals(
    spark: SparkSession, source: str, terms: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate films by substring match on director name. ``terms`` defaults to all director names."""
    return credits.aggregate_by_search_term(
        _load_films(spark, source), "director", terms
    )


def movie_actor_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Count shared films for each pair of actors who appear together."""
    return collaborations.count_shared_films(read_films(spark, source))


def movie_top_pairs(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Find the exact top ``count`` actor pairs by shared films, without counting all pairs."""
    return collaborations.find_top_actor_pairs(read_films(spark, source), count)


def movie_listed_pair_counts(
    spark: SparkSession,
    source: str,
    stars: int = 10,
    pairs: Sequence[str] | None = None,
) -> DataFrame:
    """Count shared films for every pair among the most credited actors, including zero counts.

    If ``pairs`` is provided, count those pipe-delimited name pairs instead.
    """
    if pairs is None:
        return collaborations.count_shared_films_for_top_actors(
            read_films(spark, source), stars
        )
    return collaborations.count_shared_films_for_pairs(
        read_films(spark, source), [pair.split("|") for pair in pairs]
    )


def movie_frequent_pairs_approx(
    spark: SparkSession, source: str, one_in: int = 10_000
) -> DataFrame:
    """Find actor pairs that account for more than ``1 / one_in`` of all pair occurrences, pruning rare pairs."""
    return collaborations.find_frequent_actor_pairs(read_films(spark, source), one_in)


def movie_actor_troupes(spark: SparkSession, source: str) -> DataFrame:
    """Group actors into connected components, linking those who share at least two films."""
    return collaborations.find_actor_components(read_films(spark, source))


def movie_candidate_answers(
    spark: SparkSession,
    source: str,
    directors: Sequence[str] = QUIZ_DIRECTORS,
    pairs: Sequence[str] = QUIZ_PAIRS,
    title_sets: Sequence[str] = QUIZ_TITLE_SETS,
) -> DataFrame:
    """Score the options for most consistently profitable director, most frequent actor pair and top-rated titles."""
    parsed_options = (
        [option.split("|") for option in options] for options in (pairs, title_sets)
    )
    return score_options(_load_films(spark, source), directors, *parsed_options)


def movie_answer_sheet(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    actor: str | None = None,
    flop_studio: str | None = None,
    year_studio: str | None = None,
) -> DataFrame:
    """Answer the 36 questions in set A and the 27 in set B in one run.

    Three questions are parameterized: the top genre of ``actor``, the least profitable film of ``flop_studio``
    and the most profitable year of ``year_studio``. Each defaults to the actor or studio with the most films.
    The list of top-rated films grows with the catalog, so it is written as a separate table alongside the answers.
    """
    movies = _load_films(spark, source)
    with publish(spark, output_dir, "movie_answer_sheet") as edition:
        top_rated_films = edition.write_table(
            BEST_RATED_TABLE, films.best_rated(movies)
        )
        answers = build_answer_sheet(
            movies, top_rated_films, QuestionParams(actor, flop_studio, year_studio)
        )
        edition.write_table("answers", answers)
    return answers
