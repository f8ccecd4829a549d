"""Answer two numbered sets of questions about the catalog using a few shared aggregations."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, struct

from tablecraft.functions.dates import MONTH_NAMES
from tablecraft.functions.text import append_parenthetical
from tablecraft.operators.aggregates import best_by, is_above_mean
from tablecraft.operators.histograms import largest_groups
from tablecraft.operators.quantiles import median
from tablecraft.plans.movies.catalog import (
    CREDIT_COLUMNS,
    names,
    explode_names,
    explode_subjects,
)
from tablecraft.plans.movies.collaborations import find_top_actor_pairs
from tablecraft.plans.movies.films import count_best_month_years, count_title_words
from tablecraft.plans.movies.studios import with_text_lengths
from tablecraft.session import run_concurrently
from tablecraft.sources.tables import create_literal_table

BEST_RATED_TABLE = "best_rated"


class Answer(NamedTuple):
    """The answer text and its supporting numeric value."""

    text: str | None = None
    figure: float | None = None


class TopFilm(NamedTuple):
    """The film with the highest or lowest value of a SQL expression."""

    measure: str
    lowest: bool = False


class FilmAggregate(NamedTuple):
    """A SQL aggregate over all films."""

    aggregate: str


class TopName(NamedTuple):
    """The name within a subject (e.g. actor) with the highest or lowest SQL aggregate over its films."""

    subject: str
    aggregate: str
    lowest: bool = False


class StoredList(NamedTuple):
    """A reference to a table of films stored alongside the answer sheet."""

    table: str


class Question(NamedTuple):
    """A question's numbers in sets A and B, its text, and the method used to answer it."""

    in_a: int | None
    in_b: int | None
    wording: str
    method: (
        TopFilm | FilmAggregate | TopName | StoredList | Callable[[DataFrame], Answer]
    )


@dataclass(frozen=True)
class QuestionParams:
    """The actor and studios for parameterized questions, defaulting to those with the most films.

    Studios are matched as substrings of ``production_companies`` so that subsidiaries are included.
    """

    actor: str | None = None
    flop_studio: str | None = None
    year_studio: str | None = None


def _format_numeric_answer(value: float | None) -> Answer:
    return (
        Answer()
        if value is None
        else Answer(f"{value:.2f}".rstrip("0").rstrip("."), value)
    )


def _answer_median_runtime(films: DataFrame) -> Answer:
    return _format_numeric_answer(median(films, "runtime"))


def _answer_distinct_title_words(films: DataFrame) -> Answer:
    return _format_numeric_answer(count_title_words(films).count())


def _answer_best_month(films: DataFrame) -> Answer:
    month = (
        count_best_month_years(films).filter("is_best").orderBy("release_month").first()
    )
    return (
        Answer(MONTH_NAMES[month.release_month - 1], month.years_won)
        if month
        else Answer()
    )


def _answer_top_actor_pair(films: DataFrame) -> Answer:
    pair = find_top_actor_pairs(films).first()
    return Answer(f"{pair.actor_a} & {pair.actor_b}", pair.films) if pair else Answer()


def _answer_stored_list(top_rated_films: DataFrame) -> Answer:
    film_count, min_rating = top_rated_films.selectExpr(
        "count(*)", "min(vote_average)"
    ).first()
    text = f"the {film_count} in the table {BEST_RATED_TABLE}, rated {min_rating} or higher"
    return Answer(text, film_count) if film_count else Answer()


def _count_if_sql(condition: str) -> str:
    return f"sum(IF({condition}, 1, NULL))"


QUESTIONS = (
    Question(1, 1, "Which film has the largest budget?", TopFilm("budget")),
    Question(2, 2, "Which film is the longest?", TopFilm("runtime")),
    Question(3, 3, "Which film is the shortest?", TopFilm("runtime", lowest=True)),
    Question(4, 4, "What is the mean runtime?", FilmAggregate("avg(runtime)")),
    Question(5, 5, "What is the median runtime?", _answer_median_runtime),
    Question(6, 6, "Which film made the largest profit?", TopFilm("profit")),
    Question(7, 7, "Which film made the largest loss?", TopFilm("profit", lowest=True)),
    Question(
        8, 8, "How many films made a profit?", FilmAggregate("count_if(profit > 0)")
    ),
    Question(
        9,
        None,
        "Which film of 2008 made the largest profit?",
        TopFilm("IF(release_year = 2008, profit, NULL)"),
    ),
    Question(
        None,
        9,
        "Which film of 2008 grossed the most?",
        TopFilm("IF(release_year = 2008, revenue, NULL)"),
    ),
    Question(
        10,
        10,
        "Which film of 2012 to 2014 made the largest loss?",
        TopFilm("IF(release_year BETWEEN 2012 AND 2014, profit, NULL)", lowest=True),
    ),
    Question(11, 11, "Which genre has the most films?", TopName("genre", "count(*)")),
    Question(
        12,
        12,
        "Which genre has the most profitable films?",
        TopName("genre", _count_if_sql("profit > 0")),
    ),
    Question(
        13, None, "Which director made the most films?", TopName("director", "count(*)")
    ),
    Question(
        14,
        None,
        "Which director has the largest number of profitable films?",
        TopName("director", _count_if_sql("profit > 0")),
    ),
    Question(
        15,
        None,
        "Which director brought the largest profit?",
        TopName("director", "sum(profit)"),
    ),
    Question(
        None,
        13,
        "Which director's films grossed the most?",
        TopName("director", "sum(revenue)"),
    ),
    Question(
        None,
        14,
        "Which director made the most action films?",
        TopName("director", _count_if_sql("is_action")),
    ),
    Question(
        16,
        None,
        "Which actor brought the largest profit?",
        TopName("actor", "sum(profit)"),
    ),
    Question(
        17,
        None,
        "Which actor brought the smallest profit in 2012?",
        TopName("actor", "sum(IF(release_year = 2012, profit, NULL))", lowest=True),
    ),
    Question(
        None,
        15,
        "Which actor's films of 2012 grossed the most?",
        TopName("actor", "sum(IF(release_year = 2012, revenue, NULL))"),
    ),
    Question(
        18,
        16,
        "Which actor has the most films with an above-average budget?",
        TopName("actor", _count_if_sql("is_high_budget")),
    ),
    Question(
        19,
        17,
        "In which genre does {actor} play most often?",
        TopName("genre", _count_if_sql("has_actor")),
    ),
    Question(
        20, None, "Which studio made the most films?", TopName("studio", "count(*)")
    ),
    Question(
        21,
        None,
        "Which studio made the most films in 2015?",
        TopName("studio", _count_if_sql("release_year = 2015")),
    ),
    Question(
        22,
        None,
        "Which studio earned the most from comedies?",
        TopName("studio", "sum(IF(is_comedy, profit, NULL))"),
    ),
    Question(
        23,
        None,
        "Which studio earned the most in 2012?",
        TopName("studio", "sum(IF(release_year = 2012, profit, NULL))"),
    ),
    Question(
        24,
        18,
        "Which film of {flop_studio} made the largest loss?",
        TopFilm("IF(has_flop_studio, profit, NULL)", lowest=True),
    ),
    Question(
        25,
        None,
        "Which year brought the largest profit?",
        TopName("year", "sum(profit)"),
    ),
    Question(
        None,
        19,
        "Which year's films grossed the most?",
        TopName("year", "sum(revenue)"),
    ),
    Question(
        26,
        20,
        "Which year brought {year_studio} the largest profit?",
        TopName("year", "sum(IF(has_year_studio, profit, NULL))"),
    ),
    Question(
        27, 21, "Which month has the most releases?", TopName("month", "count(*)")
    ),
    Question(
        28,
        22,
        "How many films came out in summer?",
        FilmAggregate("count_if(season = 'summer')"),
    ),
    Question(
        29,
        23,
        "Which director releases the most films in winter?",
        TopName("director", _count_if_sql("season = 'winter'")),
    ),
    Question(
        30,
        None,
        "Which month is most often the most profitable of its year?",
        _answer_best_month,
    ),
    Question(
        31,
        24,
        "Which studio's titles have the most characters?",
        TopName("studio", "avg(title_chars)"),
    ),
    Question(
        32,
        None,
        "Which studio's titles have the most words?",
        TopName("studio", "avg(title_words)"),
    ),
    Question(
        None,
        25,
        "Which studio's overviews have the most words?",
        TopName("studio", "avg(overview_words)"),
    ),
    Question(
        33,
        None,
        "How many different words do the titles use?",
        _answer_distinct_title_words,
    ),
    Question(
        34,
        26,
        "Which films are the best one percent by rating?",
        StoredList(BEST_RATED_TABLE),
    ),
    Question(
        35, 27, "Which two actors play together most often?", _answer_top_actor_pair
    ),
    Question(
        36,
        None,
        "Which director is most likely to make a profit?",
        TopName("director", "count_if(profit > 0) / count(*)"),
    ),
)


def build_answer_sheet(
    films: DataFrame,
    top_rated_films: DataFrame,
    params: QuestionParams = QuestionParams(),
) -> DataFrame:
    """Return one row per ``question_set`` and ``question_no`` with ``question``, ``answer`` and ``figure``.

    Ties between films are broken by file order, and ties between names by highest film count, then code
    point order. The answer is null if no films match. ``top_rated_films`` is the stored ``best_rated`` table.
    """
    params = _resolve_default_params(params, films)
    enriched_films = _with_question_columns(films, params)
    methods = [question.method for question in QUESTIONS]
    tasks = [
        lambda: _compute_film_answers(
            enriched_films,
            [
                method
                for method in methods
                if isinstance(method, (TopFilm, FilmAggregate))
            ],
        ),
        lambda: _compute_name_answers(
            enriched_films,
            [method for method in methods if isinstance(method, TopName)],
        ),
        lambda: {StoredList(BEST_RATED_TABLE): _answer_stored_list(top_rated_films)},
        *(
            lambda method=method: {method: method(films)}
            for method in methods
            if callable(method)
        ),
    ]
    answers = ChainMap(*run_concurrently(films.sparkSession, tasks))
    rows = [
        {
            "question_set": question_set,
            "question_no": question_no,
            "question": question.wording.format(**vars(params)),
            "answer": answers[question.method].text,
            "figure": answers[question.method].figure,
        }
        for question in QUESTIONS
        for question_set, question_no in (("A", question.in_a), ("B", question.in_b))
        if question_no
    ]
    rows.sort(key=lambda row: (row["question_set"], row["question_no"]))
    schema = "question_set string, question_no int, question string, answer string, figure double"
    return create_literal_table(films.sparkSession, rows, schema)


def _resolve_default_params(params: QuestionParams, films: DataFrame) -> QuestionParams:
    if all(vars(params).values()):
        return params
    tasks = [
        partial(largest_groups, explode_names(films, subject), subject, 1)
        for subject in ("actor", "studio")
    ]
    actor, studio = (
        next(iter(top_names), None)
        for top_names in run_concurrently(films.sparkSession, tasks)
    )
    return QuestionParams(
        params.actor or actor,
        params.flop_studio or studio,
        params.year_studio or studio,
    )


def _with_question_columns(films: DataFrame, params: QuestionParams) -> DataFrame:
    """Add the columns referenced by the questions' SQL expressions."""
    return with_text_lengths(films).withColumns(
        {
            "label": coalesce(
                append_parenthetical("original_title", "imdb_id"),
                "original_title",
                "imdb_id",
            ),
            "is_high_budget": is_above_mean(films, "budget"),
            "is_action": array_contains(names("genre"), "Action"),
            "is_comedy": array_contains(names("genre"), "Comedy"),
            "has_actor": array_contains(
                names("actor"), lit(params.actor).cast("string")
            ),
            "has_flop_studio": col("production_companies").contains(
                lit(params.flop_studio).cast("string")
            ),
            "has_year_studio": col("production_companies").contains(
                lit(params.year_studio).cast("string")
            ),
        }
    )


def _build_answer_struct(text_expr: str, value_expr: str) -> Column:
    return expr(f"named_struct('text', {text_expr}, 'figure', double({value_expr}))")


def _compute_film_answers(
    films: DataFrame, methods: list[TopFilm | FilmAggregate]
) -> dict:
    """Compute all ``TopFilm`` and ``FilmAggregate`` answers in a single aggregation."""
    top_film_methods = [method for method in methods if isinstance(method, TopFilm)]
    aggregate_methods = [
        method for method in methods if isinstance(method, FilmAggregate)
    ]
    row = films.agg(
        *(
            best_by(
                _build_answer_struct("label", method.measure),
                expr(method.measure),
                "row_id",
                method.lowest,
            )
            for method in top_film_methods
        ),
        *(expr(method.aggregate) for method in aggregate_methods),
    ).first()
    answers = {
        method: Answer(*(result or ())) for method, result in zip(top_film_methods, row)
    }
    return answers | {
        method: _format_numeric_answer(value)
        for method, value in zip(aggregate_methods, row[len(top_film_methods) :])
    }


def _compute_name_answers(films: DataFrame, methods: list[TopName]) -> dict:
    """Compute all ``TopName`` answers from one aggregation shared across subjects."""
    aggregates = dict.fromkeys(["count(*)", *(method.aggregate for method in methods)])
    aliases = {
        aggregate: f"figure_{index}" for index, aggregate in enumerate(aggregates)
    }
    ranking_specs = list(
        dict.fromkeys((aliases[method.aggregate], method.lowest) for method in methods)
    )
    tie_breaker = struct(-col(aliases["count(*)"]), "name")
    top_names = (
        explode_subjects(films, *CREDIT_COLUMNS, "year", "month")
        .groupBy("subject", "name")
        .agg(*(expr(f"{aggregate} AS {alias}") for aggregate, alias in aliases.items()))
        .groupBy("subject")
        .agg(
            *(
                best_by(_build_answer_struct("name", alias), alias, tie_breaker, lowest)
                for alias, lowest in ranking_specs
            )
        )
    )
    results = {
        (row.subject, *spec): result
        for row in top_names.collect()
        for spec, result in zip(ranking_specs, row[1:])
    }

    def get_answer(method: TopName) -> Answer:
        result = results.get((method.subject, aliases[method.aggregate], method.lowest))
        if result is None:
            return Answer()
        return Answer(
            (
                MONTH_NAMES[int(result.text) - 1]
                if method.subject == "month"
                else result.text
            ),
            result.figure,
        )

    return {method: get_answer(method) for method in methods}
