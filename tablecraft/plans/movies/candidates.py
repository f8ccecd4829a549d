"""Answer multiple-choice questions by scoring caller-supplied options."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if

from tablecraft.plans.movies.films import best_rated
from tablecraft.sources.tables import create_literal_table

# An option's matching film count and score.
OptionScore = tuple[int, float | None]


def score_options(
    films: DataFrame,
    directors: Sequence[str],
    pairs: Sequence[Sequence[str]],
    title_sets: Sequence[Sequence[str]],
) -> DataFrame:
    """Return one row per ``question`` and ``option_no`` with ``films``, ``score`` and ``is_answer``.

    Names are matched as literal substrings of the credit columns. The score is the fraction of profitable
    films for a director, the shared film count for an actor pair, and 1 for a title set whose titles are
    all top-rated. Each question's highest-scoring options are flagged as answers if their score is positive.
    """
    scores_by_question = _score_credit_options(films, directors, pairs) | {
        "titles": _score_title_options(films, title_sets)
    }
    rows = []
    for question, options in scores_by_question.items():
        max_score = max((score or 0 for _, score in options), default=0)
        for option_no, (film_count, score) in enumerate(options, start=1):
            option = {
                "question": question,
                "option_no": option_no,
                "films": film_count,
                "score": score,
            }
            rows.append(option | {"is_answer": score == max_score > 0})
    schema = (
        "question string, option_no int, films bigint, score double, is_answer boolean"
    )
    return create_literal_table(films.sparkSession, rows, schema)


def _score_credit_options(
    films: DataFrame, directors: Sequence[str], pairs: Sequence[Sequence[str]]
) -> dict[str, list[OptionScore]]:
    """Score the director and actor pair options in a single pass."""
    director = col("director")
    actors = col("actors")
    directed_counts, profitable_counts, pair_counts = films.agg(
        array(*(count_if(director.contains(name)) for name in directors)),
        array(
            *(
                count_if(director.contains(name) & (col("profit") > 0))
                for name in directors
            )
        ),
        array(
            *(
                count_if(actors.contains(actor_a) & actors.contains(actor_b))
                for actor_a, actor_b in pairs
            )
        ),
    ).first()
    return {
        "director": [
            (total, profitable / total if total else None)
            for total, profitable in zip(directed_counts, profitable_counts)
        ],
        "pair": [(total, total) for total in pair_counts],
    }


def _score_title_options(
    films: DataFrame, title_sets: Sequence[Sequence[str]]
) -> list[OptionScore]:
    candidate_titles = sorted({title for titles in title_sets for title in titles})
    matched_films = best_rated(films).filter(
        col("original_title").isin(candidate_titles)
    )
    counts = Counter(dict(matched_films.groupBy("original_title").count().collect()))
    return [
        (sum(counts[title] for title in titles), float(titles <= set(counts)))
        for titles in map(set, title_sets)
    ]
