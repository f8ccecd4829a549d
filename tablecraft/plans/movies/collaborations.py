"""Actor co-occurrence counts and connected components."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablecraft.operators import pairs
from tablecraft.operators.aggregates import group_sizes
from tablecraft.operators.components import connected_components
from tablecraft.operators.histograms import largest_groups
from tablecraft.plans.movies.catalog import names, explode_names

_PAIR_COLUMNS = ("actor_a", "actor_b", "films")


def count_shared_films(films: DataFrame) -> DataFrame:
    """Count shared films for each pair of actors who appear together."""
    # Cast lists are split on pipes, so the separator cannot appear in a name.
    return pairs.pair_counts(films, names("actor"), separator="|").toDF(*_PAIR_COLUMNS)


def count_shared_films_for_pairs(
    films: DataFrame, candidates: Iterable[Sequence[str]]
) -> DataFrame:
    """Count shared films for the given actor pairs, including pairs with a count of zero."""
    return pairs.count_candidate_pairs(films, names("actor"), candidates).toDF(
        *_PAIR_COLUMNS
    )


def count_shared_films_for_top_actors(films: DataFrame, top_n: int) -> DataFrame:
    """Count shared films for every pair among the ``top_n`` most credited actors, including zero counts."""
    return count_shared_films_for_pairs(
        films,
        combinations(largest_groups(explode_names(films, "actor"), "actor", top_n), 2),
    )


def find_frequent_actor_pairs(films: DataFrame, support_denominator: int) -> DataFrame:
    """Return the actor pairs that account for more than ``1 / support_denominator`` of all pair occurrences.

    The total number of occurrences is computed from cast sizes alone. Fewer than ``2 * support_denominator``
    actors can have enough films to qualify, so the number of candidate pairs is bounded regardless of
    catalog size, and their counts are exact.
    """
    total_pairs = pairs.total_pairs(films, names("actor"))
    frequent_pairs = pairs.find_frequent_pairs(
        films, "row_id", names("actor"), total_pairs // support_denominator + 1
    )
    return frequent_pairs.toDF("actor_a", "actor_b", "films_estimate").withColumn(
        "total_pairs", lit(total_pairs).cast("long")
    )


def find_top_actor_pairs(films: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` actor pairs by descending shared film count, breaking ties by name."""
    return pairs.find_top_pairs(films, "row_id", names("actor"), top_n).toDF(
        *_PAIR_COLUMNS
    )


def find_actor_components(films: DataFrame) -> DataFrame:
    """Find the connected components of the graph linking actors who share at least two films."""
    components = connected_components(
        pairs.build_cooccurrence_edges(films, "row_id", names("actor"))
    ).toDF("actor", "troupe")
    return (
        group_sizes(components, "troupe", "troupe_size")
        .attach(components)
        .select("actor", "troupe", "troupe_size")
    )
