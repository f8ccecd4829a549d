"""Item co-occurrence in array columns. Arrays must not contain duplicates or nulls."""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    split,
)

from tablecraft.functions.columns import ColumnLike, column, nested_literal
from tablecraft.operators.cleaning import with_pushdown_barrier
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.partitioning import KeySpread
from tablecraft.sources.tables import create_literal_table
from tablecraft.sources.workspace import materialize

# Chunk size for long arrays: the number of items that one task pairs with all subsequent items.
STRIP_WIDTH = 32
# Maximum factor by which the top-k search lowers its support threshold between passes.
THRESHOLD_DECAY_FACTOR = 4


def _filter_multi_item_rows(df: DataFrame, items: ColumnLike) -> DataFrame:
    """Return rows with at least two items, with the sorted array in the ``items`` column."""
    return with_pushdown_barrier(df, "items", sort_array(column(items))).filter(
        "size(items) > 1"
    )


def total_pairs(df: DataFrame, items: ColumnLike) -> int:
    """Return the sum of all ``pair_counts``, computed from the array lengths alone."""
    lengths_df = df.select(array_size(column(items)).cast("long").alias("n"))
    return lengths_df.selectExpr("zeroifnull(sum(n * (n - 1) DIV 2))").first()[0]


def pair_counts(
    df: DataFrame, items: ColumnLike, separator: str | None = None
) -> DataFrame:
    """Return each co-occurring pair ``item_a < item_b``, with the number of arrays containing both as ``lists``.

    Sorted arrays are split into chunks, which are grouped by content before pairs are generated.
    This single shuffle distributes long arrays across tasks and expands duplicate arrays only once.

    Map-side aggregation reduces the shuffle for low-cardinality items, but rarely for high-cardinality ones.
    For those, pass a ``separator`` character that appears in no item. Each item is then shuffled with its
    paired items as one delimited string, and individual pairs are shuffled only for hot keys. Detecting
    hot keys requires an extra scan of ``df``.
    """

    # Delimited strings compress much better than arrays, which store an offset per element.
    def encode_items(col: Column) -> Column:
        return array_join(col, separator) if separator else col

    def decode_items(col: Column) -> Column:
        return split(col, re.escape(separator)) if separator else col

    def count_pairs(adjacency_df: DataFrame) -> DataFrame:
        pairs_df = adjacency_df.select(
            "copies", "item_a", explode(decode_items(F.col("partners"))).alias("item_b")
        )
        return pairs_df.groupBy("item_a", "item_b").agg(F.sum("copies").alias("lists"))

    arrays_df = _filter_multi_item_rows(df, items)
    chunks_df = (
        arrays_df.selectExpr(
            "items", f"explode(sequence(1, size(items) - 1, {STRIP_WIDTH})) AS start"
        )
        .groupBy(encode_items(expr("slice(items, start, size(items))")).alias("strip"))
        .agg(F.count("*").alias("copies"))
        .withColumn("strip", decode_items(F.col("strip")))
    )
    adjacency_df = (
        chunks_df.selectExpr(
            "*", f"posexplode(slice(strip, 1, {STRIP_WIDTH})) AS (position, item_a)"
        )
        .filter("position < size(strip) - 1")
        .select(
            "copies",
            "item_a",
            encode_items(expr("slice(strip, position + 2, size(strip))")).alias(
                "partners"
            ),
        )
    )
    if not separator:
        return count_pairs(adjacency_df)
    # Estimate size and skew from the input arrays, since reading the chunks would repeat their shuffle.
    positions_df = arrays_df.selectExpr(
        "size(items) - 1 AS last", "posexplode(items) AS (position, item_a)"
    )
    key_spread = KeySpread.of(
        positions_df.filter("position < last"), "item_a", growth=expr("last - position")
    )
    return key_spread.aggregate(adjacency_df, count_pairs)


def count_candidate_pairs(
    df: DataFrame, items: ColumnLike, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return ``pair_counts`` for a small set of candidate pairs, with 0 for pairs that never co-occur."""
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    candidate_items = nested_literal(
        sorted({item for pair in unique_pairs for item in pair}), "array<string>"
    )
    candidates_df = create_literal_table(
        df.sparkSession,
        [{"item_a": a, "item_b": b} for a, b in unique_pairs],
        "item_a string, item_b string",
    )
    counts_df = pair_counts(df, array_intersect(column(items), candidate_items))
    return candidates_df.join(counts_df, ["item_a", "item_b"], "left").fillna(
        {"lists": 0}
    )


def find_frequent_pairs(
    df: DataFrame, key: str, items: ColumnLike, min_support: int
) -> DataFrame:
    """Return ``pair_counts`` for pairs in at least ``min_support`` arrays. ``key`` must be unique in ``df``.

    A pair cannot be more frequent than either of its items (Apriori; Agrawal and Srikant, 1994), so
    infrequent items are pruned before pairs are generated. Counts are exact.
    """
    items_df = _explode_items(df, key, items)
    return _count_frequent_item_pairs(
        items_df, items_df.groupBy("item").count(), min_support
    ).filter(F.col("lists") >= min_support)


def find_top_pairs(df: DataFrame, key: str, items: ColumnLike, k: int) -> DataFrame:
    """Return exact ``pair_counts`` for the ``k`` most frequent pairs, breaking ties by item name.

    An item's frequency is an upper bound for its pairs, so only items that meet a support threshold are
    paired. The threshold starts at the highest support ``k`` pairs could have and decreases until the
    ``k``-th best pair found meets it, never dropping below that pair's count. If fewer than ``k`` pairs
    occur at least twice, the rest are chosen by name, which needs only the first ``k + 1`` items of each array.
    """
    arrays_df = materialize(
        _filter_multi_item_rows(df, items).select(column(key).alias("list"), "items")
    )
    items_df = _explode_items(arrays_df, "list", "items")
    frequencies_df = materialize(items_df.groupBy("item").count().filter("count > 1"))
    order_cols = [desc("lists"), "item_a", "item_b"]
    items_needed = math.isqrt(2 * k) + 2
    top_counts = (
        frequencies_df.select("count").orderBy(desc("count")).take(items_needed)
    )
    threshold = min((count for (count,) in top_counts), default=2)
    while True:
        top_df = materialize(
            _count_frequent_item_pairs(items_df, frequencies_df, threshold)
            .orderBy(order_cols)
            .limit(k)
        )
        num_pairs, min_count = top_df.agg(F.count("*"), F.min("lists")).first()
        kth_count = min_count if num_pairs == k else 0
        if kth_count >= threshold:
            return top_df.orderBy(order_cols)
        if threshold == 2:
            break
        threshold = max(kth_count, threshold // THRESHOLD_DECAY_FACTOR, 2)
    fallback_df = pair_counts(arrays_df, F.slice("items", 1, k + 1)).withColumn(
        "lists", lit(1)
    )
    combined_df = (
        top_df.union(fallback_df)
        .groupBy("item_a", "item_b")
        .agg(F.max("lists").alias("lists"))
    )
    return combined_df.orderBy(order_cols).limit(k)


def _explode_items(df: DataFrame, key: str, items: ColumnLike) -> DataFrame:
    return _filter_multi_item_rows(df, items).select(
        column(key).alias("list"), explode("items").alias("item")
    )


def _count_frequent_item_pairs(
    items_df: DataFrame, frequencies_df: DataFrame, min_support: int
) -> DataFrame:
    frequent_df = frequencies_df.filter(F.col("count") >= min_support).select("item")
    grouped_items = lookup_join(items_df, frequent_df, "item", "left_semi").groupBy(
        "list"
    )
    return pair_counts(grouped_items.agg(collect_list("item").alias("items")), "items")


def build_cooccurrence_edges(df: DataFrame, key: str, items: ColumnLike) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as linking all items that co-occur at least twice.

    Two items that share two arrays form a 4-cycle in the bipartite graph of arrays and items. Each cycle
    is found from its highest-degree vertex (Chiba and Nishizeki, 1985), so the cost per element is the
    smaller of the array length and the item frequency. This avoids generating all pairs for very long
    arrays or very frequent items.
    """
    arrays_df = (
        _filter_multi_item_rows(df, items)
        .groupBy("items")
        .agg(F.min(column(key)).alias("id"), F.count("*").alias("copies"))
    )
    items_df = materialize(arrays_df).selectExpr(
        "*", "size(items) AS length", "explode(items) AS name"
    )
    duplicate_array_edges_df = items_df.filter("copies > 1").selectExpr(
        "items[0] AS a", "name AS b"
    )

    frequencies_df = (
        items_df.groupBy("name")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    graph_df = materialize(
        lookup_join(
            items_df.select("id", "length", "name"), frequencies_df, "name", "inner"
        ).selectExpr("struct(length, id) AS list", "struct(frequency, name) AS item")
    )
    item_ranks_higher = F.col("item.frequency") >= F.col("list.length")
    item_edges_df = (
        _find_two_hop_paths(graph_df, "list", "item", item_ranks_higher)
        .groupBy(F.col("start.name").alias("a"), F.col("item.name").alias("b"))
        .count()
        .filter("count > 1")
        .select("a", "b")
    )
    # Link all items shared by two arrays to the smallest one. Each window is bounded by the array length.
    min_shared_item = F.min("item.name").over(Window.partitionBy("start", "list"))
    array_edges_df = _find_two_hop_paths(
        graph_df, "item", "list", ~item_ranks_higher
    ).select(min_shared_item.alias("a"), F.col("item.name").alias("b"))
    return (
        duplicate_array_edges_df.union(item_edges_df)
        .union(array_edges_df)
        .filter("a != b")
    )


def _find_two_hop_paths(
    graph_df: DataFrame, middle: str, end: str, start_condition: Column
) -> DataFrame:
    """Return paths ``(start, middle, end)`` where ``start`` ranks above both other vertices in degree order.

    In a graph with ``m`` edges, a vertex has at most ``sqrt(2 * m)`` higher-ranked neighbours.
    """
    starts_df = (
        graph_df.filter(start_condition)
        .groupBy(middle)
        .agg(collect_list(end).alias("starts"))
    )
    paths_df = lookup_join(graph_df, starts_df, middle, "inner").select(
        middle, end, explode("starts").alias("start")
    )
    return paths_df.filter(F.col(end) < F.col("start"))
