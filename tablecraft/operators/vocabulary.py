"""Item frequencies, head/tail selection and multi-hot encoding for array columns."""

import re
from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from tablecraft.functions.columns import (
    ColumnLike,
    column,
    nested_literal,
    quoted,
    string_literal,
)
from tablecraft.operators.cleaning import with_pushdown_barrier
from tablecraft.operators.joins import Lookup
from tablecraft.operators.ordering import ORDINAL, with_running_totals, with_row_number
from tablecraft.sources.tables import create_literal_table

INLINE_ITEMS = 20_000
MAX_INDICATOR_COLUMNS = 10_000


def rank_items(df: DataFrame, items_col: ColumnLike) -> DataFrame:
    """Return one row per ``item`` with its ``occurrences``, rank (``place``) and cumulative counts.

    Items are ordered by descending frequency, then by value. ``occurrences_before`` and ``occurrences_after``
    sum the preceding and following items. ``grand_total`` counts all occurrences plus one per null array.
    """
    item_array = coalesce(column(items_col), array(lit(None)))
    counts = (
        df.select(explode(item_array).alias("item"))
        .groupBy("item")
        .agg(count("*").alias("entries"))
        .selectExpr("*", "IF(item IS NULL, 0, entries) AS occurrences")
    )
    ranked_items = with_running_totals(
        counts, [desc("occurrences"), "item"], ["entries", "occurrences"]
    )
    return ranked_items.filter("item IS NOT NULL").selectExpr(
        "item",
        "occurrences",
        f"{ORDINAL} AS place",
        "occurrences_through - occurrences AS occurrences_before",
        "occurrences_total - occurrences_through AS occurrences_after",
        "entries_total AS grand_total",
    )


def in_head(share: float) -> Column:
    """Return a predicate on ``rank_items`` output for the most frequent items covering ``share``.

    The item that crosses the threshold is included.
    """
    return col("occurrences_before") < col("grand_total") * lit(Decimal(str(share)))


def in_tail(share: float) -> Column:
    """Return a predicate on ``rank_items`` output for the least frequent items covering ``share``.

    The item that crosses the threshold is included.
    """
    return col("occurrences_after") < col("grand_total") * lit(Decimal(str(share)))


class ItemFlags:
    """Count flagged items in arrays, given a table with one row per ``item`` and one boolean column per flag.

    Up to ``INLINE_ITEMS`` flagged items are inlined in the query plan as hash sets to avoid a shuffle.
    Larger sets are joined to the exploded arrays.
    """

    def __init__(self, flags_df: DataFrame):
        self.names = [name for name in flags_df.columns if name != "item"]
        flagged_items = flags_df.filter(" OR ".join(map(quoted, self.names)))
        self._inline = flagged_items.take(INLINE_ITEMS + 1)
        self._lookup = (
            Lookup.of(flagged_items, "item")
            if len(self._inline) > INLINE_ITEMS
            else None
        )

    def with_counts(self, df: DataFrame, items_col: ColumnLike, key: str) -> DataFrame:
        """Add one column per flag counting each row's distinct items with that flag. ``key`` must be unique."""
        items_df = df.withColumn(
            "_items", array_distinct(coalesce(column(items_col), array()))
        )
        if self._lookup is None:
            return items_df.withColumns(
                {name: self._count_inline(name) for name in self.names}
            ).drop("_items")
        exploded_df = items_df.select(column(key), explode("_items").alias("item"))
        counts = (
            self._lookup.attach(exploded_df, "inner")
            .groupBy(column(key))
            .agg(
                *(count_if(column(name)).cast("int").alias(name) for name in self.names)
            )
        )
        return df.join(counts, key, "left").fillna(0, self.names)

    def _count_inline(self, name: str) -> Column:
        literals = ", ".join(
            sorted(string_literal(row["item"]) for row in self._inline if row[name])
        )
        return (
            expr(f"size(filter(_items, entry -> entry IN ({literals})))")
            if literals
            else lit(0)
        )


class WideMultiHotEncoder:
    """Multi-hot encode an array column as one named 0/1 column per vocabulary item."""

    def __init__(
        self, spark: SparkSession, vocabulary: Sequence[str], prefix: str = ""
    ):
        self._items = dict(
            zip(
                _make_unique_column_names([prefix + item for item in vocabulary]),
                vocabulary,
            )
        )
        entries = [
            {"position": position, "item": item, "column_name": name}
            for position, (name, item) in enumerate(self._items.items(), start=1)
        ]
        self.legend = create_literal_table(
            spark, entries, "position bigint, item string, column_name string"
        )

    def encode(self, df: DataFrame, items_col: str) -> DataFrame:
        """Replace the array column with indicator columns. A null array yields all zeros.

        Each item in a row is looked up once to build a bitmask, from which the indicators are read.
        """
        vocabulary = nested_literal(list(self._items.values()), "array<string>")
        positions = array_distinct(
            transform(column(items_col), lambda item: array_position(vocabulary, item))
        )
        bit_sql = "IF(position DIV 64 = word, shiftleft(1L, int(position % 64)), 0)"
        word_sql = f"zeroifnull(aggregate(_positions, 0L, (bits, position) -> bits | {bit_sql}))"
        bitmask = expr(
            f"transform(sequence(0, {len(self._items) // 64}), word -> {word_sql})"
        )
        indicators = [
            f"int(getbit(_words[{position // 64}], {position % 64})) AS {quoted(name)}"
            for position, name in enumerate(self._items, start=1)
        ]
        bitmask_df = with_pushdown_barrier(
            with_pushdown_barrier(df, "_positions", positions), "_words", bitmask
        )
        return bitmask_df.selectExpr("*", *indicators).drop(
            items_col, "_positions", "_words"
        )

    def gather(self, df: DataFrame, output: str) -> DataFrame:
        """Replace the indicator columns from ``encode`` with a single 0/1 array in ``legend`` order."""
        array_sql = f"CAST(array({', '.join(map(quoted, self._items))}) AS array<int>) AS {quoted(output)}"
        return df.selectExpr(
            *(quoted(name) for name in df.columns if name not in self._items), array_sql
        )


class SparseMultiHotEncoder:
    """Multi-hot encode an array column as its non-zero positions, keeping large vocabularies distributed."""

    def __init__(self, ranked_items: DataFrame, key: str, prefix: str = ""):
        self._key = key
        self._column = f"{prefix}positions"
        self._positions = Lookup.of(
            with_row_number(ranked_items, ["place"], "position").select(
                "position", "item"
            ),
            "item",
        )
        self.legend = self._positions.table

    def encode(self, df: DataFrame, items_col: str) -> DataFrame:
        """Replace the array column with its items' sorted ``legend`` positions, or null if none match."""
        exploded_df = df.select(
            column(self._key), explode(column(items_col)).alias("item")
        )
        positions = (
            self._positions.attach(exploded_df, "inner")
            .groupBy(column(self._key))
            .agg(sort_array(collect_set("position")).alias(self._column))
        )
        return df.drop(items_col).join(positions, self._key, "left")

    def gather(self, df: DataFrame, output: str) -> DataFrame:
        """Replace the positions column from ``encode`` with a dense 0/1 array in ``legend`` order."""
        indicator_sql = f"IF(array_contains({quoted(self._column)}, position), 1, 0)"
        indicators = expr(
            f"transform(sequence(1L, {self.legend.count()}), position -> {indicator_sql})"
        )
        return df.withColumn(output, indicators).drop(self._column)


MultiHotEncoder = WideMultiHotEncoder | SparseMultiHotEncoder


def fit_multi_hot_encoder(
    ranked_items: DataFrame,
    key: str,
    coverage: float = 1.0,
    allowed_items: Collection[str] | None = None,
    prefix: str = "",
    sparse: bool = False,
) -> MultiHotEncoder:
    """Fit an encoder on the most frequent items from ``rank_items`` that together reach ``coverage``.

    ``allowed_items`` further restricts the vocabulary, and ``key`` uniquely identifies the rows to encode.
    Unless ``sparse`` is set, each item gets its own column and exceeding ``MAX_INDICATOR_COLUMNS``
    raises ``ValueError``.
    """
    selected_items = ranked_items.filter(in_head(coverage))
    if allowed_items is not None:
        selected_items = selected_items.filter(col("item").isin(list(allowed_items)))
    if sparse:
        return SparseMultiHotEncoder(selected_items, key, prefix)
    vocabulary_rows = selected_items.select("place", "item").take(
        MAX_INDICATOR_COLUMNS + 1
    )
    if len(vocabulary_rows) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"more than {MAX_INDICATOR_COLUMNS} items cannot each have a column; pass sparse=True"
        )
    return WideMultiHotEncoder(
        ranked_items.sparkSession, [item for _, item in sorted(vocabulary_rows)], prefix
    )


def _make_unique_column_names(wanted: Sequence[str]) -> list[str]:
    """Sanitise column names and suffix duplicates, comparing case-insensitively as Spark does."""
    seen = set()
    names = []
    for base_name in (re.sub(r"\W+", "_", name) for name in wanted):
        name, suffix = base_name, 1
        while name.casefold() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.casefold())
        names.append(name)
    return names
