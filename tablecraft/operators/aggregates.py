"""Top-row, min/max and group-size operators that use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hll_sketch_agg,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tablecraft.functions.columns import ColumnLike, column, quoted
from tablecraft.operators.joins import Keys, Lookup, normalize_keys, lookup_join
from tablecraft.operators.reshaping import explode_named_values
from tablecraft.sources.workspace import materialize, materialize_with_metrics

# 2 ** 14 registers: a standard error of 0.8 percent, and practically exact for small counts.
SKETCH_PRECISION = 14


def best_by(
    value: ColumnLike,
    measure: ColumnLike,
    tie_breaker: ColumnLike,
    lowest: bool = False,
) -> Column:
    """Build an aggregate that returns ``value`` from the row with the highest non-null ``measure``.

    Set ``lowest`` to use the lowest measure instead. Ties are broken by the smallest ``tie_breaker``.
    The result is null if every measure is null.
    """
    measure = column(measure)
    sort_key = struct(
        (measure if lowest else -measure).alias("measure"),
        column(tie_breaker).alias("tie"),
    )
    return min_by(column(value), when(measure.isNotNull(), sort_key))


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values, including empty strings, into a mergeable HyperLogLog sketch."""
    value = column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def value_counts(df: DataFrame, keys: Keys, output_col: str = "rows") -> DataFrame:
    """Count the rows for each distinct key combination, excluding rows with a null key."""
    key_cols = [quoted(key) for key in normalize_keys(keys)]
    return (
        df.dropna(subset=key_cols).groupBy(*key_cols).agg(count("*").alias(output_col))
    )


def group_sizes(df: DataFrame, key: str, output_col: str) -> Lookup:
    """Build a lookup of row counts per key. Rows with a null key get a null count when joined."""
    return Lookup.of(value_counts(df, key, output_col), key, keys_like=df)


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as constant columns, evaluating ``df`` only once."""
    agg_schema = df.agg(*(expr.alias(name) for name, expr in aggregates.items())).schema
    materialized_df, metrics = materialize_with_metrics(df, **aggregates)
    return materialized_df.withColumns(
        {
            field.name: lit(metrics[field.name]).cast(field.dataType)
            for field in agg_schema
        }
    )


def is_above_mean(df: DataFrame, measure: str) -> Column:
    """Return a predicate that is true where ``measure`` is strictly above its mean over ``df``."""
    return column(measure) > df.agg(avg(column(measure))).scalar()


def get_min_max_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return all rows at each measure's maximum or minimum, adding ``measure``, ``side`` and ``amount``."""
    agg_specs = [(name, agg_func) for name in measures for agg_func in ("max", "min")]
    extrema = df.selectExpr(
        *(f"{agg_func}({quoted(name)})" for name, agg_func in agg_specs)
    ).first()
    match_structs = [
        struct(
            lit(name).alias("measure"),
            lit(agg_func).alias("side"),
            when(column(name) == lit(extremum), column(name)).alias("amount"),
        )
        for (name, agg_func), extremum in zip(agg_specs, extrema)
    ]
    return df.select("*", inline(array(*match_structs))).filter(
        col("amount").isNotNull()
    )


def get_top_rows_per_group(
    df: DataFrame, keys: Keys, measures: Sequence[str]
) -> DataFrame:
    """Return the rows with the highest ``score`` per group and ``measure``, including ties."""
    materialized_df = materialize(df)
    group_max_df = materialized_df.groupBy(*map(quoted, normalize_keys(keys))).agg(
        *(F.max(column(name)).alias(f"_highest_{name}") for name in measures)
    )
    top_scores = {
        name: when(column(name) == column(f"_highest_{name}"), column(name))
        for name in measures
    }
    other_cols = [quoted(name) for name in df.columns if name not in measures]
    scores_df = lookup_join(materialized_df, group_max_df, keys, "inner").select(
        *other_cols, explode_named_values("measure", "score", top_scores)
    )
    return scores_df.filter("score IS NOT NULL")
