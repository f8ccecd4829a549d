"""Unpivot columns into rows so a single aggregation job can process any number of columns."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, lit, struct

from tablecraft.functions.columns import (
    ColumnLike,
    column,
    nan_to_null_sql,
    quoted,
    string_literal,
)
from tablecraft.sources.tables import create_literal_table


def explode_named_values(
    name_col: str, value_col: str, columns: Mapping[str, ColumnLike] | Sequence[str]
) -> Column:
    """Return a generator column that emits one ``(name_col, value_col)`` row per column or named expression."""
    named_exprs = (
        columns.items() if isinstance(columns, Mapping) else zip(columns, columns)
    )
    return inline(
        array(
            *(
                struct(lit(name).alias(name_col), column(expr).alias(value_col))
                for name, expr in named_exprs
            )
        )
    )


def melt(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into ``(feature, value)`` rows, casting to double and replacing NaN with null."""
    structs = [
        f"named_struct('feature', {string_literal(name)}, 'value', {nan_to_null_sql(name)})"
        for name in features
    ]
    return df.selectExpr(*map(quoted, keep), f"inline(array({', '.join(structs)}))")


def fill_missing_combinations(
    report_df: DataFrame, **dimensions: Iterable[str]
) -> DataFrame:
    """Add null-filled rows for missing combinations of ``dimensions``. Expects at most one row per combination."""
    combinations = [
        dict(zip(dimensions, values)) for values in product(*dimensions.values())
    ]
    grid_df = create_literal_table(
        report_df.sparkSession,
        combinations,
        ", ".join(f"{name} string" for name in dimensions),
    )
    return grid_df.join(broadcast(report_df), list(dimensions), "left")
