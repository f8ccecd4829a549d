"""Data cleaning: unions, deduplication, and handling of missing values and unseen categories."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, min_by, struct, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tablecraft.functions.columns import column, quoted
from tablecraft.operators.joins import Keys, normalize_keys, lookup_join


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting predicate pushdown recompute it.

    Spark inlines a regular column's expression into every filter that it pushes down. Generator
    output is never inlined, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(col_name, explode(array(expr)))


def normalize_missing(df: DataFrame, empty_text: bool = False) -> DataFrame:
    """Convert NaN to null in floating-point columns. With ``empty_text``, also convert empty strings."""
    select_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            select_exprs.append(f"nanvl({name}, NULL) AS {name}")
        elif empty_text and isinstance(field.dataType, StringType):
            select_exprs.append(f"nullif({name}, '') AS {name}")
        else:
            select_exprs.append(name)
    return df.selectExpr(*select_exprs)


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=[quoted(name) for name in columns or df.columns])


def drop_non_numeric(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop non-numeric columns, which a model cannot use, unless they are listed in ``keep``."""
    selected_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) or field.name in keep
    ]
    return df.selectExpr(*map(quoted, selected_cols))


def union_train_and_test(
    train_df: DataFrame, test_df: DataFrame, flag_col: str = "is_train"
) -> DataFrame:
    """Union by column name, flagging train rows with 1 and test rows with 0. Missing columns are null-filled."""
    return train_df.withColumn(flag_col, lit(1)).unionByName(
        test_df.withColumn(flag_col, lit(0)), allowMissingColumns=True
    )


def deduplicate_by_key(
    df: DataFrame, keys: Keys, order_by: str, count_col: str = "copies"
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key and add the key's row count as ``count_col``.

    Null keys are treated as equal. Uses an aggregate instead of a window so that a hot key is reduced
    to one row per input partition before the shuffle.
    """
    row_struct = struct(*map(quoted, df.columns))
    return (
        df.groupBy(*map(quoted, normalize_keys(keys)))
        .agg(
            min_by(row_struct, column(order_by)).alias("_first"),
            count("*").alias(count_col),
        )
        .select("_first.*", quoted(count_col))
    )


def replace_unseen_categories(
    df: DataFrame, col_name: str, reference_df: DataFrame, fallback: str = "OTHER"
) -> DataFrame:
    """Replace values of ``col_name`` that are null or absent from ``reference_df`` with ``fallback``."""
    categories_df = (
        reference_df.select(column(col_name)).distinct().withColumn("_seen", lit(True))
    )
    category_expr = when(col("_seen"), column(col_name)).otherwise(fallback)
    return (
        lookup_join(df, categories_df, col_name)
        .withColumn(col_name, category_expr)
        .select(*map(quoted, df.columns))
    )
