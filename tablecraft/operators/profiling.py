"""Column profiling in a single job, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_estimate,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablecraft.functions.columns import column, nested_literal, quoted, recode
from tablecraft.functions.numbers import percent
from tablecraft.operators.aggregates import distinct_sketch

# Ratio of distinct counts between two sources above which ``many_more_values`` is set.
CARDINALITY_RATIO = 2


def profile_columns(df: DataFrame, exact: bool = True) -> DataFrame:
    """Return one row per column with its type, completeness and distinct count. NaN is treated as null.

    The output columns are ``column_name``, ``data_type``, ``total_rows``, ``null_rows``, ``filled_rows``,
    ``fill_percent``, ``distinct_values`` and ``is_constant``. An exact distinct count shuffles each
    distinct value once. With ``exact=False`` it is estimated using HyperLogLog and only the sketches are
    shuffled; all other metrics remain exact.
    """
    counts_df = _compute_exact_counts(df) if exact else _compute_approx_counts(df)
    fields = [
        {"column_name": field.name, "data_type": _get_type_name(field.dataType)}
        for field in df.schema
    ]
    field_info = get(
        nested_literal(fields, "array<struct<column_name string, data_type string>>"),
        "position",
    )
    return counts_df.select(
        field_info["column_name"].alias("column_name"),
        field_info["data_type"].alias("data_type"),
        "total_rows",
        (col("total_rows") - col("filled_rows")).alias("null_rows"),
        "filled_rows",
        percent("filled_rows", "total_rows").alias("fill_percent"),
        "distinct_values",
        "is_constant",
    )


def _compute_exact_counts(df: DataFrame) -> DataFrame:
    values_df = df.select(
        posexplode(_cast_columns_to_strings(df)).alias("position", "cell"),
        lit(1).alias("rows"),
    )
    # Add a zero-count placeholder per column so an empty table's columns still appear in the profile.
    placeholders_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0"
    )
    return (
        values_df.union(placeholders_df)
        .groupBy("position", "cell")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("position")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr("sum(IF(cell IS NULL, 0, rows)) AS filled_rows"),
            count("cell").alias("distinct_values"),
        )
        .withColumn("is_constant", col("distinct_values") == 1)
    )


def _compute_approx_counts(df: DataFrame) -> DataFrame:
    agg_exprs = []
    for field in df.schema:
        value = expr(_normalize_value_sql(field))
        agg_exprs.append(
            struct(
                count(value).alias("filled_rows"),
                hll_sketch_estimate(distinct_sketch(value)).alias("distinct_values"),
                (F.min(value) == F.max(value)).eqNullSafe(True).alias("is_constant"),
            )
        )
    return (
        df.agg(count("*").alias("total_rows"), array(*agg_exprs).alias("tallies"))
        .select("total_rows", posexplode("tallies").alias("position", "tally"))
        .select("position", "total_rows", "tally.*")
    )


def get_example_values(
    df: DataFrame, order_by: Sequence[str] = (), rows: int = 3
) -> dict[str, list[str | None]]:
    """Return each column's first ``rows`` values as strings or nulls. Rows are arbitrary without ``order_by``."""
    ordered_df = df.orderBy(*map(column, order_by)) if order_by else df
    first_rows = ordered_df.select(_cast_columns_to_strings(df)).take(rows)
    return {
        name: [row[0][position] for row in first_rows]
        for position, name in enumerate(df.columns)
    }


def classify_columns(
    df: DataFrame, role_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``column_name``, ``distinct_values`` and a ``column_role`` inferred from type and cardinality.

    Unless set in ``role_overrides``, the role is ``dropped`` for constant columns and otherwise ``time``,
    ``binary`` (numeric with two distinct values), ``numeric``, ``categorical`` or ``other``.
    """
    type_role = recode(
        "column_name",
        {field.name: _infer_role_from_type(field.dataType) for field in df.schema},
    )
    inferred_role = (
        when(col("is_constant"), "dropped")
        .when((type_role == "numeric") & (col("distinct_values") == 2), "binary")
        .otherwise(type_role)
    )
    role = coalesce(recode("column_name", role_overrides or {}), inferred_role)
    return profile_columns(df).select(
        "column_name", "distinct_values", role.alias("column_role")
    )


def compare_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Join two named profiles on ``column_name``, returning ``<source>_type`` and ``<source>_distinct`` for each.

    ``types_differ`` is also true for columns missing from either source. ``many_more_values`` flags columns
    whose distinct count in the first source exceeds ``CARDINALITY_RATIO`` times that in the second.
    """
    left_source, right_source = profiles
    left_df, right_df = (
        profile_df.select(
            "column_name",
            col("data_type").alias(f"{source}_type"),
            col("distinct_values").alias(f"{source}_distinct"),
        )
        for source, profile_df in profiles.items()
    )
    type_cols = [column(f"{source}_type") for source in (left_source, right_source)]
    left_count = column(f"{left_source}_distinct")
    right_count = column(f"{right_source}_distinct")
    return left_df.join(right_df, "column_name", "full").select(
        "column_name",
        *type_cols,
        left_count,
        right_count,
        (~type_cols[0].eqNullSafe(type_cols[1])).alias("types_differ"),
        ((right_count > 0) & (left_count > right_count * CARDINALITY_RATIO))
        .eqNullSafe(True)
        .alias("many_more_values"),
    )


def _normalize_value_sql(field: StructField) -> str:
    """Return SQL that normalizes a field so equal values have the same representation."""
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0.
        return f"nanvl({name}, NULL) + 0"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({name})"
    return name


def _cast_columns_to_strings(df: DataFrame) -> Column:
    return expr(
        "array("
        + ", ".join(f"string({_normalize_value_sql(field)})" for field in df.schema)
        + ")"
    )


def _get_type_name(data_type: DataType) -> str:
    return data_type.simpleString().partition("<")[0]


def _infer_role_from_type(data_type: DataType) -> str:
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    if isinstance(data_type, (NumericType, BooleanType)):
        return "numeric"
    return "categorical" if isinstance(data_type, StringType) else "other"
