"""Label encoding and target encoding for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    try_divide,
    zeroifnull,
)

from tablecraft.functions.columns import ColumnLike, column, quoted, recode
from tablecraft.operators.joins import Lookup, fits_broadcast, build_partitioned_lookups
from tablecraft.operators.ordering import with_row_number

# Mappings up to this size (about 100 categories) are faster to inline as an expression than to join.
MAX_INLINE_BYTES = 8192

_KEY_PREFIX = "_key_of_"


class LabelEncoder:
    """Categorical encoder backed by a mapping table of ``column_name``, ``value`` and ``code``.

    The table stays distributed, so columns can have any cardinality. Each column's mapping is sized
    separately and applied as an inline expression, a broadcast join or a salted join.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        fallback: float | list,
        keys_like: DataFrame | None = None,
    ):
        """Build the per-column lookups. ``fallback`` is the code for nulls and unseen values."""
        self.columns = list(columns)
        self.fallback = fallback
        self.table, column_lookups = build_partitioned_lookups(
            table, "column_name", columns, "value"
        )
        self._inline: dict[str, dict[str, float]] = {}
        self._lookups: dict[str, Lookup] = {}
        for name, lookup in column_lookups.items():
            if lookup.size_in_bytes <= MAX_INLINE_BYTES and fits_broadcast(
                table.sparkSession, lookup.size_in_bytes
            ):
                self._inline[name] = {}
            else:
                codes_df = lookup.table.select("value", "code").toDF(
                    name, _get_code_column_name(name)
                )
                self._lookups[name] = Lookup(
                    codes_df, name, lookup.size_in_bytes, keys_like
                )
        for row in self.table.filter(
            col("column_name").isin(list(self._inline))
        ).collect():
            self._inline[row["column_name"]][row["value"]] = row["code"]

    def encode(self, df: DataFrame, output_template: str = "{}") -> DataFrame:
        """Encode each column into the column named by ``output_template``, overwriting the input by default."""
        code_type = self.table.schema["code"].dataType.simpleString()
        code_exprs = {
            name: recode(name, mapping, code_type)
            for name, mapping in self._inline.items()
        }
        joined_df = df
        for name, lookup in self._lookups.items():
            joined_df, code_exprs[name] = lookup.attach(joined_df), column(
                _get_code_column_name(name)
            )
        fallback = lit(self.fallback).cast(code_type)
        encoded_cols = {
            output_template.format(name): coalesce(code_exprs[name], fallback)
            for name in self.columns
        }
        return joined_df.withColumns(encoded_cols).selectExpr(
            *map(quoted, dict.fromkeys([*df.columns, *encoded_cols]))
        )


def fit_label_encoder(
    df: DataFrame, columns: Sequence[str], code_type: str = "int"
) -> LabelEncoder:
    """Fit an encoder that maps each string column's values to 0, 1, 2, ... in code-point order, and null to -1."""
    numbered_df = with_row_number(
        _unpivot_categories(df, columns).distinct(),
        ["value"],
        "position",
        ["column_name"],
    )
    codes_df = numbered_df.select(
        "column_name", "value", (col("position") - 1).cast(code_type).alias("code")
    )
    return LabelEncoder(codes_df, columns, -1, keys_like=df)


class TargetCodes:
    """Mean target encoder (Micci-Barreca, 2001) with out-of-fold encodings to prevent target leakage.

    ``table`` has a ``column_name``, a nullable ``value`` and a ``codes`` array. The first element is fitted
    on all rows, and each later element excludes one fold. ``priors`` holds the corresponding overall target
    means, which are used for unseen values. Both are null where there was no training data.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        priors: list[float | None],
        keys_like: DataFrame | None = None,
    ):
        self.columns, self.priors = list(columns), priors
        keyed_df = table.select(
            concat(lit(_KEY_PREFIX), "column_name").alias("column_name"),
            _to_null_safe_key("value").alias("value"),
            col("codes").alias("code"),
        )
        keys_like = None if keys_like is None else self._with_keys(keys_like)
        self._book = LabelEncoder(
            keyed_df, [_KEY_PREFIX + name for name in columns], priors, keys_like
        )
        self.table = self._book.table.selectExpr(
            f"substr(column_name, {len(_KEY_PREFIX) + 1}) AS column_name",
            "IF(value = '', NULL, substr(value, 2)) AS value",
            "code AS codes",
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        target: ColumnLike,
        fold: ColumnLike,
        folds: int,
        smoothing: float,
        precision: str = "double",
    ) -> "TargetCodes":
        """Fit target encodings for string columns. ``fold`` values range from 0 to ``folds - 1``.

        Each mean is shrunk towards the prior with a pseudo-count of ``smoothing`` to regularize rare
        categories. All columns and folds share one pre-aggregated shuffle. Set ``precision`` to
        ``float`` to make the encodings independent of summation order.
        """
        train_df = df.select(
            *map(column, columns),
            column(target).alias("_target"),
            column(fold).alias("_fold"),
        )
        target_exprs = [
            col("_target"),
            *(
                F.expr(f"IF(_fold = {held_out}, NULL, _target)")
                for held_out in range(folds)
            ),
        ]
        priors = list(
            train_df.select(
                *(avg(expr).cast(precision) for expr in target_exprs)
            ).first()
        )
        smoothed_means = [
            try_divide(
                zeroifnull(F.sum(expr)) + lit(prior) * smoothing,
                count(expr) + smoothing,
            )
            for expr, prior in zip(target_exprs, priors)
        ]
        categories_df = train_df.unpivot(
            ["_target", "_fold"], list(map(quoted, columns)), "column_name", "value"
        )
        rounded_means = (
            array(*smoothed_means).cast(f"array<{precision}>").cast("array<double>")
        )
        return cls(
            categories_df.groupBy("column_name", "value").agg(
                rounded_means.alias("codes")
            ),
            columns,
            priors,
            df,
        )

    def encode(
        self, df: DataFrame, output_template: str = "{}", fold: ColumnLike | None = None
    ) -> DataFrame:
        """Encode each column into the column named by ``output_template``, overwriting the input by default.

        Rows with a ``fold`` get out-of-fold encodings. Other rows get the encodings fitted on all training rows.
        """
        code_index = (
            lit(0) if fold is None else zeroifnull(column(fold) + 1).cast("int")
        )
        encoded_cols = {
            output_template.format(name): get(column(_KEY_PREFIX + name), code_index)
            for name in self.columns
        }
        return (
            self._book.encode(self._with_keys(df))
            .withColumns(encoded_cols)
            .drop(*self._book.columns)
        )

    def _with_keys(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {_KEY_PREFIX + name: _to_null_safe_key(name) for name in self.columns}
        )


def _to_null_safe_key(col_name: str) -> Column:
    """Build a null-safe join key: null becomes an empty string and other values are prefixed with ``=``."""
    return coalesce(concat(lit("="), column(col_name)), lit(""))


def _unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(map(quoted, columns)), "column_name", "value").filter(
        "value IS NOT NULL"
    )


def _get_code_column_name(col_name: str) -> str:
    return f"_code_of_{col_name}"
