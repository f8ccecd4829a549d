"""Encode raw columns as numeric model features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    count,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from tablecraft.functions.columns import column, double_literal, nan_to_null_sql, quoted
from tablecraft.operators.encoding import TargetCodes
from tablecraft.operators.sampling import SEED, assign_random_fold
from tablecraft.sources import files
from tablecraft.sources.workspace import materialize

# Weight of the prior, in rows, when shrinking a category's target encoding towards the global mean.
SMOOTHING = 2.0
# Number of folds for out-of-fold target encoding of training rows.
ENCODING_FOLDS = 10
# Baseline row count for single-task training, and the maximum number of rows per task.
SINGLE_TASK_ROWS, MAX_TASK_ROWS = 1_000, 2_000_000

FEATURES = "_features"
LABEL = "_label"
PREDICTION = "_prediction"
_ENCODED_COLUMN_TEMPLATE = "_encoded_{}"
_ENCODINGS_SCHEMA = "column_name string, value string, codes array<double>"


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputes missing numeric values with the training mean and target-encodes string columns."""

    fills: Mapping[str, float]
    codes: TargetCodes | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        target: Column,
        fold: Column,
        smoothing: float = SMOOTHING,
    ) -> "FeatureEncoder":
        """Fit fill values and target encodings on training rows only; ``fold`` is their ``target_encoding_fold``.

        Constant features are dropped unless every feature is constant. They carry no information, and a
        tree stops growing when it samples only constant features for a split.
        """
        string_cols = {
            name
            for name in features
            if isinstance(train_df.schema[name].dataType, StringType)
        }
        summary_exprs = [
            expr(_summary_sql(name, name in string_cols)) for name in features
        ]
        labelled_count, *summaries = train_df.agg(count(target), *summary_exprs).first()
        if not labelled_count:
            raise ValueError("there are no labelled rows to train on")
        feature_stats = dict(zip(features, summaries))
        selected_cols = [
            name for name in features if feature_stats[name].varies
        ] or features
        categorical_cols = [name for name in selected_cols if name in string_cols]
        fill_values = {
            name: feature_stats[name].mean or 0.0
            for name in selected_cols
            if name not in string_cols
        }
        encodings = (
            TargetCodes.fit(
                train_df,
                categorical_cols,
                target,
                fold,
                ENCODING_FOLDS,
                smoothing,
                "float",
            )
            if categorical_cols
            else None
        )
        return cls(fill_values, encodings)

    @property
    def inputs(self) -> list[str]:
        """The columns that ``transform`` reads."""
        return [*self.fills, *(self.codes.columns if self.codes else [])]

    @property
    def outputs(self) -> list[str]:
        """The columns that ``transform`` adds."""
        return [_ENCODED_COLUMN_TEMPLATE.format(name) for name in self.inputs]

    def transform(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add one double column per feature, with no missing values.

        Pass ``fold`` for training rows so that they are encoded out-of-fold, which prevents target leakage.
        """
        encoded_df = df
        if self.codes:
            # Encodings are null only when all training rows fall in one fold, in which case any constant works.
            encoded_cols = [
                _ENCODED_COLUMN_TEMPLATE.format(name) for name in self.codes.columns
            ]
            encoded_df = self.codes.encode(df, _ENCODED_COLUMN_TEMPLATE, fold)
            encoded_df = encoded_df.withColumns(
                {name: zeroifnull(column(name)) for name in encoded_cols}
            )
        impute_exprs = [
            f"coalesce({nan_to_null_sql(name)}, {double_literal(fill_value)}) AS {quoted(_ENCODED_COLUMN_TEMPLATE.format(name))}"
            for name, fill_value in self.fills.items()
        ]
        return encoded_df.selectExpr("*", *impute_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fill values and target encodings to a new directory."""
        metadata = {"fills": dict(self.fills)}
        if self.codes:
            self.codes.table.write.parquet(f"{path}/codes")
            metadata |= {"coded": self.codes.columns, "priors": self.codes.priors}
        files.write_json(spark, f"{path}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load a saved encoder."""
        metadata = files.read_json(spark, f"{path}/encoder.json")
        if "coded" not in metadata:
            return cls(metadata["fills"], None)
        encodings_df = spark.read.schema(_ENCODINGS_SCHEMA).parquet(f"{path}/codes")
        return cls(
            metadata["fills"],
            TargetCodes(encodings_df, metadata["coded"], metadata["priors"]),
        )


def target_encoding_fold(keys: Sequence[str]) -> Column:
    """Return the fold held out when target-encoding a training row. It is independent of any validation folds."""
    return assign_random_fold(keys, ENCODING_FOLDS, SEED + 1)


def _summary_sql(name: str, is_string: bool) -> str:
    if is_string:
        col_sql = quoted(name)
        return f"struct(min({col_sql}) < max({col_sql}) OR count({col_sql}) BETWEEN 1 AND count(*) - 1 AS varies)"
    # Casting to single precision hides differences due to summation order, so refits are reproducible.
    value_sql = nan_to_null_sql(name)
    return f"struct(min({value_sql}) < max({value_sql}) AS varies, float(avg({value_sql})) AS mean)"


def feature_vector(columns: Sequence[str], output_col: str) -> Column:
    """Assemble double columns with no missing values into an MLlib vector with size metadata."""
    values = expr(f"array({', '.join(map(quoted, columns))})")
    return array_to_vector(values).alias(
        output_col, metadata={"ml_attr": {"num_attrs": len(columns)}}
    )


def indicator_vector(positions: Column, size: int, output_col: str) -> Column:
    """Build a sparse multi-hot MLlib vector from sorted, one-based ``positions``. Null gives a zero vector.

    Spark has no built-in function for sparse vectors, but ``from_json`` can build one without leaving the JVM.
    """
    indices = F.transform(coalesce(positions, array()), lambda position: position - 1)
    fields = {"type": lit(0), "size": lit(size), "indices": indices}
    fields["values"] = array_repeat(lit(1), F.size(indices))
    json_col = to_json(
        struct(
            struct(*(value.alias(field) for field, value in fields.items())).alias(
                "vector"
            )
        )
    )
    vector = from_json(json_col, StructType().add("vector", VectorUDT()))["vector"]
    return vector.alias(output_col, metadata={"ml_attr": {"num_attrs": size}})


def num_training_partitions(row_count: int) -> int:
    """Return the number of partitions to use for iterative training on ``row_count`` rows.

    Each task adds fixed overhead to every iteration, so the count grows with the square root of the row count.
    It must not depend on the cluster size, because MLlib generates random numbers per partition.
    """
    return max(
        1,
        math.isqrt(row_count // SINGLE_TASK_ROWS),
        math.ceil(row_count / MAX_TASK_ROWS),
    )


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], row_count: int, columns: Sequence[Column]
) -> DataFrame:
    """Repartition and sort by ``keys``, then materialize ``columns``, so that seeded training is reproducible."""
    sorted_df = df.repartition(
        num_training_partitions(row_count), *keys
    ).sortWithinPartitions(*keys)
    return materialize(sorted_df.select(*columns))
