"""Deterministic sampling, holdout splits and cross-validation folds that are independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import floor, lit, row_number, when

from tablecraft.functions.columns import quoted
from tablecraft.functions.numbers import seeded_uniform
from tablecraft.operators.ordering import GROUP_SIZE, ORDINAL, with_running_totals

SEED = 123
HOLDOUT_FRACTION = 0.2


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement (all rows if there are fewer), numbered by ``draw_no``."""
    order_cols = ["_draw", *map(quoted, keys)]
    sampled_df = (
        df.withColumn("_draw", seeded_uniform(keys, seed))
        .orderBy(*order_cols)
        .limit(size)
    )
    return sampled_df.withColumn(
        "draw_no", row_number().over(Window.orderBy(*order_cols))
    ).drop("_draw")


def is_holdout(
    keys: Sequence[str], fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that is true with probability ``fraction``, based only on the row's keys and the seed."""
    return seeded_uniform(keys, seed) < fraction


def split_name(
    keys: Sequence[str],
    has_label: Column,
    default: str = "score",
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return ``holdout`` or ``train`` for labelled rows, and ``default`` for unlabelled rows."""
    labelled_split = when(is_holdout(keys, fraction, seed), "holdout").otherwise(
        "train"
    )
    return when(has_label, labelled_split).otherwise(default)


def assign_random_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Return a fold index from 0 to ``num_folds - 1``, based only on the row's keys and the seed."""
    return floor(seeded_uniform([*keys, lit("fold")], seed) * num_folds).cast("int")


def with_stratified_fold(
    df: DataFrame, label: str, key: str, num_folds: int, output: str = "fold"
) -> DataFrame:
    """Split each class, ordered by the unique ``key``, evenly into ``num_folds`` contiguous folds numbered from 0."""
    numbered_df = with_running_totals(df, [key], group_by=[label])
    fold_sql = (
        f"int(({num_folds} * ({ORDINAL} - 1)) DIV {GROUP_SIZE}) AS {quoted(output)}"
    )
    return numbered_df.selectExpr(*map(quoted, df.columns), fold_sql)
