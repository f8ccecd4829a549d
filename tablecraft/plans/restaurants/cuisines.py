"""Features derived from each restaurant's list of cuisines."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from tablecraft.functions.columns import flag
from tablecraft.functions.numbers import percent
from tablecraft.operators.encoding import fit_label_encoder
from tablecraft.operators.quantiles import median
from tablecraft.operators.vocabulary import (
    MultiHotEncoder,
    ItemFlags,
    fit_multi_hot_encoder,
    in_head,
    in_tail,
    rank_items,
)
from tablecraft.plans.restaurants.steps import Transform
from tablecraft.session import run_concurrently

COMMON_SHARE = 0.3
RARE_SHARE = 0.02
INDICATOR_PREFIX = "serves_"


def fit_cuisine_features(restaurants: DataFrame) -> Transform:
    """Fit a transform that adds the basic cuisine features.

    These are the null flag ``empty_cuisine_style``, the median-imputed ``count_cuisine_style`` and the
    label-encoded ``code_cuisine_style``.
    """
    cuisine_count = array_size("cuisines")

    def with_cuisine_label(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "code_cuisine_style",
            when(col("cuisines").isNotNull(), col("cuisine_style")),
        )

    median_count, encoder = run_concurrently(
        restaurants.sparkSession,
        [
            lambda: median(restaurants, cuisine_count),
            lambda: fit_label_encoder(
                with_cuisine_label(restaurants), ["code_cuisine_style"], "bigint"
            ),
        ],
    )
    features = {
        "empty_cuisine_style": flag(col("cuisines").isNull()),
        "count_cuisine_style": coalesce(
            cuisine_count.cast("double"), lit(median_count)
        ),
    }
    return lambda df: encoder.encode(with_cuisine_label(df.withColumns(features)))


def fit_cuisine_rarity(
    ranked: DataFrame,
    common_share: float = COMMON_SHARE,
    rare_share: float = RARE_SHARE,
) -> Transform:
    """Fit a transform that adds ``rife_cuisine_style`` and ``rare_cuisine_style`` flags from ``rank_items`` output."""
    item_flags = ItemFlags(
        ranked.select(
            "item",
            in_head(common_share).alias("rife_cuisine_style"),
            in_tail(rare_share).alias("rare_cuisine_style"),
        )
    )
    flag_cols = {name: flag(col(name) > 0) for name in item_flags.names}
    return lambda df: item_flags.with_counts(df, "cuisines", "row_id").withColumns(
        flag_cols
    )


def count_cuisines(restaurants: DataFrame) -> DataFrame:
    """Return each cuisine's count, rank, percentage of the total, and common and rare flags."""
    return rank_items(restaurants, "cuisines").select(
        col("item").alias("cuisine"),
        "occurrences",
        "place",
        percent("occurrences", "grand_total").alias("percent_of_total"),
        in_head(COMMON_SHARE).alias("is_common"),
        in_tail(RARE_SHARE).alias("is_rare"),
    )


def cuisine_indicators(
    ranked: DataFrame,
    coverage: float = 1.0,
    allowed: Collection[str] | None = None,
    sparse: bool = False,
) -> MultiHotEncoder:
    """Fit a multi-hot encoder on ``rank_items`` output for the most frequent cuisines that reach ``coverage``."""
    return fit_multi_hot_encoder(
        ranked, "row_id", coverage, allowed, INDICATOR_PREFIX, sparse
    )
