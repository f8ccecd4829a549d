"""Exact quantiles and box plot statistics for groups of any size.

Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory, and a full
sort would shuffle them all. This module first counts values in narrow histogram buckets to find the
bucket containing each quantile, then sorts only the values in those buckets in a second pass.

Null and NaN values are ignored, as are rows with a null grouping key.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from tablecraft.functions.columns import ColumnLike, nan_to_null, quoted
from tablecraft.operators.joins import Lookup, estimate_row_bytes
from tablecraft.operators.ordering import with_running_totals
from tablecraft.sources.workspace import materialize_with_metrics

IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
MEDIAN = {"median_value": 0.5}

# Log-scale buckets are 1% wide and numbered in value order. The natural log of a double's magnitude
# lies between -750 and 750, which bounds the bucket count.
_BUCKET_EXPR = "signum(value) * (zeroifnull(rint(100 * ln(abs(value)))) + 75000)"
_MAX_BUCKETS = 300_000


def summarize(
    df: DataFrame,
    value: ColumnLike = "value",
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per group with its counts, mean, sample standard deviation, min, max and exact quantiles.

    The output columns are ``null_rows``, ``filled_rows``, ``mean_value``, ``std_value``, ``min_value``, one
    per name in ``quantiles``, and ``max_value``. A quantile ``p`` is interpolated linearly at position
    ``p * (n - 1)`` among the ``n`` sorted values.
    """
    group_cols = [quoted(name) for name in group_by]
    values_df = df.select(*group_cols, nan_to_null(value).alias("value")).dropna(
        subset=group_cols
    )
    values_df = values_df.selectExpr("*", f"{_BUCKET_EXPR} AS band")
    resolved_df = _resolve_quantile_buckets(
        _compute_bucket_stats(values_df, group_by),
        values_df,
        group_by,
        quantiles.values(),
    )

    sum_squares_sql = "sum(filled * (variance + pow(try_divide(mass, filled) - try_divide(mass_total, filled_total), 2)))"
    return resolved_df.groupBy(*group_cols).agg(
        expr("zeroifnull(sum(rows - filled)) AS null_rows"),
        expr("zeroifnull(sum(filled)) AS filled_rows"),
        expr("try_divide(sum(mass), sum(filled)) AS mean_value"),
        expr(
            f"sqrt(try_divide(IF(min(low) = max(high), 0, {sum_squares_sql}), sum(filled) - 1)) AS std_value"
        ),
        F.min("low").alias("min_value"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max("high").alias("max_value"),
    )


def _compute_bucket_stats(values_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each bucket's counts, min, max and moments, plus exclusive and inclusive cumulative counts per group."""
    buckets_df = values_df.groupBy(*map(quoted, group_by), "band").agg(
        expr("count(*) AS rows"),
        expr("count(value) AS filled"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("zeroifnull(sum(value)) AS mass"),
        expr("var_pop(value) AS variance"),
    )
    cumulative_df = with_running_totals(
        buckets_df, ["band"], ["filled", "mass"], group_by, largest_group=_MAX_BUCKETS
    )
    return cumulative_df.selectExpr("*", "filled_through - filled AS filled_before")


def _resolve_quantile_buckets(
    buckets_df: DataFrame,
    values_df: DataFrame,
    group_by: Sequence[str],
    probabilities: Iterable[float],
) -> DataFrame:
    """Add ``value`` so that the first value whose cumulative count exceeds each target rank is exact.

    A bucket is expanded (``is_open``) if it contains a target rank and multiple distinct values. Its own
    ``value`` is null, and a row is added for each distinct value. All other buckets use their minimum.
    """
    ranks = [
        f"{round_fn}({_quantile_position_sql(probability)})"
        for probability in probabilities
        for round_fn in ("floor", "ceil")
    ]
    contains_rank_sql = " OR ".join(
        f"{rank} BETWEEN filled_before AND filled_through - 1" for rank in ranks
    )
    join_keys = [*group_by, "band"]
    lookup_cols = [*map(quoted, join_keys), "filled_before", "filled_total"]
    buckets_df, metrics = materialize_with_metrics(
        buckets_df.selectExpr("*", f"low < high AND ({contains_rank_sql}) AS is_open"),
        size=F.sum(
            when(
                col("is_open"),
                estimate_row_bytes(buckets_df.select(*lookup_cols).schema),
            )
        ),
        largest=expr("max(IF(is_open, filled, NULL))"),
    )
    bucket_values_df = buckets_df.selectExpr("*", "IF(is_open, NULL, low) AS value")
    if not metrics["largest"]:
        return bucket_values_df

    lookup = Lookup(
        buckets_df.filter("is_open").select(*lookup_cols), join_keys, metrics["size"]
    )
    counts_df = (
        lookup.attach(values_df, "inner")
        .groupBy(*lookup_cols, "value")
        .agg(count("*").alias("equal"))
    )
    cumulative_df = with_running_totals(
        counts_df, ["value"], ["equal"], join_keys, largest_group=metrics["largest"]
    )
    expanded_df = cumulative_df.selectExpr(
        *lookup_cols, "value", "filled_before + equal_through AS filled_through"
    )
    return bucket_values_df.unionByName(expanded_df, allowMissingColumns=True)


def _quantile_position_sql(probability: float) -> str:
    return f"{probability!r}D * (filled_total - 1)"


def _interpolate_quantile(probability: float) -> Column:
    position = _quantile_position_sql(probability)
    lower, upper = (
        f"min(IF(filled_through > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    interpolated = (
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
    return expr(f"IF({lower} = {upper}, {lower}, {interpolated})")


def median(df: DataFrame, value: ColumnLike) -> float | None:
    """Return the exact median of ``value`` across all rows."""
    return summarize(df, value, quantiles=MEDIAN).select("median_value").first()[0]


def compute_group_medians(
    df: DataFrame, value: ColumnLike, group_by: Sequence[str], output: str
) -> DataFrame:
    """Return the exact median of each group."""
    return summarize(df, value, group_by, {output: 0.5}).select(
        *map(quoted, [*group_by, output])
    )


def compute_approx_quartiles(
    df: DataFrame, group_by: Sequence[str], accuracy: int = 2500
) -> DataFrame:
    """Return ``filled_rows`` and approximate quartiles of ``value``, with relative rank error up to ``1 / accuracy``."""
    approx_quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return df.groupBy(*map(quoted, group_by)).agg(
        count("value").alias("filled_rows"),
        *(approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


class OutlierFences:
    """Per-group Tukey fences, ``iqr_multiplier`` interquartile ranges below ``q1`` and above ``q3``."""

    def __init__(
        self,
        quartiles_df: DataFrame,
        group_by: Sequence[str],
        iqr_multiplier: float = IQR_MULTIPLIER,
    ):
        margin = (col("q3") - col("q1")) * iqr_multiplier
        fences_df = quartiles_df.withColumns(
            {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
        )
        self._fences = Lookup.of(fences_df, group_by)

    def box_stats(self, df: DataFrame) -> DataFrame:
        """Return each group's quartiles and fences, with outlier counts and whiskers for the ``value`` column.

        Adds ``rows_below``, ``rows_above`` and their sum ``outlier_rows``. ``low_whisker`` and
        ``high_whisker`` are the minimum and maximum values within the fences (inclusive).
        """
        inlier_sql = "IF(value BETWEEN low_fence AND high_fence, value, NULL)"
        stats_df = (
            self._fences.attach(df, "inner")
            .groupBy(*map(quoted, self._fences.on))
            .agg(
                expr("count_if(value < low_fence) AS rows_below"),
                expr("count_if(value > high_fence) AS rows_above"),
                expr(f"min({inlier_sql}) AS low_whisker"),
                expr(f"max({inlier_sql}) AS high_whisker"),
            )
        )
        box_stats_df = self._fences.attach(stats_df, "inner", even_keys=True)
        return box_stats_df.selectExpr("*", "rows_below + rows_above AS outlier_rows")

    def outlying_rows(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``value`` is strictly outside their group's fences."""
        outliers_df = self._fences.attach(df, "inner").filter(
            "value < low_fence OR value > high_fence"
        )
        return outliers_df.select(*map(quoted, df.columns))
