"""Measures of association between features, and between features and a class label."""

from collections.abc import Collection, Mapping, Sequence
from itertools import batched, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit

from tablecraft.functions.columns import column, nested_literal, nan_to_null, quoted
from tablecraft.operators.reshaping import fill_missing_combinations, melt
from tablecraft.sources.workspace import materialize

# 250,000 rows at the default Arrow batch size.
BATCHES_PER_CHUNK = 25

_PAIR_MOMENTS_SCHEMA = """
    a int, b int, rows long, products double,
    mean_a double, squares_a double, min_a double, max_a double,
    mean_b double, squares_b double, min_b double, max_b double"""


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``pair_rows`` count for each pair ``feature_a <= feature_b``.

    Each pair uses only the rows in which both values are present. The correlation is null if either
    column is constant on those rows.
    """
    sorted_cols = sorted(columns)
    feature_names = nested_literal(sorted_cols, "array<string>")
    # Merge per-chunk moments by shifting them from the chunk means to the global means (Chan et al., 1979).
    offset_exprs = [
        f"mean_{x} - try_divide(sum(rows * mean_{x}) OVER (PARTITION BY a, b), sum(rows) OVER (PARTITION BY a, b))"
        f" AS offset_{x}"
        for x in "ab"
    ]
    comoment_sql = "sum(products + rows * offset_a * offset_b)"
    denominator_sql = " * ".join(
        f"sqrt(sum(squares_{x} + rows * offset_{x} * offset_{x}))" for x in "ab"
    )
    return (
        _compute_pair_moments(df, sorted_cols)
        .selectExpr("*", *offset_exprs)
        .groupBy("a", "b")
        .agg(
            F.sum("rows").alias("pair_rows"),
            expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS both_vary"),
            expr(f"nanvl(try_divide({comoment_sql}, {denominator_sql}), NULL) AS r"),
        )
        .select(
            feature_names[col("a")].alias("feature_a"),
            feature_names[col("b")].alias("feature_b"),
            "pair_rows",
            expr(
                "IF(both_vary, IF(abs(r) > 1 OR a = b, signum(r), r), NULL) AS correlation"
            ),
        )
    )


def _compute_pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each pair of column indices ``a`` and ``b``, with one row per pair and chunk.

    Uses NumPy because hundreds of pairs would need too many aggregates for Spark's code generation.
    Each pair is centred on the means of its complete rows, which may be far from the full-column means.
    """
    num_cols = len(columns)

    def compute_chunk_moments(batches):
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            values = np.ascontiguousarray(pd.concat(chunk).to_numpy().T)
            valid_mask = ~np.isnan(values)
            moments = []
            for a, b in combinations_with_replacement(range(num_cols), 2):
                pair_mask = valid_mask[a] & valid_mask[b]
                if pair_mask.any():
                    x, y = values[a][pair_mask], values[b][pair_mask]
                    dx, dy = x - x.mean(), y - y.mean()
                    x_stats = (x.mean(), dx @ dx, x.min(), x.max())
                    y_stats = (y.mean(), dy @ dy, y.min(), y.max())
                    moments.append((a, b, len(x), dx @ dy, *x_stats, *y_stats))
            if moments:
                yield pd.DataFrame(moments)

    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns))
    )
    all_pairs_df = df.sparkSession.range(0, num_cols, 1, 1).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id), {num_cols - 1})) AS b", "0L AS rows"
    )
    return numeric_df.mapInPandas(
        compute_chunk_moments, _PAIR_MOMENTS_SCHEMA
    ).unionByName(all_pairs_df, allowMissingColumns=True)


def compute_pca_weights(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float] | None:
    """Compute each column's weight in the first principal component of the correlation matrix.

    The weight vector has unit length and its first non-zero entry is positive. Returns ``None`` if
    any correlation is undefined.
    """
    correlations = {
        frozenset(row[:2]): row["correlation"]
        for row in compute_correlations(df, columns).collect()
    }
    if None in correlations.values():
        return None
    corr_matrix = np.array(
        [[correlations[frozenset((a, b))] for b in columns] for a in columns]
    )
    weights = np.linalg.eigh(corr_matrix).eigenvectors[:, -1]
    weights *= np.sign(weights[np.abs(weights) > 1e-12][0])
    return dict(zip(columns, weights.tolist()))


def replace_with_principal_component(
    df: DataFrame,
    columns: Sequence[str],
    weights: Mapping[str, float] | None,
    output_col: str,
    keep: Collection[str] = (),
) -> DataFrame:
    """Replace ``columns`` with the weighted sum of their raw values, retaining any listed in ``keep``."""
    component = (
        sum(nan_to_null(name) * weights[name] for name in columns)
        if weights
        else lit(None)
    )
    return df.withColumn(output_col, component.cast("double")).drop(
        *(name for name in columns if name not in keep)
    )


def compute_anova_scores(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` and ``used_rows`` count for each numeric ``feature``.

    The score is null if there are fewer than two classes or the within-class variance is zero.
    """
    class_stats_df = (
        melt(df, features, keep=[label])
        .dropna()
        .groupBy("feature", column(label))
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            expr("IF(min(value) = max(value), 0, var_pop(value) * count(*)) AS within"),
        )
    )
    class_stats_df = materialize(class_stats_df)
    overall_means_df = class_stats_df.groupBy("feature").agg(
        expr("sum(rows * mean) / sum(rows) AS overall_mean")
    )
    ms_between_sql = "try_divide(sum(rows * pow(mean - overall_mean, 2)), count(*) - 1)"
    scores_df = (
        class_stats_df.join(broadcast(overall_means_df), "feature")
        .groupBy("feature")
        .agg(
            F.sum("rows").alias("used_rows"),
            expr(
                f"try_divide({ms_between_sql}, try_divide(sum(within), sum(rows) - count(*))) AS f_score"
            ),
        )
    )
    return fill_missing_combinations(scores_df, feature=features).fillna(
        {"used_rows": 0}
    )


def compute_mutual_information(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the mutual information, in nats, between each discrete feature and the label.

    This is the label's entropy minus its conditional entropy given the feature. Returns ``feature``,
    ``used_rows``, ``categories`` and ``mutual_information``.
    """
    string_df = df.select(
        column(label).alias("_class"),
        *(column(name).cast("string") for name in features),
    )
    contingency_df = materialize(
        string_df.unpivot(
            "_class", [quoted(name) for name in features], "feature", "category"
        )
        .dropna()
        .groupBy("feature", "category", "_class")
        .agg(count("*").alias("rows"))
    )
    # The entropy of a set of counts, multiplied by their sum.
    weighted_entropy = expr("sum(rows) * ln(sum(rows)) - sum(rows * ln(rows))")
    label_entropy_df = (
        contingency_df.groupBy("feature", "_class")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("feature")
        .agg(F.sum("rows").alias("used_rows"), weighted_entropy.alias("before"))
    )
    conditional_entropy_df = (
        contingency_df.groupBy("feature", "category")
        .agg(weighted_entropy.alias("after"))
        .groupBy("feature")
        .agg(count("*").alias("categories"), F.sum("after").alias("after"))
    )
    scores_df = label_entropy_df.join(
        broadcast(conditional_entropy_df), "feature"
    ).selectExpr(
        "feature",
        "used_rows",
        "categories",
        "IF(categories = 1, 0D, greatest((before - after) / used_rows, 0D)) AS mutual_information",
    )
    return fill_missing_combinations(scores_df, feature=features).fillna(
        {"used_rows": 0, "categories": 0}
    )
