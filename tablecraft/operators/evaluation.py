"""Model-agnostic evaluation metrics computed from plain label and score columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tablecraft.functions.columns import ColumnLike, column, flag, nan_to_null, quoted
from tablecraft.functions.numbers import ratio_or_zero
from tablecraft.operators.aggregates import best_by
from tablecraft.operators.ordering import ORDINAL, with_running_totals

_CONFUSION_METRICS = (
    "tp + fn AS positives",
    "tn + fp AS negatives",
    *("tp", "tn", "fp", "fn"),
    "zeroifnull(try_divide(tp + tn, tp + tn + fp + fn)) AS accuracy",
    "zeroifnull(try_divide(tp, tp + fp)) AS precision_score",
    "zeroifnull(try_divide(tp, tp + fn)) AS recall_score",
    "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)) AS f1_score",
)


def build_regression_metrics(
    actual: ColumnLike, predicted: ColumnLike
) -> dict[str, Column]:
    """Build ``mae``, ``mse``, ``rmse``, ``r2`` and ``mape`` aggregates over rows where both values are present.

    ``mape`` is a fraction and skips actual values of 0. ``r2`` is null if the actual values are constant.
    """
    error = nan_to_null(predicted) - nan_to_null(actual)
    actual = when(error.isNotNull(), column(actual))
    mse = avg(error * error)
    return {
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
        "mape": avg(F.abs(try_divide(error, actual))),
    }


def evaluate_regression(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike
) -> dict[str, float | None]:
    """Evaluate the ``build_regression_metrics`` aggregates over ``df`` and return them as a dict."""
    metric_exprs = build_regression_metrics(actual, predicted)
    return (
        df.agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
        .first()
        .asDict()
    )


def compute_confusion_metrics(
    df: DataFrame, label: str, predicted: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix metrics per group from a boolean prediction, with 1 as the positive label.

    The columns are ``positives``, ``negatives``, ``tp``, ``tn``, ``fp``, ``fn``, ``accuracy``,
    ``precision_score``, ``recall_score`` and ``f1_score``. Undefined rates are reported as 0.
    """
    actual = column(label)
    group_cols = [quoted(name) for name in group_by]
    counts_df = df.groupBy(*group_cols).agg(
        *_build_confusion_counts(flag(actual == 1), flag(actual == 0), predicted)
    )
    return counts_df.selectExpr(*group_cols, *_CONFUSION_METRICS)


def _build_confusion_counts(
    positives: Column, negatives: Column, predicted: Column
) -> list[Column]:
    """Build confusion matrix aggregates from per-row counts of actual ``positives`` and ``negatives``."""
    cells = {
        "tp": (positives, predicted),
        "tn": (negatives, ~predicted),
        "fp": (negatives, predicted),
        "fn": (positives, ~predicted),
    }
    return [
        zeroifnull(F.sum(when(condition, count))).alias(name)
        for name, (count, condition) in cells.items()
    ]


class BinaryScoreEvaluator:
    """Evaluator for binary classification scores, with one exact curve point per distinct score.

    Label 1 is positive and label 0 is negative. Rows with any other label or a missing score are
    excluded, and tied scores share a threshold. The input is scanned once; all curves and metrics
    are derived from the per-score counts.
    """

    def __init__(
        self, df: DataFrame, label: str, score: ColumnLike, group_by: Sequence[str] = ()
    ):
        self._groups = [quoted(name) for name in group_by]
        actual = column(label)
        score_counts_df = (
            df.filter(actual.isin(0, 1) & nan_to_null(score).isNotNull())
            .groupBy(*self._groups, nan_to_null(score).alias("threshold"))
            .agg(
                count_if(actual == 1).alias("hits"),
                count_if(actual == 0).alias("misses"),
            )
        )
        cumulative_df = with_running_totals(
            score_counts_df, [desc("threshold")], ["hits", "misses"], group_by
        )
        self._points = cumulative_df.withColumnsRenamed(
            {
                ORDINAL: "point_no",
                "hits_through": "tp",
                "misses_through": "fp",
                "hits_total": "positives",
                "misses_total": "negatives",
            }
        )

    def roc_curve(self) -> DataFrame:
        """Return true and false positive counts and rates for scores at or above each ``threshold``."""
        return self._points.selectExpr(
            *self._groups,
            "point_no",
            "threshold",
            "tp",
            "fp",
            "try_divide(tp, positives) AS true_positive_rate",
            "try_divide(fp, negatives) AS false_positive_rate",
        )

    def precision_recall_curve(self, boundary: float = 0.0) -> DataFrame:
        """Return precision and recall at each ``threshold``.

        ``nearest_zero`` flags the threshold closest to ``boundary`` across all groups. Ties go to the
        lower threshold.
        """
        distance = F.abs(col("threshold") - boundary)
        nearest_threshold = self._points.agg(
            best_by("threshold", distance, "threshold", lowest=True)
        ).scalar()
        return self._points.select(
            *self._groups,
            "point_no",
            "threshold",
            F.expr("tp / (tp + fp) AS precision_score"),
            ratio_or_zero("tp", "positives").alias("recall_score"),
            (col("threshold") == nearest_threshold).alias("nearest_zero"),
        )

    def metrics(self, boundary: float = 0.0) -> DataFrame:
        """Return the ``compute_confusion_metrics`` columns for ``score > boundary``, plus three ranking metrics.

        ``roc_auc`` gives ties half credit. ``label_average_precision`` is ``average_precision`` with
        the 0/1 prediction as the score. All three are null if either class is absent.
        """
        totals_df = self._points.groupBy(*self._groups).agg(
            *_build_confusion_counts(
                col("hits"), col("misses"), col("threshold") > boundary
            ),
            F.expr("sum(misses * (tp - hits / 2)) AS pairs_won"),
            F.expr("sum(hits * (tp / (tp + fp))) AS precision_sum"),
        )
        prevalence_sql = "positives / (positives + negatives)"
        ranking_metrics = {
            "roc_auc": "pairs_won / positives / negatives",
            "average_precision": "precision_sum / positives",
            "label_average_precision": f"recall_score * precision_score + (1 - recall_score) * {prevalence_sql}",
        }
        has_both_classes = F.expr("positives > 0 AND negatives > 0")
        return (
            totals_df.selectExpr(
                *self._groups, *_CONFUSION_METRICS, "pairs_won", "precision_sum"
            )
            .withColumns(
                {
                    name: when(has_both_classes, F.expr(sql))
                    for name, sql in ranking_metrics.items()
                }
            )
            .drop("pairs_won", "precision_sum")
        )
