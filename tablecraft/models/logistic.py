"""Logistic regression with balanced class weights."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tablecraft.functions.columns import column, double_literal, quoted, string_literal
from tablecraft.models.features import feature_vector, num_training_partitions
from tablecraft.operators.scaling import (
    SCALING_AGGREGATES,
    Scaler,
    compute_column_statistics,
)
from tablecraft.session import run_concurrently

log = logging.getLogger(__name__)

# Maps each penalty to (regularisation strength relative to the summed loss, L1 ratio).
PENALTIES = {"l1": (1.0, 1.0), "l2": (1.0, 0.0), "none": (0.0, 0.0)}
MAX_ITERATIONS = 300
TOLERANCE = 2e-7
# Below this tolerance the loss no longer changes in double precision, and the line search fails.
_MIN_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with standardised coefficients. ``scales`` holds each feature's mean and standard deviation.

    ``objective`` is the penalised loss per row at these coefficients, and ``max_gradient`` is the largest
    absolute component of its gradient. ``converged`` is true if that is within the requested tolerance.
    """

    penalty: str
    intercept: float
    coefficients: Mapping[str, float]
    scales: Mapping[str, tuple[float, float]]
    iterations: int
    objective: float = math.inf
    max_gradient: float = math.inf
    converged: bool = False

    def margin_sql(self) -> str:
        """Return the log-odds of class 1 as a SQL expression over the unscaled features."""
        terms = [
            f"{double_literal(self.coefficients[name] / stddev)} * ({quoted(name)} - {double_literal(mean)})"
            for name, (mean, stddev) in self.scales.items()
            if stddev
        ]
        return " + ".join([double_literal(self.intercept), *terms])

    def probability(self) -> Column:
        """Return the predicted probability of class 1."""
        return expr(f"1 / (1 + exp(-({self.margin_sql()})))")


class BalancedSample:
    """Standardised, class-weighted training data, reusable across fits. Requires a 0/1 label and no missing values."""

    def __init__(self, df: DataFrame, features: Sequence[str], label: str):
        statistics = compute_column_statistics(
            df, [*features, label], [*SCALING_AGGREGATES, "count", "sum"]
        )
        *_, row_count, positive_count = statistics.pop(label)
        self.rows = int(row_count)
        self._scaler = Scaler.from_moments(statistics)
        self._weighted = None
        if row_count and 0 < positive_count < row_count:
            class_size = when(column(label) == 1, positive_count).otherwise(
                row_count - positive_count
            )
            self._weighted = self._scaler.transform(df).select(
                *map(column, features),
                column(label).cast("double").alias("_y"),
                (row_count / 2 / class_size).alias("_w"),
            )

    def fit(
        self,
        penalty: str = "l2",
        max_iterations: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
    ) -> LogisticModel | None:
        """Minimise the weighted sum of losses plus the penalty. Return ``None`` if either class is absent.

        ``l1`` is the sum of absolute coefficients and ``l2`` is half the sum of their squares. The
        intercept is not penalised. MLlib uses its own stopping criterion, so the gradient is checked
        afterwards, and a fit that stopped too early is retried with a tighter solver tolerance.
        """
        if self._weighted is None:
            return None
        solver_tol = tolerance
        while True:
            model = self._measured(
                self._solve(penalty, max_iterations, max(solver_tol, _MIN_TOLERANCE)),
                tolerance,
            )
            if (
                model.converged
                or model.iterations >= max_iterations
                or solver_tol <= _MIN_TOLERANCE
            ):
                break
            solver_tol /= 10
        if not model.converged:
            log.warning(
                "the gradient is still %.2g after %d iterations",
                model.max_gradient,
                model.iterations,
            )
        return model

    def _solve(
        self, penalty: str, max_iterations: int, tolerance: float
    ) -> LogisticModel:
        strength, l1_ratio = PENALTIES[penalty]
        scales = self._scaler.scales
        train_df = self._weighted.select(
            feature_vector(list(scales), "features"), "_y", "_w"
        )
        mllib_model = LogisticRegression(
            labelCol="_y",
            weightCol="_w",
            regParam=strength / self.rows,
            elasticNetParam=l1_ratio,
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        ).fit(train_df.coalesce(num_training_partitions(self.rows)))
        coefficients = dict(zip(scales, mllib_model.coefficients.toArray().tolist()))
        return LogisticModel(
            penalty,
            mllib_model.intercept,
            coefficients,
            scales,
            mllib_model.summary.totalIterations,
        )

    def _measured(self, model: LogisticModel, tolerance: float) -> LogisticModel:
        """Return a copy of the model with its objective, gradient and convergence flag computed in one pass."""
        betas = list(model.coefficients.values())
        terms = [
            f"{double_literal(beta)} * {quoted(name)}"
            for name, beta in model.coefficients.items()
        ]
        margins = self._weighted.selectExpr(
            "*", f"{' + '.join([double_literal(model.intercept), *terms])} AS _z"
        )
        loss, intercept_grad, *grads = (
            margins.selectExpr("*", "_w * (1 / (1 + exp(-_z)) - _y) AS _r")
            .selectExpr(
                "avg(_w * (greatest(_z, 0) + log1p(exp(-abs(_z))) - _y * _z))",
                "avg(_r)",
                *(f"avg(_r * {quoted(name)})" for name in model.coefficients),
            )
            .first()
        )

        strength, l1_ratio = PENALTIES[model.penalty]
        l1 = strength * l1_ratio / self.rows
        l2 = strength * (1 - l1_ratio) / self.rows
        # L1 is not differentiable at zero, so use the subgradient: a zero coefficient is optimal if |grad| <= l1.
        abs_grads = [
            (
                abs(grad + l2 * beta + math.copysign(l1, beta))
                if beta
                else max(abs(grad) - l1, 0.0)
            )
            for grad, beta in zip(grads, betas)
        ]
        max_gradient = max([abs(intercept_grad), *abs_grads])
        objective = loss + sum(l1 * abs(beta) + l2 * beta**2 / 2 for beta in betas)
        return replace(
            model,
            objective=objective,
            max_gradient=max_gradient,
            converged=max_gradient <= tolerance,
        )


def fold_margins(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_folds: int,
    penalties: Sequence[str],
) -> DataFrame:
    """Return each row's label and ``margin`` for every combination of ``penalty`` and ``left_out`` fold.

    ``df`` must have a zero-based ``fold`` column. ``is_test`` flags the rows held out from each model.
    All models are scored in one pass, and any model that cannot be fitted produces null margins.
    """
    spark = df.sparkSession
    sample_tasks = [
        partial(BalancedSample, df.filter(f"fold != {fold}"), features, label)
        for fold in range(num_folds)
    ]
    samples = run_concurrently(spark, sample_tasks)
    trials = [(penalty, fold) for penalty in penalties for fold in range(num_folds)]
    models = run_concurrently(
        spark, [partial(samples[fold].fit, penalty) for penalty, fold in trials]
    )
    margins_sql = ", ".join(
        f"{string_literal(penalty)}, {fold}, double({model.margin_sql() if model else 'NULL'})"
        for (penalty, fold), model in zip(trials, models)
    )
    scored_df = df.selectExpr(
        quoted(label),
        "fold",
        f"stack({len(trials)}, {margins_sql}) AS (penalty, left_out, margin)",
    )
    return scored_df.withColumn("is_test", col("fold") == col("left_out"))
