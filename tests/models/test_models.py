from dataclasses import replace

import numpy as np
import pytest
from tablecraft.models.logistic import PENALTIES, BalancedSample
from tests.models.newton import fit_balanced_logistic
from tests.models.support import FEATURES
from tests.support import make_df


@pytest.mark.parametrize("penalty", PENALTIES)
def test_logistic_regression_converges_to_reference_solution(spark, penalty):
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.normal(5e4, 1e4, 120), rng.normal(size=120), np.full(120, 3.0)]
    )
    y = (x[:, 0] + rng.normal(0, 1e4, 120) > 6e4).astype(int)
    df = make_df(
        spark, zip(*x.T.tolist(), y.tolist()), "a double, b double, flat double, y int"
    )

    model = BalancedSample(df, ["a", "b", "flat"], "y").fit(penalty)
    beta, compute_margins = fit_balanced_logistic(x, y, penalty)
    assert model.converged
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        beta, abs=1e-4
    )
    probabilities = [row[0] for row in df.select(model.probability()).collect()]
    assert probabilities == pytest.approx(
        1 / (1 + np.exp(-compute_margins(x))), abs=1e-4
    )


@pytest.mark.parametrize("rows", [0, 5])
def test_logistic_regression_requires_two_classes(spark, rows):
    assert (
        BalancedSample(spark.range(rows).selectExpr("id", "1 AS y"), ["id"], "y").fit()
        is None
    )
