from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from tablecraft.plans.credit import jobs, sql
from tablecraft.plans.credit.columns import RISK_SIGNALS, SCORECARD
from tablecraft.plans.credit.default_model import score_applications
from tablecraft.plans.credit.selection import load_best_model
from tablecraft.sources.tables import read_table
from tests.models.newton import fit_balanced_logistic, roc_auc
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_current_version,
    parametrize_sql_jobs,
    write_tables,
)


@parametrize_sql_jobs(
    {
        jobs.credit_describe: sql.CREDIT_DESCRIBE,
        jobs.credit_column_roles: sql.CREDIT_COLUMN_ROLES,
        jobs.credit_outlier_report: sql.CREDIT_OUTLIER_REPORT,
        jobs.credit_box_stats: sql.CREDIT_BOX_STATS,
        jobs.credit_histograms: sql.CREDIT_HISTOGRAMS,
        jobs.credit_feature_correlations: sql.CREDIT_FEATURE_CORRELATIONS,
        jobs.credit_anova_scores: sql.CREDIT_ANOVA_SCORES,
        jobs.credit_mutual_information: sql.CREDIT_MUTUAL_INFORMATION,
        jobs.credit_model_features: sql.CREDIT_MODEL_FEATURES,
        jobs.credit_score_metrics: sql.CREDIT_SCORE_METRICS,
        jobs.credit_roc_curve: sql.CREDIT_ROC_CURVE,
        jobs.credit_precision_recall_curve: sql.CREDIT_PRECISION_RECALL_CURVE,
    }
)
def test_matches_sql(compare_with_sql, job, statement):
    compare_with_sql(job, statement)


@pytest.fixture(scope="module")
def applications(learnable_dir):
    return pd.read_parquet(f"{learnable_dir}/credit_applications.parquet").sort_values(
        "client_id", ignore_index=True
    )


@pytest.fixture(scope="module")
def scorecard(applications):
    train = applications[applications.is_train == 1].dropna(
        subset=[*SCORECARD, "defaulted"]
    )
    return train[list(SCORECARD)].to_numpy(float), train.defaulted.to_numpy(int)


def make_validation_masks(y: np.ndarray, num_folds: int) -> list[np.ndarray]:
    fold_ids = (
        num_folds * pd.Series(y).groupby(y).cumcount().to_numpy() // np.bincount(y)[y]
    )
    return [fold_ids == fold for fold in range(num_folds)]


def test_score_metrics_match_hand_computed_values(spark, tmp_path):
    samples = [
        (2.0, 1),
        (1.0, 0),
        (0.0, 1),
        (0.0, 0),
        (-1.0, 0),
        (None, 1),
        (5.0, None),
    ]
    rows = [
        dict(zip(("client_id", "bureau_score", "defaulted"), (key, *row)))
        for key, row in enumerate(samples)
    ]
    metrics = jobs.credit_score_metrics(
        spark, write_tables(tmp_path, credit_applications=rows)
    )
    assert_rows(metrics, [(2, 3, 1, 2, 1, 1, 0.6, 0.5, 0.5, 0.5, 0.75, 0.75, 0.45)])


def test_outlier_report_writes_outlier_rows(spark, awkward_dir, tmp_path):
    jobs.credit_outlier_report(spark, awkward_dir, str(tmp_path))
    outliers_df = get_current_version(spark, tmp_path, "credit_outliers").read_table(
        "outlying_rows"
    )
    assert_matches_sql(outliers_df, awkward_dir, sql.CREDIT_OUTLYING_ROWS)


def test_outlier_counts_are_exact_for_approximate_iqr_bounds(
    spark, learnable_dir, applications
):
    for row in jobs.credit_quartiles_approx(spark, learnable_dir).collect():
        values = applications[row.feature].dropna()
        assert (
            values.quantile(0.249, "lower")
            <= row.q1
            <= values.quantile(0.251, "higher")
        )
        assert (
            row.outlier_rows == (~values.between(row.low_fence, row.high_fence)).sum()
        )


def test_constant_columns_are_dropped_from_output_table(spark, awkward_dir, tmp_path):
    columns = {
        row.column_name
        for row in jobs.credit_column_roles(spark, awkward_dir, str(tmp_path)).collect()
    }
    saved_df = get_current_version(spark, tmp_path, "credit_column_roles").read_table(
        "applications"
    )
    assert columns - set(saved_df.columns) == {"has_passport", "form_version"}


def test_principal_component_matches_numpy_reference(
    spark, learnable_dir, applications, tmp_path
):
    signals = applications[list(RISK_SIGNALS)]
    weights = np.linalg.svd(signals[applications.is_train == 1].corr()).U[:, 0]
    weights *= np.sign(weights[0])

    actual = jobs.credit_principal_component(
        spark, learnable_dir, str(tmp_path), keep=["bureau_score"]
    )
    components = actual.orderBy("client_id").toPandas().risk_component
    assert components.tolist() == pytest.approx(list(signals @ weights), nan_ok=True)
    version = get_current_version(spark, tmp_path, "credit_risk_component")
    assert list(version.read_report("weights").values()) == pytest.approx(weights)
    assert set(RISK_SIGNALS) & set(version.read_table("applications").columns) == {
        "bureau_score"
    }


def test_holdout_split_reserves_one_fifth_of_labeled_rows(
    spark, learnable_dir, applications, tmp_path
):
    joined = applications.merge(
        jobs.credit_holdout_split(spark, learnable_dir, str(tmp_path)).toPandas()
    )
    has_label = (joined.is_train == 1) & joined.defaulted.notna()
    assert ((joined.split_name != "score") == has_label).all()
    for _, splits in joined[has_label].groupby("defaulted").split_name:
        assert (
            abs((splits == "holdout").sum() - len(splits) / 5) <= 2 * len(splits) ** 0.5
        )
    version = get_current_version(spark, tmp_path, "credit_split")
    assert "defaulted" not in version.read_table("features").columns
    assert version.read_table("target").count() == has_label.sum()


def test_education_imputation_beats_median_baseline(spark, learnable_dir, applications):
    result = (
        jobs.credit_education_impute(spark, learnable_dir, trees=30, depth=7)
        .orderBy("client_id")
        .toPandas()
    )
    assert (
        result.education == applications.education.fillna(result.predicted_education)
    ).all()
    assert (result.was_filled == applications.education.isna()).all()
    train, holdout = (
        result[result.split_name == name] for name in ("train", "holdout")
    )
    baseline_mae = (holdout.education - train.education.median()).abs().mean()
    assert (
        holdout.education - holdout.predicted_education
    ).abs().mean() <= 0.75 * baseline_mae


def test_scorecard_coefficients(spark, learnable_dir, scorecard):
    actual = jobs.credit_logistic_coefficients(spark, learnable_dir).toPandas()
    assert actual.term.tolist() == [*SCORECARD, "intercept"]
    assert actual.coefficient.tolist() == pytest.approx(
        fit_balanced_logistic(*scorecard)[0], abs=1e-5
    )


def test_solver_reports_objective_and_gradient_at_final_coefficients(
    spark, learnable_dir, scorecard
):
    x, y = scorecard
    design = np.column_stack(
        [
            np.ones(len(y)),
            (x - x.mean(axis=0)) / np.where(x.std(axis=0), x.std(axis=0), 1),
        ]
    )
    weights = len(y) / (2 * np.bincount(y)[y])
    max_iter_fit, loose_tol_fit, strict_tol_fit = fits = jobs.credit_solver_convergence(
        spark, learnable_dir
    ).collect()
    for fit in fits:
        margins = design @ fit.coefficients
        penalized_coefs = np.append(0, fit.coefficients[1:])
        objective = (
            weights @ (np.logaddexp(0, margins) - y * margins)
            + penalized_coefs @ penalized_coefs / 2
        )
        gradient = (
            design.T @ (weights * (1 / (1 + np.exp(-margins)) - y)) + penalized_coefs
        )
        assert [fit.objective, fit.max_gradient] == pytest.approx(
            [objective / len(y), abs(gradient).max() / len(y)]
        )
    assert [fit.converged for fit in fits] == [False, True, True]
    assert (
        max_iter_fit.iterations == 2
        and loose_tol_fit.iterations <= strict_tol_fit.iterations <= 100
    )


def test_solver_does_not_converge_without_both_classes(spark, empty_dir):
    fits = jobs.credit_solver_convergence(spark, empty_dir, [(5, 0.1)])
    assert_rows(fits, [(1, 5, 0.1, 0, 0, None, None, None, False)])


def test_grid_search_selects_penalty_by_mean_f1(
    spark, learnable_dir, scorecard, tmp_path
):
    x, y = scorecard

    def compute_f1(penalty, test_mask):
        y_pred = (
            fit_balanced_logistic(x[~test_mask], y[~test_mask], penalty)[1](
                x[test_mask]
            )
            > 0
        )
        return 2 * y[test_mask][y_pred].sum() / (y_pred.sum() + y[test_mask].sum())

    mean_f1 = {
        penalty: np.mean(
            [compute_f1(penalty, mask) for mask in make_validation_masks(y, 5)]
        )
        for penalty in ("l1", "l2", "none")
    }
    best_penalty = max(mean_f1, key=mean_f1.get)
    expected = [
        (penalty, float(score), penalty == best_penalty)
        for penalty, score in mean_f1.items()
    ]
    assert_rows(jobs.credit_grid_search(spark, learnable_dir, str(tmp_path)), expected)
    assert (
        get_current_version(spark, tmp_path, "credit_scorecard").read_report(
            "best_model"
        )["penalty"]
        == best_penalty
    )


def test_cross_validation_matches_in_memory_reference(spark, learnable_dir, scorecard):
    x, y = scorecard
    fold_metrics = (
        jobs.credit_cross_validation(spark, learnable_dir).orderBy("fold_no").collect()
    )
    for row, test_mask in zip(fold_metrics, make_validation_masks(y, 10), strict=True):
        margins = fit_balanced_logistic(x[~test_mask], y[~test_mask])[1](x)
        aucs = [roc_auc(y[mask], margins[mask]) for mask in (~test_mask, test_mask)]
        assert row[1:5] == pytest.approx(
            [test_mask.sum(), y[test_mask].sum(), *aucs], abs=1e-5
        )
    assert fold_metrics[0].mean_test_auc == pytest.approx(
        np.mean([row.test_auc for row in fold_metrics])
    )


def test_auc_is_null_for_folds_without_both_classes(spark, awkward_dir):
    actual = (
        jobs.credit_cross_validation(spark, awkward_dir, folds=4)
        .orderBy("fold_no")
        .collect()
    )
    assert [(row.test_rows, row.test_auc is None) for row in actual] == [
        (2, False),
        (1, True),
        (2, False),
        (0, True),
    ]


def test_best_custom_classifier_is_saved_and_scores_raw_rows(
    spark, learnable_dir, applications, tmp_path
):
    candidates = {
        "tree": DecisionTreeClassifier(maxDepth=3),
        "logistic": {"kind": "LogisticRegression", "maxIter": 9},
    }
    result = jobs.credit_model_selection(
        spark, learnable_dir, str(tmp_path), candidates, folds=3
    ).toPandas()
    labeled = applications[
        (applications.is_train == 1) & applications.defaulted.notna()
    ]
    masks = make_validation_masks(labeled.defaulted.to_numpy(int), 3)
    version = get_current_version(spark, tmp_path, "credit_model_selection")
    fold_metrics = version.read_table("fold_aucs").toPandas().sort_values("fold")
    for name, scores in result.sort_values("client_id").groupby("candidate"):
        folds = [fold for _, fold in scores.groupby("fold_no")]
        assert (
            scores.client_id.tolist() == applications.client_id.tolist()
            and scores.probability.between(0, 1).all()
        )
        assert [fold.client_id.tolist() for fold in folds] == [
            labeled.client_id[mask].tolist() for mask in masks
        ]
        aucs = [
            roc_auc(fold.defaulted.to_numpy(), fold.probability.to_numpy())
            for fold in folds
        ]
        assert (
            scores.mean_auc.unique().tolist() == pytest.approx([np.mean(aucs)])
            and np.mean(aucs) > 0.6
        )
        assert fold_metrics.test_auc[
            fold_metrics.candidate == name
        ].tolist() == pytest.approx(aucs)
    assert (
        result.is_best == (result.mean_auc == result.mean_auc.max())
    ).all() and fold_metrics.train_auc.gt(0.6).all()

    assert version.read_report("best_model")["parameters"]["maxIter"] == 9
    raw_df = (
        read_table(spark, learnable_dir, "credit_applications")
        .where("is_train = 0")
        .drop("defaulted", "is_train")
    )
    rescored = {
        row.client_id: row.probability[1]
        for row in load_best_model(version).transform(raw_df).collect()
    }
    assert rescored == pytest.approx(
        result[result.is_best]
        .set_index("client_id")
        .probability[list(rescored)]
        .to_dict()
    )


def test_no_model_is_selected_without_both_classes(spark, tmp_path):
    rows = [{"client_id": key, "is_train": key % 2, "defaulted": 0} for key in range(3)]
    scored_df = jobs.credit_model_selection(
        spark, write_tables(tmp_path, credit_applications=rows), folds=2
    )
    candidates = ("logistic", "forest")
    assert_rows(
        scored_df,
        [
            (key, name, 0, key % 2 or None, None, None, False)
            for key in range(3)
            for name in candidates
        ],
    )
