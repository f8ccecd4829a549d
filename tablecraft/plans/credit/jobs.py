"""Credit risk jobs that read the ``credit_applications`` table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecraft.models.classifiers import Candidate
from tablecraft.operators import distributions
from tablecraft.operators.association import (
    compute_anova_scores,
    compute_correlations,
    compute_mutual_information,
)
from tablecraft.operators.cleaning import drop_incomplete_rows
from tablecraft.operators.evaluation import BinaryScoreEvaluator, evaluate_regression
from tablecraft.operators.histograms import compute_histograms
from tablecraft.operators.profiling import classify_columns
from tablecraft.operators.reshaping import melt
from tablecraft.plans.credit import default_model, preparation, selection
from tablecraft.plans.credit.columns import (
    BINARY,
    DISCRETE,
    FEATURES,
    KEY,
    LABEL,
    NUMERIC,
)
from tablecraft.plans.credit.preparation import EDUCATION_FOREST
from tablecraft.session import run_concurrently
from tablecraft.sources.editions import publish
from tablecraft.sources.tables import read_table


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_applications")


def _build_bureau_evaluator(spark: SparkSession, data_dir: str) -> BinaryScoreEvaluator:
    return BinaryScoreEvaluator(
        _read_applications(spark, data_dir), LABEL, "bureau_score"
    )


def credit_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric feature."""
    return distributions.describe_features(
        _read_applications(spark, data_dir), ["education", "form_version", *NUMERIC]
    )


def credit_column_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each column by modelling role, and write the table with constant columns dropped."""
    applications_df = _read_applications(spark, data_dir)
    with publish(spark, output_dir, "credit_column_roles") as version:
        roles_df = version.write_table(
            "roles",
            classify_columns(applications_df, {LABEL: "target", KEY: "counter"}),
        )
        constant_columns = [
            row.column_name
            for row in roles_df.filter("column_role = 'dropped'").collect()
        ]
        version.write_table("applications", applications_df.drop(*constant_columns))
    return roles_df


def credit_outlier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count outliers per numeric feature on linear and log scales, and write the outlier rows."""
    outliers = distributions.find_outliers(
        _read_applications(spark, data_dir), NUMERIC, KEY
    )
    with publish(spark, output_dir, "credit_outliers") as version:
        version.write_table("outlying_rows", outliers.rows)
    return outliers.report


def credit_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR fences per numeric feature, with rank error well below 0.1%."""
    return distributions.compute_approx_fences(
        _read_applications(spark, data_dir), NUMERIC
    )


def credit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature by label, by education and by region."""
    group_columns = [LABEL, "education", "region_name"]
    return distributions.compute_box_stats_by_group(
        _read_applications(spark, data_dir), NUMERIC, group_columns
    )


def credit_histograms(spark: SparkSession, data_dir: str, bins: int = 8) -> DataFrame:
    """Compute an equal-width histogram for each numeric feature, including empty bins."""
    histograms_df = compute_histograms(
        melt(_read_applications(spark, data_dir), NUMERIC),
        "value",
        ["feature"],
        bins,
        empty_bins=True,
    )
    return histograms_df.withColumnRenamed("rows", "applications")


def credit_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric and binary features and the label on the training set."""
    train_df = _read_applications(spark, data_dir).filter("is_train = 1")
    return compute_correlations(train_df, [*NUMERIC, "education", *BINARY, LABEL])


def credit_anova_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's ANOVA F-score against the label, using only complete rows."""
    return compute_anova_scores(
        drop_incomplete_rows(_read_applications(spark, data_dir)),
        ["form_version", *NUMERIC],
        LABEL,
    )


def credit_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each discrete feature's mutual information with the label, using only complete rows."""
    return compute_mutual_information(
        drop_incomplete_rows(_read_applications(spark, data_dir)), DISCRETE, LABEL
    )


def credit_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize numeric features and encode categorical ones for a linear model, and write the encodings."""
    features_df, category_codes = preparation.linear_features(
        _read_applications(spark, data_dir)
    )
    with publish(spark, output_dir, "credit_category_codes") as version:
        version.write_table("codes", category_codes.table)
    return features_df


def credit_principal_component(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reduce the three correlated risk features to one principal component, and write the table and weights.

    Features listed in ``keep`` are also retained unchanged in the output table.
    """
    reduced_df, weights = preparation.with_risk_component(
        _read_applications(spark, data_dir), keep
    )
    with publish(spark, output_dir, "credit_risk_component") as version:
        version.write_report("weights", weights)
        saved_df = version.write_table("applications", reduced_df)
    return saved_df.select(KEY, "risk_component")


def credit_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split labelled applications 80/20 deterministically, and write feature and target tables partitioned by split."""
    split_df = preparation.with_split(_read_applications(spark, data_dir))
    with publish(spark, output_dir, "credit_split") as version:
        version.write_table(
            "features", split_df.select(KEY, *FEATURES, "split_name"), ["split_name"]
        )
        labelled_df = split_df.filter("split_name != 'score'")
        version.write_table(
            "target", labelled_df.select(KEY, LABEL, "split_name"), ["split_name"]
        )
    return split_df.select(KEY, "split_name")


def credit_education_impute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = EDUCATION_FOREST.trees,
    depth: int | None = EDUCATION_FOREST.depth,
) -> DataFrame:
    """Impute missing education levels from the other features, and report the error on the holdout set."""
    forest_config = replace(EDUCATION_FOREST, trees=trees, depth=depth)
    imputed_df = preparation.with_education_filled(
        _read_applications(spark, data_dir), forest_config
    ).selectExpr(
        KEY,
        "was_filled",
        "education_split AS split_name",
        "predicted_education",
        "education",
    )
    with publish(spark, output_dir, "credit_education") as version:
        saved_df = version.write_table("levels", imputed_df)
        holdout_df = saved_df.filter("split_name = 'holdout'")
        version.write_report(
            "holdout_errors",
            evaluate_regression(holdout_df, "education", "predicted_education"),
        )
    return saved_df


def credit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient of each scorecard feature."""
    return default_model.compute_scorecard_coefficients(
        _read_applications(spark, data_dir)
    )


def credit_solver_convergence(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[tuple[int, float]] = ((2, 1e-4), (100, 1e-2), (100, 1e-4)),
) -> DataFrame:
    """Fit the scorecard for each (max iterations, tolerance) pair, and report whether it converged."""
    return default_model.check_scorecard_convergence(
        _read_applications(spark, data_dir), settings
    )


def credit_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Compare the scorecard's regularization settings by cross-validated F1, and save the best model."""
    results_df, best_model = default_model.tune_regularization(
        _read_applications(spark, data_dir), folds
    )
    with publish(spark, output_dir, "credit_scorecard") as version:
        version.write_report("best_model", asdict(best_model) if best_model else None)
    return results_df


def credit_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Cross-validate the scorecard, comparing train and test ranking performance to detect overfitting."""
    return default_model.cross_validate_scorecard(
        _read_applications(spark, data_dir), folds
    )


def credit_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Candidate] = selection.CANDIDATE_MODELS,
    folds: int = 10,
) -> DataFrame:
    """Cross-validate candidate classifiers, flag the best, and score new applications with the saved models.

    A candidate is an MLlib classifier, or its class and parameters: ``{"kind": "GBTClassifier", "maxIter": 20}``.
    Each is saved as a ``PipelineModel`` that includes its own imputation, categorical encoding and scaling.
    """
    with publish(spark, output_dir, "credit_model_selection") as version:
        scores_df = selection.select_model(
            _read_applications(spark, data_dir), candidates, folds, version
        )
        return version.write_table("scores", scores_df)


def credit_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bureau score against actual outcomes, as a baseline for trained models."""
    return _build_bureau_evaluator(spark, data_dir).metrics()


def credit_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the bureau score, with one point per threshold."""
    return _build_bureau_evaluator(spark, data_dir).roc_curve()


def credit_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve of the bureau score, with one point per threshold."""
    return _build_bureau_evaluator(spark, data_dir).precision_recall_curve()


def credit_default_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = EDUCATION_FOREST.trees,
    depth: int | None = EDUCATION_FOREST.depth,
) -> DataFrame:
    """Predict each application's probability of default, and write the model, holdout metrics and curves.

    ``trees`` and ``depth`` configure the random forest that imputes missing education levels.
    """
    forest_config = replace(EDUCATION_FOREST, trees=trees, depth=depth)
    scores_df, model = default_model.score_applications(
        _read_applications(spark, data_dir), forest_config
    )
    with publish(spark, output_dir, "credit_scores") as version:
        version.write_report("model", asdict(model))
        saved_df = version.write_table("scores", scores_df)
        evaluator = BinaryScoreEvaluator(
            saved_df.filter("split_name = 'holdout'"), LABEL, "probability"
        )
        write_tasks = [
            lambda: version.write_report(
                "holdout_metrics", evaluator.metrics(boundary=0.5).first().asDict()
            ),
            partial(version.write_table, "roc_curve", evaluator.roc_curve()),
            partial(
                version.write_table,
                "precision_recall_curve",
                evaluator.precision_recall_curve(boundary=0.5),
            ),
        ]
        run_concurrently(spark, write_tasks)
    return saved_df
