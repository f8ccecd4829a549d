"""Credit default models: a full model that scores every application and a small, interpretable scorecard."""

from collections.abc import Sequence
from functools import partial
from math import fsum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tablecraft.functions.columns import flag
from tablecraft.models.deep_forest import DeepForest
from tablecraft.models.features import FeatureEncoder, target_encoding_fold
from tablecraft.models.logistic import (
    PENALTIES,
    BalancedSample,
    LogisticModel,
    fold_margins,
)
from tablecraft.operators.cleaning import drop_incomplete_rows
from tablecraft.operators.evaluation import (
    BinaryScoreEvaluator,
    compute_confusion_metrics,
)
from tablecraft.operators.sampling import with_stratified_fold
from tablecraft.operators.scaling import with_shifted_logs
from tablecraft.plans.credit.columns import (
    FEATURES,
    KEY,
    LABEL,
    SCORECARD,
    SKEWED,
    is_labelled,
)
from tablecraft.plans.credit.preparation import (
    EDUCATION_FOREST,
    with_education_filled,
    with_split,
)
from tablecraft.session import run_concurrently
from tablecraft.sources.tables import create_literal_table
from tablecraft.sources.workspace import materialize, stage

# Defaults are rare, so a category needs many applications before its observed default rate is reliable.
CATEGORY_SMOOTHING = 100.0


def score_applications(
    applications: DataFrame, forest: DeepForest = EDUCATION_FOREST
) -> tuple[DataFrame, LogisticModel]:
    """Return each application's ``split_name``, default ``probability`` and 0/1 ``predicted`` label, plus the model.

    Missing education is imputed with a forest, skewed features are log-transformed, categories are
    target-encoded, and other missing values are mean-imputed. Only ``train`` labels are used for fitting.
    """
    imputed = with_education_filled(
        with_shifted_logs(applications, SKEWED), forest, gaps_only=True
    )
    dataset = stage(with_split(imputed).select(KEY, "split_name", LABEL, *FEATURES))
    train = dataset.filter("split_name = 'train'")
    encoder = FeatureEncoder.fit(
        train, FEATURES, col(LABEL), target_encoding_fold([KEY]), CATEGORY_SMOOTHING
    )
    model = BalancedSample(
        encoder.transform(train, target_encoding_fold([KEY])), encoder.outputs, LABEL
    ).fit()
    if model is None:
        raise ValueError("the training rows need both defaults and repaid credits")
    scored = encoder.transform(dataset).select(
        KEY, "split_name", LABEL, model.probability().alias("probability")
    )
    return scored.withColumn("predicted", flag(col("probability") > 0.5)), model


def select_scorecard_rows(applications: DataFrame) -> DataFrame:
    """Return labelled applications with no missing ``SCORECARD`` features."""
    return drop_incomplete_rows(
        applications.filter(is_labelled()).select(KEY, LABEL, *SCORECARD)
    )


def compute_scorecard_coefficients(applications: DataFrame) -> DataFrame:
    """Fit the scorecard and return its coefficients, standardised so that their magnitudes are comparable."""
    sample = BalancedSample(select_scorecard_rows(applications), SCORECARD, LABEL)
    model = sample.fit()
    coefficients = {**model.coefficients, "intercept": model.intercept} if model else {}
    rows = [
        {"term": term, "coefficient": coefficients.get(term), "used_rows": sample.rows}
        for term in (*SCORECARD, "intercept")
    ]
    return create_literal_table(
        applications.sparkSession,
        rows,
        "term string, coefficient double, used_rows bigint",
    )


def check_scorecard_convergence(
    applications: DataFrame, settings: Sequence[tuple[int, float]]
) -> DataFrame:
    """Fit the scorecard from scratch for each (iteration limit, tolerance) pair and report convergence diagnostics."""
    spark = applications.sparkSession
    sample = BalancedSample(select_scorecard_rows(applications), SCORECARD, LABEL)
    models = run_concurrently(
        spark, [partial(sample.fit, "l2", *setting) for setting in settings]
    )

    def summarize_fit(model: LogisticModel | None) -> dict:
        if model is None:
            return {"iterations": 0, "converged": False}
        return vars(model) | {
            "coefficients": [model.intercept, *model.coefficients.values()]
        }

    rows = [
        {
            "setting_no": setting_no,
            "max_iter": max_iter,
            "tol_stop": tolerance,
            "used_rows": sample.rows,
        }
        | summarize_fit(model)
        for setting_no, ((max_iter, tolerance), model) in enumerate(
            zip(settings, models), start=1
        )
    ]
    schema = """
        setting_no int, max_iter int, tol_stop double, used_rows bigint, iterations int,
        coefficients array<double>, objective double, max_gradient double, converged boolean"""
    return create_literal_table(spark, rows, schema)


def _assign_folds(applications: DataFrame, num_folds: int) -> DataFrame:
    return materialize(
        with_stratified_fold(select_scorecard_rows(applications), LABEL, KEY, num_folds)
    )


def tune_regularization(
    applications: DataFrame, num_folds: int
) -> tuple[DataFrame, LogisticModel | None]:
    """Return each penalty's mean cross-validated F1, and the scorecard refitted on all rows with the best penalty."""
    rows_with_folds = _assign_folds(applications, num_folds)
    test_margins = fold_margins(
        rows_with_folds, SCORECARD, LABEL, num_folds, list(PENALTIES)
    ).filter("is_test")
    metrics = compute_confusion_metrics(
        test_margins, LABEL, col("margin") > 0, ["penalty", "left_out"]
    )
    scores = metrics.select("penalty", "f1_score").collect()
    mean_f1 = {
        name: fsum(f1 for penalty, f1 in scores if penalty == name) / num_folds
        for name in PENALTIES
    }
    best_penalty = max(PENALTIES, key=mean_f1.get)
    rows = [
        {"penalty": name, "mean_f1": f1, "is_best": name == best_penalty}
        for name, f1 in mean_f1.items()
    ]
    comparison = create_literal_table(
        applications.sparkSession,
        rows,
        "penalty string, mean_f1 double, is_best boolean",
    )
    return comparison, BalancedSample(rows_with_folds, SCORECARD, LABEL).fit(
        best_penalty
    )


def cross_validate_scorecard(applications: DataFrame, num_folds: int) -> DataFrame:
    """Compute train and test ROC AUC for each stratified fold, and their means across folds."""
    rows_with_folds = _assign_folds(applications, num_folds)
    margins = fold_margins(rows_with_folds, SCORECARD, LABEL, num_folds, ["l2"])
    auc_scores = (
        BinaryScoreEvaluator(margins, LABEL, "margin", ["left_out", "is_test"])
        .metrics()
        .selectExpr(
            "left_out AS fold",
            "IF(is_test, NULL, roc_auc) AS train_auc",
            "IF(is_test, roc_auc, NULL) AS test_auc",
        )
    )
    fold_ids = applications.sparkSession.range(0, num_folds, 1, 1).selectExpr(
        "int(id) AS fold"
    )
    combined = (
        rows_with_folds.select("fold", LABEL)
        .unionByName(auc_scores, True)
        .unionByName(fold_ids, True)
    )
    fold_metrics = combined.groupBy((col("fold") + 1).alias("fold_no")).agg(
        count(LABEL).alias("test_rows"),
        count_if(col(LABEL) == 1).alias("test_defaults"),
        F.max("train_auc").alias("train_auc"),
        F.max("test_auc").alias("test_auc"),
    )
    global_window = Window.partitionBy()
    return fold_metrics.withColumns(
        {
            f"mean_{auc}": avg(auc).over(global_window)
            for auc in ("train_auc", "test_auc")
        }
    )
