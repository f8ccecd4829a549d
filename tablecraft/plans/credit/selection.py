"""Model selection for credit default classifiers, and scoring of raw applications with the saved models."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tablecraft.functions.columns import recode
from tablecraft.models.classifiers import (
    Candidate,
    Models,
    cross_validate,
    fit_pipelines,
    predict_probabilities,
)
from tablecraft.models.stages import FeaturePreprocessor
from tablecraft.operators.sampling import with_stratified_fold
from tablecraft.plans.credit.columns import FEATURES, KEY, LABEL, SKEWED, is_labelled
from tablecraft.plans.credit.default_model import CATEGORY_SMOOTHING
from tablecraft.session import run_concurrently
from tablecraft.sources.editions import Edition
from tablecraft.sources.workspace import stage

CANDIDATE_MODELS = {
    "logistic": {"kind": "LogisticRegression", "regParam": 0.001},
    "forest": {
        "kind": "RandomForestClassifier",
        "numTrees": 50,
        "maxDepth": 7,
        "minInstancesPerNode": 20,
    },
}


def select_model(
    applications_df: DataFrame,
    candidates: Mapping[str, Candidate],
    num_folds: int,
    version: Edition,
) -> DataFrame:
    """Return each application's probability of default per candidate, with that candidate's mean ROC AUC.

    Labelled rows get out-of-fold predictions. Unlabelled rows are scored by models fitted on all labelled
    rows, then saved and reloaded. Writes those ``models``, ``fold_aucs`` and a ``best_model`` report to ``version``.
    The best model is the first with the highest mean AUC; none is selected if no AUC is available.
    """
    preprocessor = FeaturePreprocessor(
        inputCols=FEATURES,
        keyCols=[KEY],
        labelCol=LABEL,
        logCols=SKEWED,
        smoothing=CATEGORY_SMOOTHING,
    )
    input_df = applications_df.select(
        KEY, LABEL, *FEATURES, coalesce(is_labelled(), lit(False)).alias("is_labelled")
    )
    folds_df = stage(
        with_stratified_fold(input_df.filter("is_labelled"), LABEL, KEY, num_folds)
    )
    (out_of_fold_scores_df, fold_aucs_df), models = run_concurrently(
        input_df.sparkSession,
        [
            partial(cross_validate, folds_df, preprocessor, candidates, num_folds),
            lambda: _save_and_reload_models(
                fit_pipelines(folds_df, preprocessor, candidates), version
            ),
        ],
    )

    aucs_by_candidate = defaultdict(list)
    for row in (
        version.write_table("fold_aucs", fold_aucs_df)
        .filter("test_auc IS NOT NULL")
        .collect()
    ):
        aucs_by_candidate[row["candidate"]].append(row["test_auc"])
    mean_aucs = {
        name: fmean(aucs_by_candidate[name])
        for name in candidates
        if name in aucs_by_candidate
    }
    best_name = max(mean_aucs, key=mean_aucs.get, default=None)
    version.write_report(
        "best_model",
        best_name
        and _build_model_metadata(best_name, models[best_name], mean_aucs[best_name]),
    )

    unlabelled_scores_df = predict_probabilities(
        models, input_df.filter("NOT is_labelled"), LABEL
    )
    return out_of_fold_scores_df.unionByName(
        unlabelled_scores_df, allowMissingColumns=True
    ).select(
        KEY,
        "candidate",
        LABEL,
        (col("fold") + 1).alias("fold_no"),
        "probability",
        recode("candidate", mean_aucs, "double").alias("mean_auc"),
        col("candidate").eqNullSafe(best_name).alias("is_best"),
    )


def load_best_model(version: Edition) -> PipelineModel:
    """Load the pipeline chosen by ``select_model``, which can score raw applications."""
    return PipelineModel.load(version.path(version.read_report("best_model")["model"]))


def _save_and_reload_models(models: Models, version: Edition) -> Models:
    def save_and_reload(name: str) -> PipelineModel:
        models[name].save(version.path(f"models/{name}"))
        return PipelineModel.load(version.path(f"models/{name}"))

    return {name: model and save_and_reload(name) for name, model in models.items()}


def _build_model_metadata(name: str, model: PipelineModel, mean_auc: float) -> dict:
    classifier = model.stages[-1]
    return {
        "candidate": name,
        "model": f"models/{name}",
        "mean_auc": mean_auc,
        "kind": type(classifier).__name__,
        "parameters": {
            param.name: value for param, value in classifier.extractParamMap().items()
        },
    }
