"""Fit and cross-validate MLlib classifiers, each with a ``FeaturePreprocessor`` fitted on its training data."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel, Transformer, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, inline, lit, struct

from tablecraft.functions.columns import column, quoted
from tablecraft.models.features import repartition_for_training
from tablecraft.models.stages import FeaturePreprocessor
from tablecraft.operators.evaluation import BinaryScoreEvaluator
from tablecraft.operators.sampling import SEED
from tablecraft.session import run_concurrently
from tablecraft.sources.files import temporary_folder
from tablecraft.sources.workspace import make_unique_path, stage

# A classifier, or a mapping of its class name (``kind``) and parameters: {"kind": "GBTClassifier", "maxIter": 20}.
Candidate = Estimator | Mapping[str, Any]
Models = dict[str, PipelineModel | None]

# Each running fit caches its own copy of the data, so fold concurrency is limited by this total row count.
ROWS_AT_ONCE = 4_000_000
# Run at least two folds concurrently, so one keeps the cluster busy while another is being planned.
_FEWEST_AT_ONCE, _MOST_AT_ONCE = 2, 8


def build_classifier(candidate: Candidate) -> Estimator:
    """Build the classifier for a candidate, using a fixed seed unless one is already set.

    Random forests enable ``cacheNodeIds`` by default to avoid traversing each tree from the root at every level.
    """
    if isinstance(candidate, Mapping):
        params = dict(candidate)
        candidate = getattr(classification, params.pop("kind"))(**params)
    if isinstance(
        candidate, classification.RandomForestClassifier
    ) and not candidate.isSet("cacheNodeIds"):
        candidate = candidate.copy({candidate.cacheNodeIds: True})
    is_unseeded = candidate.hasParam("seed") and not candidate.isSet("seed")
    return (
        candidate.copy({candidate.getParam("seed"): SEED}) if is_unseeded else candidate
    )


def fit_pipelines(
    rows: DataFrame,
    preparation: FeaturePreprocessor,
    candidates: Mapping[str, Candidate],
) -> Models:
    """Fit one pipeline per candidate for scoring raw rows. All models are ``None`` if either 0/1 class is absent.

    The preprocessor is fitted and applied once, then shared by all candidates.
    """
    label = preparation.getLabelCol()
    features_col = preparation.getOutputCol()
    class_counts = Counter(dict(rows.groupBy(column(label) == 1).count().collect()))
    if not (class_counts[True] and class_counts[False]):
        return dict.fromkeys(candidates)
    preprocessor = preparation.fit(rows)
    keys = preparation.getOrDefault("keyCols")
    train_df = repartition_for_training(
        preprocessor.transform(rows),
        keys,
        class_counts.total(),
        [column(features_col), column(label)],
    )

    def fit_candidate(candidate: Candidate) -> PipelineModel:
        estimator = build_classifier(candidate)
        params = {
            estimator.getParam("featuresCol"): features_col,
            estimator.getParam("labelCol"): label,
        }
        return PipelineModel(
            [
                preprocessor,
                _without_summary(rows.sparkSession, estimator.fit(train_df, params)),
            ]
        )

    fit_tasks = [partial(fit_candidate, candidate) for candidate in candidates.values()]
    return dict(zip(candidates, run_concurrently(rows.sparkSession, fit_tasks)))


def predict_probabilities(models: Models, rows: DataFrame, label: str) -> DataFrame:
    """Return each row once per ``candidate``, with the ``probability`` of class 1 (null if the model is ``None``).

    For classifiers that only output margins, the logistic function maps the margin to [0, 1].
    Models that share preprocessing stages also share a single preprocessing pass.
    """
    # Hide the label so that all rows are preprocessed as unseen data.
    unlabelled_df = rows.withColumnRenamed(label, "_withheld")
    original_cols = [
        col("_withheld").alias(label) if name == label else column(name)
        for name in rows.columns
    ]

    def score_candidates(
        preparation: tuple[Transformer, ...], names: list[str]
    ) -> DataFrame:
        scored_df = PipelineModel(list(preparation)).transform(unlabelled_df)
        predictions = []
        for index, name in enumerate(names):
            scored_df = _with_probability(
                scored_df, models[name], probability_col := f"_probability_{index}"
            )
            predictions.append(
                struct(
                    lit(name).alias("candidate"),
                    col(probability_col).alias("probability"),
                )
            )
        return scored_df.select(*original_cols, inline(array(*predictions)))

    names_by_preprocessor = defaultdict(list)
    for name, model in models.items():
        names_by_preprocessor[tuple(model.stages[:-1]) if model else ()].append(name)
    return reduce(
        DataFrame.union,
        (score_candidates(*group) for group in names_by_preprocessor.items()),
    )


def cross_validate(
    folded: DataFrame,
    preparation: FeaturePreprocessor,
    candidates: Mapping[str, Candidate],
    folds: int,
) -> tuple[DataFrame, DataFrame]:
    """Compute out-of-fold predictions for every candidate, refitting the preprocessor for each fold.

    ``folded`` must have a zero-based ``fold`` column. Returns two DataFrames: the predictions (keys, label,
    ``fold``, ``candidate`` and ``probability``), and ``train_auc`` and ``test_auc`` per ``candidate`` and ``fold``.
    """
    label = preparation.getLabelCol()
    keys = preparation.getOrDefault("keyCols")

    def fit_and_score(fold: int) -> DataFrame:
        models = fit_pipelines(
            folded.filter(col("fold") != fold), preparation, candidates
        )
        score_cols = [
            (col("fold") == fold).alias("is_test"),
            lit(fold).alias("fold"),
            "candidate",
            "probability",
        ]
        return stage(
            predict_probabilities(models, folded, label).select(
                *map(column, [*keys, label]), *score_cols
            )
        )

    parallelism = min(
        max(ROWS_AT_ONCE // max(folded.count(), 1), _FEWEST_AT_ONCE), _MOST_AT_ONCE
    )
    fold_dfs = run_concurrently(
        folded.sparkSession,
        [partial(fit_and_score, fold) for fold in range(folds)],
        parallelism,
    )
    scores_df = reduce(DataFrame.union, fold_dfs)
    metrics_df = BinaryScoreEvaluator(
        scores_df, label, "probability", ["candidate", "fold", "is_test"]
    ).metrics()
    fold_auc_df = metrics_df.groupBy("candidate", "fold").agg(
        expr("max(IF(is_test, NULL, roc_auc)) AS train_auc"),
        expr("max(IF(is_test, roc_auc, NULL)) AS test_auc"),
    )
    return scores_df.filter("is_test").drop("is_test"), fold_auc_df


def _with_probability(
    features_df: DataFrame, model: PipelineModel | None, output: str
) -> DataFrame:
    """Add the class 1 probability from the model's final stage, dropping that stage's own output columns."""
    if model is None:
        return features_df.withColumn(output, lit(None).cast("double"))
    classifier = model.stages[-1]
    if classifier.hasParam("probabilityCol"):
        probability = vector_to_array(quoted(classifier.getProbabilityCol()))[1]
    else:
        probability = 1 / (
            1 + exp(-vector_to_array(quoted(classifier.getRawPredictionCol()))[1])
        )
    return classifier.transform(features_df).select(
        *map(quoted, features_df.columns), probability.alias(output)
    )


def _without_summary(spark: SparkSession, model: Model) -> Model:
    """Drop the model's training summary by saving and reloading it, the only way to do so with the public API.

    The summary references the session, which cannot be serialised to tasks once it has observed any metric.
    """
    if not getattr(model, "hasSummary", False):
        return model
    with temporary_folder(spark, make_unique_path(spark, "model")) as temp_dir:
        model.save(f"{temp_dir}/model")
        return model.load(f"{temp_dir}/model")
