import time

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC

from tablecraft.models import classifiers
from tablecraft.models.classifiers import (
    cross_validate,
    fit_pipelines,
    predict_probabilities,
)
from tablecraft.models.stages import FeaturePreprocessor
from tests.support import NAN, assert_rows, make_df, get_physical_plan


@pytest.fixture(scope="module")
def labelled(houses):
    return houses.selectExpr(
        "id",
        "size",
        "kind",
        "never_known",
        "int(price > 70) AS label",
        "int(id % 2) AS fold",
    )


@pytest.fixture
def preparation():
    return FeaturePreprocessor(
        inputCols=["size", "kind", "never_known"], keyCols=["id"], logCols=["size"]
    )


def test_reloaded_pipeline_fits_and_reloaded_model_scores_raw_rows(
    spark, labelled, preparation, tmp_path
):
    Pipeline(stages=[preparation, GBTClassifier(maxIter=2, seed=1)]).save(
        f"{tmp_path}/pipeline"
    )
    model = Pipeline.load(f"{tmp_path}/pipeline").fit(labelled)
    features = np.array(
        [row.features for row in model.stages[0].transform(labelled).collect()]
    )
    assert [*features.mean(axis=0), *features.std(axis=0)] == pytest.approx(
        [0, 0, 1, 1], abs=1e-9
    )

    model.save(f"{tmp_path}/model")
    rows = [
        (22.0, "2", None),
        (0.0, "0", 1.0),
        (NAN, "new", None),
        (None, None, None),
        (-50.0, "0", None),
    ]
    raw_df = make_df(spark, rows, "size double, kind string, never_known double")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    before, after = (
        [row.probability[1] for row in m.transform(raw_df).collect()]
        for m in (model, loaded_model)
    )
    assert (
        before == after
        and after[0] > 0.5 > after[1] == after[4]
        and all(0 < prob < 1 for prob in after)
    )


def test_out_of_fold_scores_match_separate_fit_on_training_fold(labelled, preparation):
    candidates = {
        "forest": {"kind": "RandomForestClassifier", "numTrees": 3},
        "margins": LinearSVC(maxIter=3),
    }
    scores_df, auc_df = cross_validate(labelled, preparation, candidates, folds=2)
    reference_models = fit_pipelines(
        labelled.filter("fold = 1"), preparation, candidates
    )
    expected = predict_probabilities(
        reference_models, labelled.filter("fold = 0").drop("label"), "label"
    )
    assert_rows(
        *(
            df.select("id", "candidate", "probability")
            for df in (scores_df.filter("fold = 0"), expected)
        )
    )
    assert auc_df.filter("least(train_auc, test_auc) > 0.9").count() == 4


def test_forest_caches_node_ids_by_default_and_candidates_are_scored_in_one_pass(
    labelled, preparation
):
    forest_config = {"kind": "RandomForestClassifier", "numTrees": 3}
    models = fit_pipelines(
        labelled,
        preparation,
        {"plain": forest_config, "forgetful": forest_config | {"cacheNodeIds": False}},
    )
    assert [model.stages[-1].getCacheNodeIds() for model in models.values()] == [
        True,
        False,
    ]

    scores_df = predict_probabilities(models, labelled, "label")
    assert "Union" not in get_physical_plan(scores_df)
    reference_rows = models["forgetful"].transform(labelled.drop("label")).collect()
    expected = sorted(
        (row.id, name, row.probability[1]) for row in reference_rows for name in models
    )
    assert (
        sorted(map(tuple, scores_df.select("id", "candidate", "probability").collect()))
        == expected
    )


def test_cross_validate_limits_large_tables_to_two_concurrent_folds(
    labelled, preparation, monkeypatch
):
    active_fits, concurrency_counts = [], []

    def fake_fit_pipelines(df, _, candidates):
        active_fits.append(df)
        time.sleep(0.5)
        concurrency_counts.append(len(active_fits))
        active_fits.pop()
        return dict.fromkeys(candidates)

    monkeypatch.setattr(classifiers, "fit_pipelines", fake_fit_pipelines)
    monkeypatch.setattr(classifiers, "ROWS_AT_ONCE", 100, raising=False)
    scores_df, _ = cross_validate(
        labelled, preparation, {"margins": LinearSVC()}, folds=4
    )
    assert (
        len(concurrency_counts) == 4
        and max(concurrency_counts) <= 2
        and scores_df.count() == labelled.count()
    )
