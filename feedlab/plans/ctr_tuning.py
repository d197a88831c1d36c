"""Grid search for the logistic click model on one held-out part of the training rows.

Every setting is fitted once on 80 % of the training rows and compared on the other
20 %, all settings in one pass over these. The best setting is then fitted on all
training rows together with its features, so that what is kept can score raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.operators.evaluation import binary_areas, curve_areas
from feedlab.plans.ctr import click_probability, featurize, feature_pipeline, model_rows, samples_of, save_click_model, split_rows
from feedlab.session import fresh_subdir

GRID = {"regParam": [0.1, 0.01], "fitIntercept": [True, False], "elasticNetParam": [0.0, 0.5, 1.0]}


class Tuned(NamedTuple):
    """All settings with their validation area, the best one, and its model fitted on all training rows."""

    settings: DataFrame
    best: dict
    model: PipelineModel


def settings_of(grid: Mapping[str, Sequence], estimator: LogisticRegression) -> list[dict]:
    """All combinations of a grid; a parameter that the estimator does not have is an error."""
    if unknown := [name for name in grid if not estimator.hasParam(name)]:
        raise ValueError(f"{type(estimator).__name__} has no parameter {', '.join(unknown)}")
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def tune_logistic(train: DataFrame, grid: Mapping[str, Sequence] = GRID, seed: int = 42) -> Tuned:
    """Search ``grid`` on one split of ``train``; of equally good settings the first wins."""
    estimator = LogisticRegression(labelCol="y", maxIter=10)
    settings = settings_of(grid, estimator)
    # A seed of its own: with that of the test split, hashes would all lie in the training range.
    fit_rows, held_rows = split_rows(train, seed + 1, 0.8)
    _, fitted, held = featurize(fit_rows, held_rows, "plain")
    fitted, held = fitted.select("features", "y").persist(), held.select("features", "label").persist()
    try:
        scored = None
        for number, setting in enumerate(settings):
            one = estimator.copy({estimator.getParam(k): v for k, v in setting.items()}).fit(fitted).transform(held)
            one = one.select(F.lit(number).alias("setting"), click_probability(one).alias("p"), "label")
            scored = one if scored is None else scored.unionByName(one)
        # One row for each setting; without both classes in the held-out rows there is no area.
        areas = {r.setting: r.auc_roc for r in curve_areas(scored, "p", "label", ["setting"]).collect()}
    finally:
        fitted.unpersist()
        held.unpersist()
    best = max(range(len(settings)), key=lambda n: (areas.get(n) or 0.0, -n))
    rows = [(*setting.values(), areas.get(n), n == best) for n, setting in enumerate(settings)]
    kinds = {bool: "boolean", float: "double", int: "int"}
    schema = ", ".join(f"{name} {kinds[type(values[0])]}" for name, values in grid.items())
    chosen = estimator.copy({estimator.getParam(k): v for k, v in settings[best].items()})
    model = Pipeline(stages=[*feature_pipeline("plain").getStages(), chosen]).fit(train)
    return Tuned(train.sparkSession.createDataFrame(rows, f"{schema}, validation_auc double, best boolean"), settings[best], model)


def run_tuning_job(samples: DataFrame, folder: str) -> DataFrame:
    """Tune, save the refitted model under ``<folder>/model`` and its area on the test rows under ``<folder>/report``."""
    train, test = split_rows(model_rows(samples))
    tuned = tune_logistic(train)
    save_click_model(tuned.model, f"{folder}/model")
    scored = tuned.model.transform(test)
    roc, pr = binary_areas(scored.select(click_probability(scored).alias("probability"), "label"))
    report = [(*[float(v) for v in tuned.best.values()], roc, pr)]
    names = ", ".join(f"{name} double" for name in tuned.best)
    samples.sparkSession.createDataFrame(report, f"{names}, test_auc_roc double, test_auc_pr double").write.json(f"{folder}/report")
    return tuned.settings


def logistic_tuning_query(spark: SparkSession, base: str) -> DataFrame:
    """Validation area of each of twelve settings, and which of them is kept."""
    return run_tuning_job(samples_of(spark, base), fresh_subdir(spark, "click-tuning")).select(
        F.col("regParam").alias("reg_param"), F.col("fitIntercept").alias("fit_intercept"),
        F.col("elasticNetParam").alias("elastic_net"), "validation_auc", "best")
