"""Training, scoring and comparison of the non-profit classifiers with Spark ML.

Training rows are hash-partitioned by contract and sorted within partitions
before fitting, so a rerun on the same input and session settings sees rows in
the same order: the seeded learners then give identical models.  The prepared
features are checkpointed once and shared by all three learners.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contracts import KEY
from sluice.operators import features
from sluice.session import run_folder

SEED = 142


def classifier(name: str, seed: int = SEED):
    """The three compared learners with their settings."""
    common = dict(featuresCol="scaled_features", labelCol="label")
    if name == "random_forest_classifier":
        return RandomForestClassifier(numTrees=20, maxDepth=5, impurity="gini", seed=seed, **common)
    if name == "logistic_regression":
        return LogisticRegression(regParam=0.0, elasticNetParam=0.0, maxIter=100, threshold=0.5, fitIntercept=True, **common)
    if name == "gbt_classifier":
        return GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, lossType="logistic", seed=seed, **common)
    raise ValueError(f"unknown model {name}")


def like(name: str, model):
    """An unfitted learner with the settings of a fitted one."""
    learner = classifier(name)
    for param, value in model.extractParamMap().items():
        if learner.hasParam(param.name):
            learner.set(learner.getParam(param.name), value)
    return learner


MODEL_NAMES = ("random_forest_classifier", "logistic_regression", "gbt_classifier")


def ordered(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repeatable row placement: hash partitions by key, key order within each."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, KEY).sortWithinPartitions(KEY)


def fit_features(train: DataFrame) -> PipelineModel:
    return features.feature_pipeline().fit(features.model_input(train))


def fit(learner, featured_train: DataFrame):
    """The fitted model without its training summary.

    A summary holds on to the session, which cannot be sent to tasks once it has observed
    a DataFrame; a model that was saved and read again has none.
    """
    model = learner.fit(featured_train)
    if not getattr(model, "hasSummary", False):
        return model
    path = run_folder(featured_train.sparkSession, "models/fitted")
    model.write().save(path)
    return type(model).load(path)


def fit_model(name: str, featured_train: DataFrame):
    return fit(classifier(name), featured_train)


def with_scores(scored: DataFrame) -> DataFrame:
    """probability of class 1 and prediction = 1 iff that probability exceeds 0.5."""
    p = vector_to_array("probability").getItem(1)
    return scored.withColumn("score", p).withColumn("prediction01", F.when(p > 0.5, 1).otherwise(0))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply saved feature stages and classifier: adds score and prediction01."""
    return with_scores(model.transform(features.model_input(rows)))


def feature_importance(model_name: str, model, slots: list[str]) -> list[tuple]:
    """(model_name, slot, feature_name, importance) for a tree model; none for others."""
    if not hasattr(model, "featureImportances"):
        return []
    imp = model.featureImportances.toArray()
    return [(model_name, i, slots[i], float(imp[i])) for i in range(len(slots))]
