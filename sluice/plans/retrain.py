"""Tuning the classifiers by cross-validation, and retraining when contracts have drifted.

Both work on a feed's model registry: every fitted candidate is logged as a run, and
only a winner is saved and registered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import KEY, TARGET
from sluice.operators import drift, features, predictions, training
from sluice.plans import train
from sluice.plans.monitor import by_column, drift_table
from sluice.plans.monitoring_sets import MonitoringSets, sets_from_source
from sluice.session import materialize
from sluice.sources.tables import append_table

#: (model name, setting, value) of each model that tuning compares.
CANDIDATES = (
    ("random_forest_classifier", "max_depth", 3),
    ("random_forest_classifier", "max_depth", 5),
    ("gbt_classifier", "max_depth", 3),
    ("gbt_classifier", "max_depth", 5),
    ("logistic_regression", "reg_param", 0.0),
    ("logistic_regression", "reg_param", 0.01),
)
LEARNER_PARAMS = {"max_depth": "maxDepth", "reg_param": "regParam"}


def learner_of(candidate: tuple):
    name, setting, value = candidate
    return training.classifier(name).setParams(**{LEARNER_PARAMS[setting]: value})


def setting_text(candidate: tuple) -> str:
    return f"{candidate[1]}={candidate[2]:g}"


def cross_validated_aucs(rows: DataFrame, candidates: Sequence[tuple], folds: int = 3, seed: int = training.SEED, parallelism: int = 4) -> list[float]:
    """Mean AUC of each candidate over folds that its features and model did not learn from."""
    fold = F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), KEY), F.lit(folds)).cast("int")
    rows = materialize(training.ordered(rows.withColumn("fold", fold)))
    featured = []
    for k in range(folds):
        stages = training.fit_features(rows.filter(F.col("fold") != k))
        featured.append(materialize(stages.transform(features.model_input(rows)).select("fold", TARGET, "scaled_features", "label")))

    def score(task: tuple[int, int]) -> DataFrame:
        k, candidate = task
        model = training.fit(learner_of(candidates[candidate]), featured[k].filter(F.col("fold") != k))
        scored = training.with_scores(model.transform(featured[k].filter(F.col("fold") == k)))
        return scored.select(F.lit(candidate).alias("candidate"), "fold", "score", TARGET)

    # Each task gets its own copy of the session's local properties, which running queries change.
    tasks = [inheritable_thread_target(rows.sparkSession)(partial(score, (k, c))) for k in range(folds) for c in range(len(candidates))]
    with ThreadPool(parallelism) as pool:
        scored = pool.map(lambda task: task(), tasks)
    together = scored[0]
    for more in scored[1:]:
        together = together.union(more)
    aucs = predictions.auc(together, ["candidate", "fold"], "score")
    means = {r[0]: r[1] for r in aucs.groupBy("candidate").agg(F.avg("auc")).collect()}
    return [means.get(k) for k in range(len(candidates))]


def tune_and_register(baseline: DataFrame, registry: str, candidates: Sequence[tuple] = CANDIDATES) -> DataFrame:
    """Rank the candidates by cross-validated AUC; fit, test, save and register the best.

    Each candidate is logged as a run, with ``mean_auc`` in the table ``run_metrics``.
    """
    spark, start = baseline.sparkSession, train.now()
    prepared = train.prepare(baseline)
    means = cross_validated_aucs(prepared.train, candidates)
    order = sorted(range(len(candidates)), key=lambda k: (-(means[k] or 0), candidates[k][0], setting_text(candidates[k])))
    best = candidates[order[0]]
    model = PipelineModel([*prepared.feature_model.stages, training.fit(learner_of(best), prepared.featured_train)])
    test = materialize(training.ordered(prepared.test))
    test_auc = train.auc_of(training.score(model, test))
    sizes = prepared.featured_train.count(), test.count()
    results, metrics = [], []
    for rank, k in enumerate(order, 1):
        name, auc = candidates[k][0], test_auc if rank == 1 else None
        run_id = train.log_run(spark, registry, name, learner_of(candidates[k]), start, sizes, auc)
        metrics.append((run_id, "mean_auc", means[k]))
        results.append((name, setting_text(candidates[k]), means[k], rank, auc))
    append_table(spark.createDataFrame(metrics, "run_id string, metric_key string, metric_value double"), registry, "run_metrics")
    train.save_and_register(spark, registry, best[0], model, metrics[0][0])
    return spark.createDataFrame(results, "model_name string, setting string, mean_auc double, rank int, test_auc double")


def run_tune_and_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which settings of the three classifiers rank non-profit suppliers best?"""
    return tune_and_register(sets_from_source(spark, source_dir).baseline, train.feed_registry(spark, source_dir))


OUTCOME = (
    "n_batches bigint, n_drifted bigint, n_contracts bigint, action string, champion_auc double, "
    "challenger_auc double, model_name string, version int"
)


def retrain_on_drift(sets: MonitoringSets, by_batch: DataFrame, registry: str) -> DataFrame:
    """Refit the best model with the contracts of drifted batches; register it only if it ranks better.

    ``by_batch`` tells which batches drifted.  The split depends on the contract number
    alone, so no contract that the best model learned from is among the test rows.
    """
    spark = sets.clean.sparkSession
    champion = train.best_or_trained(sets.baseline, registry)
    name, version = champion["model_name"], champion["version"]
    drifted = [r["batch_id"] for r in by_batch.filter("dataset_drift").select("batch_id").collect()]
    n_batches = by_batch.count()
    if not drifted:
        return spark.createDataFrame([(n_batches, 0, 0, "kept", None, None, name, version)], OUTCOME)
    start = train.now()
    members = sets.baseline.select(KEY).union(sets.assigned.filter(F.col("batch_id").isin(drifted)).select(KEY)).distinct()
    prepared = train.prepare(sets.clean.join(members, KEY, "left_semi"))
    test = materialize(training.ordered(prepared.test))
    old = PipelineModel.load(champion["source_uri"])
    learner = training.like(name, old.stages[-1])
    new = PipelineModel([*prepared.feature_model.stages, training.fit(learner, prepared.featured_train)])
    old_auc, new_auc = (train.auc_of(training.score(m, test)) for m in (old, new))
    sizes = prepared.featured_train.count(), test.count()
    run_id = train.log_run(spark, registry, name, learner, start, sizes, new_auc)
    better = new_auc is not None and (old_auc is None or new_auc > old_auc)
    if better:
        version = train.save_and_register(spark, registry, name, new, run_id, stage=train.PROMOTED)
    outcome = (n_batches, len(drifted), sum(sizes), "promoted" if better else "rejected", old_auc, new_auc, name, version)
    return spark.createDataFrame([outcome], OUTCOME)


def run_retrain_on_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does a model that has seen the drifted contracts rank better than the best one so far?"""
    sets = sets_from_source(spark, source_dir)
    return retrain_on_drift(sets, drift.dataset_drift(by_column(drift_table(sets))), train.feed_registry(spark, source_dir))
