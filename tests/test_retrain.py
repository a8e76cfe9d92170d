"""Tuning by cross-validation and retraining after drift, on one registry."""

import pytest

from sluice.plans import retrain, train
from sluice.plans.monitoring_sets import sets_from_source
from sluice.sources.tables import read_table


@pytest.fixture(scope="module")
def sets(spark, sf001):
    return sets_from_source(spark, sf001)


def batches(spark, drifted):
    return spark.createDataFrame([(k, k in drifted) for k in range(3)], "batch_id int, dataset_drift boolean")


def test_tune_then_retrain(spark, sets, tmp_path):
    registry = str(tmp_path / "registry")
    candidates = [("logistic_regression", "reg_param", 0.0), ("logistic_regression", "reg_param", 100.0)]
    rows = retrain.tune_and_register(sets.baseline, registry, candidates).collect()
    assert [(r.setting, r["rank"]) for r in rows] == [("reg_param=0", 1), ("reg_param=100", 2)]
    assert rows[0].test_auc >= 0.7 and rows[1].test_auc is None
    assert read_table(spark, registry, "runs").count() == 2 and read_table(spark, registry, "model_versions").count() == 1

    kept = retrain.retrain_on_drift(sets, batches(spark, ()), registry).first()
    assert (kept.action, kept.n_batches, kept.n_drifted, kept.n_contracts, kept.version) == ("kept", 3, 0, 0, 1)

    first = retrain.retrain_on_drift(sets, batches(spark, (0, 2)), registry).first()
    assert first.action == ("promoted" if first.challenger_auc > first.champion_auc else "rejected")
    assert first.version == (2 if first.action == "promoted" else 1)
    again = retrain.retrain_on_drift(sets, batches(spark, (0, 2)), registry).first()
    assert again.action == "rejected" and again.version == first.version
    assert train.best_registered(spark, registry)["version"] == first.version
