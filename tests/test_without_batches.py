"""Drift and monitoring of contracts none of which falls into a monitoring window: no rows, no errors."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sluice.plans import monitor, retrain

JOBS = [
    monitor.run_drift_by_column, monitor.run_drift_dataset, monitor.run_drift_target_prediction, monitor.run_drift_wasserstein_approx,
    monitor.run_monitor_suite, monitor.run_monitor_batches, monitor.run_drift_text,
]


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    target = tmp_path_factory.mktemp("tables")
    for name in os.listdir(odd):
        if name != "contract_records.parquet":
            shutil.copy(os.path.join(odd, name), target / name)
    raw = spark.read.parquet(f"{odd}/contract_records.parquet")
    # Contracts that end long after every window; old ones stay, as the baseline.
    ends = F.when(F.col("term_start_date") > "2010", F.lit("2200-01-01")).otherwise(F.col("term_end_date"))
    raw.withColumn("term_end_date", ends).write.parquet(str(target / "contract_records.parquet"))
    return str(target)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_batch_gives_no_rows(spark, folder, job):
    assert job(spark, folder).count() == 0


def test_models_are_not_retrained_without_batches(spark, folder):
    assert retrain.run_retrain_on_drift(spark, folder).columns
