"""Plan shape: no Python functions on data rows (only correlations read whole batches), no single-task exchange over data, pushed scan filters."""

import pytest

from sluice.plans import etl, monitor, monitoring_sets, profile

from tabletest import data_dir

JOBS = {
    "clean_contracts": profile.run_clean_contracts,
    "profile_contracts": profile.run_profile_contracts,
    "top_departments": profile.run_top_departments,
    "quality_gate_staging": etl.run_quality_gate_staging,
    "batch_assign": monitoring_sets.run_batch_assign,
    "latest_predictions": monitor.run_latest_predictions,
    "evaluate_auc": monitor.run_evaluate_auc,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_parents(text: str) -> list[str]:
    """The operator above every single-partition exchange in a plan."""
    lines = text.splitlines()
    return [lines[i - 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_task_over_rows(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.01")))
    assert "EvalPython" not in text
    # Only the merge of a keyless aggregate (one partial row per task) may use one partition.
    for parent in single_partition_parents(text):
        assert "Aggregate(keys=[]" in parent or "Aggregate(key=[]" in parent, parent


def test_null_keys_are_filtered_in_the_scan(spark):
    text = plan_text(profile.run_clean_contracts(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(contract_no)]" in text
