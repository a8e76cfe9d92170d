import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators import monitoring
from sluice.plans import monitor


def test_surplus_copies_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a"), (2, "a"), (2, "a")], "batch_id int, v string")
    got = {r.batch_id: r.surplus for r in monitoring.surplus_copies(df, ["v"], ["batch_id"]).collect()}
    assert got == {1: 1, 2: 2}


def test_missing_columns_counts_null_nan_and_empty_text(spark):
    df = spark.createDataFrame(
        [(0, None, 1.0, "x"), (0, 1, float("nan"), " "), (1, 1, 1.0, ""), (1, 2, 2.0, "y")],
        "batch_id int, a int, b double, c string",
    )
    rows = {r.batch_id: (r.value, r.status) for r in monitoring.missing_columns(df, ["a", "b", "c"], bound=1).collect()}
    assert rows == {0: (2.0, "pass"), 1: (1.0, "warning")}


def test_drift_count_fails_on_one_amount_and_share_passes(spark):
    by_col = spark.createDataFrame(
        [(0, c, c == "payments_made") for c in ("contract_awarded_amount", "purchase_orders_outstanding", "payments_made", "remaining_contract_award_amount")],
        "batch_id int, column_name string, drifted boolean",
    )
    assert monitoring.drifted_count(by_col).first().status == "fail"
    share = monitoring.drifted_share(by_col).first()
    assert share.value == 0.25 and share.status == "pass"


def test_rate_bounds_and_error_status(spark):
    quality = spark.createDataFrame([(0, "m", 0.5), (1, "m", 0.7), (2, "m", None), (0, "n", 0.5)], "batch_id int, model_name string, tpr double")
    ref = spark.createDataFrame([("m", 0.6)], "model_name string, tpr double")
    got = {(r.batch_id, r.model_name): (r.lower_bound, r.upper_bound, r.status) for r in monitoring.rate_test(quality, ref, "tpr").collect()}
    assert got[(0, "m")][2] == "pass" and got[(0, "m")][0] == pytest.approx(0.48)
    assert got[(1, "m")][2] == "pass" and got[(2, "m")][2] == "error" and got[(0, "n")][2] == "error"


def test_monitor_batches_covers_every_batch_and_model(spark, sf001):
    rows = monitor.run_monitor_batches(spark, sf001).collect()
    models = {r.model_name for r in rows} - {"*"}
    batches = {r.batch_id for r in rows}
    per = {}
    for r in rows:
        per.setdefault((r.batch_id, r.model_name), set()).add(r.test_name)
    for b in batches:
        assert len(per[(b, "*")]) == 5
        for m in models:
            assert per[(b, m)] == {"roc_auc", "tpr", "tnr", "fpr", "fnr"}


def test_snapshots_append(spark, sf001, tmp_path):
    inputs = monitor.monitor_inputs(spark, sf001)
    suite = monitor.suite_of(inputs)
    root = str(tmp_path)
    first = monitor.append_snapshot(inputs, suite, root, tags=["t1"], when=dt.datetime(2024, 1, 1))
    second = monitor.append_snapshot(inputs, suite, root, when=dt.datetime(2024, 1, 2))
    stored_once = second.count()
    assert first.count() == stored_once > 0
    again = monitor.append_snapshot(inputs, suite, root, when=dt.datetime(2024, 1, 2))  # the second run, tried again
    assert again.count() == stored_once
    stored = spark.read.parquet(f"{root}/monitoring_snapshots_by_run.parquet")
    assert stored.select("snapshot_time").distinct().count() == 2
    assert first.filter(F.col("kind") == "drift").filter(F.col("model_name") == "*").count() == 0
    assert stored.filter(F.col("snapshot_time") == F.lit("2024-01-01").cast("timestamp")).first().metadata["deployment"] == "test"
