import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluice.functions.stats import chi2_survival
from sluice.operators import drift, predictions
from sluice.plans import monitor
from sluice.plans.monitoring_sets import sets_from_source

from tabletest import assert_same_rows


def sides(spark, base, cur, col="v", kind="double"):
    b = spark.createDataFrame([(x,) for x in base], f"{col} {kind}")
    c = spark.createDataFrame([(k, x) for k, xs in cur.items() for x in xs], f"batch_id int, {col} {kind}")
    return b, c


def stats_of(spark, base, cur, role, kind="double"):
    b, c = sides(spark, base, cur, kind=kind)
    out = drift.scored(drift.drift_statistics(b, c, {"v": role}))
    return {r.batch_id: r for r in out.collect()}


def test_published_law_values(spark):
    s = stats_of(spark, [1.0, 2.0, 3.0, 4.0], {0: [3.0, 4.0, 5.0, 6.0], 1: [1.0, 2.0, 3.0, 4.0]}, "numerical")
    assert s[0].ks_statistic == pytest.approx(0.5)
    assert s[0].wasserstein == pytest.approx(1.7889, abs=1e-4)
    assert s[1].ks_statistic == 0.0 and s[1].wasserstein == 0.0
    c = stats_of(spark, ["a", "a", "b"], {0: ["c", "d"], 1: ["a", "b", "a"]}, "categorical", "string")
    assert c[0].jensen_shannon == pytest.approx(math.sqrt(math.log(2)))
    assert c[0].chi2_p_value == 0.0  # a current level is new to the baseline
    assert c[1].jensen_shannon == pytest.approx(0.0, abs=1e-12)


def test_every_batch_of_the_data_is_scored(spark):
    s = stats_of(spark, [1.0, 2.0, 3.0, 4.0], {k: [float(k), k + 1.0] for k in range(12)}, "numerical")
    assert set(s) == set(range(12))
    assert s[11].n_current == 2 and s[11].ks_statistic == 1.0 and s[11].drifted is (s[11].ks_p_value < 0.05)


def test_z_test_sign_flips_with_level_and_single_level(spark):
    a = stats_of(spark, [0, 0, 0, 1], {0: [1, 1, 0, 1], 1: [0, 0]}, "categorical", "int")
    b = stats_of(spark, [1, 1, 1, 0], {0: [0, 0, 1, 0], 1: [1, 1]}, "categorical", "int")
    assert a[0].z == pytest.approx(-b[0].z) and a[0].z_p_value == pytest.approx(b[0].z_p_value)
    single = stats_of(spark, [1, 1], {0: [1]}, "categorical", "int")
    assert single[0].z == 0.0 and single[0].z_p_value == 1.0 and single[0].chi2_p_value == 1.0


def test_empty_side_gives_null_and_not_drifted(spark):
    s = stats_of(spark, [1.0, 2.0], {0: [float("nan")], 1: [1.0]}, "numerical")
    assert s[0].ks_statistic is None and s[0].drifted is False


def test_chi_square_tail_matches_table():
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(0.0, 3) == 1.0
    assert chi2_survival(100.0, 2) == pytest.approx(math.exp(-50), rel=1e-9)


def _ecdf_stats(b, c):
    xs = np.unique(np.concatenate([b, c]))
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    fc = np.searchsorted(np.sort(c), xs, side="right") / len(c)
    d = np.abs(fb - fc)
    w = np.sum(d[:-1] * np.diff(xs)) / max(np.std(b), 0.001)
    return d.max(), w


def test_drift_matches_brute_force_on_tables(spark, sf001):
    s = sets_from_source(spark, sf001)
    stats = {(r.batch_id, r.column_name): r for r in drift.drift_statistics(s.baseline, s.assigned).collect()}
    base = s.baseline.toPandas()
    cur = s.assigned.toPandas()
    for (k, col), r in stats.items():
        if r.role == "numerical":
            b = base[col].dropna().to_numpy(float)
            c = cur.loc[cur.batch_id == k, col].dropna().to_numpy(float)
            d, w = _ecdf_stats(b, c)
            assert r.ks_statistic == pytest.approx(d, abs=1e-12)
            assert r.wasserstein == pytest.approx(w, rel=1e-9)
        if r.role == "categorical":
            b = base[col].dropna().astype(str)
            c = cur.loc[cur.batch_id == k, col].dropna().astype(str)
            levels = sorted(set(b) | set(c))
            p = b.value_counts().reindex(levels, fill_value=0).to_numpy() / len(b)
            q = c.value_counts().reindex(levels, fill_value=0).to_numpy() / len(c)
            m = (p + q) / 2
            kl = lambda x: np.sum(np.where(x > 0, x * np.log(np.where(x > 0, x, 1) / m), 0))
            assert r.jensen_shannon == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2), abs=1e-12)
            e = len(c) * p
            chi = np.sum(np.where(p > 0, (q * len(c) - e) ** 2 / np.where(p > 0, e, 1), 0))
            assert r.chi2_statistic == pytest.approx(chi, rel=1e-9)
            assert r.n_levels == len(levels)
        assert r.n_baseline == (base[col].notna()).sum() or r.role == "numerical"


def test_drift_queries_have_contract_columns(spark, sf001):
    assert monitor.run_drift_dataset(spark, sf001).columns == ["batch_id", "n_columns", "n_drifted", "share", "dataset_drift"]
    by_col = monitor.run_drift_by_column(spark, sf001)
    assert by_col.columns == ["batch_id", "column_name", "method", "score", "threshold", "drifted"]
    assert by_col.groupBy("batch_id").count().filter("count != 8").count() == 0


def test_auc_with_ties_and_labels(spark):
    rows = spark.createDataFrame(
        [("m", 0, 0.1, 0), ("m", 0, 0.2, 0), ("m", 1, 0.3, 0), ("m", 1, 0.9, 1), ("t", 1, 0.5, 0), ("t", 0, 0.5, 0)],
        "g string, is_non_profit int, score double, prediction int",
    )
    got = {r.g: r.auc for r in predictions.auc(rows, ["g"], "score").collect()}
    assert got["m"] == 1.0 and got["t"] == 0.5
    lab = {r.g: r.auc for r in predictions.auc(rows, ["g"], "prediction").collect()}
    assert lab["m"] == 0.75


SQL_CASES = [
    ("latest_predictions", monitor.run_latest_predictions, monitor.LATEST_PREDICTIONS_SQL),
    ("evaluate_auc", monitor.run_evaluate_auc, monitor.EVALUATE_AUC_SQL),
    ("score_calibration", monitor.run_score_calibration, monitor.SCORE_CALIBRATION_SQL),
    ("model_quality_by_batch", monitor.run_model_quality_by_batch, monitor.MODEL_QUALITY_BY_BATCH_SQL),
    ("run_leaderboard", monitor.run_run_leaderboard, monitor.RUN_LEADERBOARD_SQL),
    ("select_best_model", monitor.run_select_best_model, monitor.SELECT_BEST_MODEL_SQL),
    ("drift_method_select", monitor.run_drift_method_select, monitor.DRIFT_METHOD_SELECT_SQL),
    ("monitor_correlated_columns", monitor.run_monitor_correlated_columns, monitor.MONITOR_CORRELATED_COLUMNS_SQL),
    ("monitor_duplicate_rows", monitor.run_monitor_duplicate_rows, monitor.MONITOR_DUPLICATE_ROWS_SQL),
    ("monitor_missing_columns", monitor.run_monitor_missing_columns, monitor.MONITOR_MISSING_COLUMNS_SQL),
    ("monitor_roc_auc", monitor.run_monitor_roc_auc, monitor.MONITOR_ROC_AUC_SQL),
    ("monitor_tpr", monitor.run_monitor_tpr, monitor.MONITOR_TPR_SQL),
    ("monitor_tnr", monitor.run_monitor_tnr, monitor.MONITOR_TNR_SQL),
    ("monitor_fpr", monitor.run_monitor_fpr, monitor.MONITOR_FPR_SQL),
    ("monitor_fnr", monitor.run_monitor_fnr, monitor.MONITOR_FNR_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_prediction_queries_match_sql(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_running_sums_are_exact_across_ranges(spark):
    from sluice.operators.cumulative import running_sums

    rows = [("a" if i % 3 else "b", float(i * 7 % 101), i % 5) for i in range(101)]
    df = spark.createDataFrame(rows, "g string, x double, w int").dropDuplicates(["g", "x"])
    got = {(r.g, r.x): (r.cum_w, r.next_x) for r in running_sums(df, ["g"], "x", ["w"], ranges=6).collect()}
    local = df.toPandas().sort_values(["g", "x"])
    for g, part in local.groupby("g"):
        cum = part["w"].cumsum().tolist()
        xs = part["x"].tolist()
        for i, x in enumerate(xs):
            assert got[(g, x)] == (cum[i], xs[i + 1] if i + 1 < len(xs) else None)
