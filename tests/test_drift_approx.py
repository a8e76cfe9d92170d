import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.contracts import AMOUNTS
from sluice.operators import drift, drift_approx
from sluice.plans.monitoring_sets import sets_from_source


@pytest.fixture(scope="module")
def sets(spark, sf001):
    return sets_from_source(spark, sf001)


def test_approximate_drift_within_allowed_error(spark, sets):
    exact = {(r.batch_id, r.column_name): r for r in drift.drift_statistics(sets.baseline, sets.assigned).collect()}
    approx = drift_approx.approximate_drift(sets.baseline, sets.assigned).collect()
    assert len(approx) == len({k for k in exact if k[1] in AMOUNTS})
    for r in approx:
        e = exact[(r.batch_id, r.column_name)]
        if e.ks_statistic is None:
            assert r.statistic is None and r.score is None
            continue
        assert abs(r.statistic - e.ks_statistic) <= 0.01
        assert abs(r.score - e.wasserstein) <= 0.02 + 0.05 * e.wasserstein


def test_one_far_outlier_keeps_its_weight(spark):
    values = spark.range(30_000).select((F.col("id") % 100 / 100.0).alias("v"))
    current = values.withColumn("batch_id", F.lit(0))
    outlier = spark.createDataFrame([(1e6, 0)], "v double, batch_id int")
    r = drift_approx.approximate_drift(values, current.unionByName(outlier), ["v"]).first()
    exact = drift.drift_statistics(values, current.unionByName(outlier), {"v": "numerical"}).first().wasserstein
    assert exact > 100 and r.w_drifted
    assert abs(r.score - exact) <= 0.02 + 0.05 * exact


def test_quantiles_rank_within_tolerance(spark, sets):
    q = {(r.batch_id, r.column_name): r for r in drift_approx.amount_quantiles(sets.baseline, sets.assigned).collect()}
    base = sets.baseline.toPandas()
    cur = sets.assigned.toPandas()
    for (k, col), r in q.items():
        vals = (base[col] if k == -1 else cur.loc[cur.batch_id == k, col]).dropna().to_numpy(float)
        vals = np.sort(vals[~np.isnan(vals)])
        n = len(vals)
        assert r.n == n
        for p, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            if n == 0:
                assert got is None
                continue
            lo = np.searchsorted(vals, got, side="left") + 1
            hi = np.searchsorted(vals, got, side="right")
            assert got in vals
            assert lo - (0.01 * n + 1) <= p * n <= hi + (0.01 * n + 1)


def test_new_batch_is_scored_from_the_stored_baseline(spark, sets, tmp_path):
    """The baseline is summarised in parts, stored and merged; its rows are not read again."""
    parts = sets.baseline.withColumn("part", F.pmod(F.xxhash64("contract_number"), F.lit(3)).cast("int"))
    drift_approx.summarize(parts, by=["part"]).write.parquet(f"{tmp_path}/baseline")
    merged = drift_approx.merge_summaries(spark.read.parquet(f"{tmp_path}/baseline").drop("part"))
    batch = sets.assigned.groupBy("batch_id").count().orderBy(F.desc("count")).first()["batch_id"]
    rows = sets.assigned.filter(F.col("batch_id") == batch)
    grid = spark.createDataFrame([(batch, c) for c in AMOUNTS], "batch_id int, column_name string")
    found = drift_approx.drift_from_summaries(merged, drift_approx.summarize(rows, by=["batch_id"]), grid).collect()
    exact = {r.column_name: r for r in drift.drift_statistics(sets.baseline, rows).collect()}
    assert len(found) == len(AMOUNTS)
    for r in found:
        assert abs(r.statistic - exact[r.column_name].ks_statistic) <= 0.01
        assert abs(r.score - exact[r.column_name].wasserstein) <= 0.02 + 0.05 * exact[r.column_name].wasserstein


def test_distances_of_heavy_tails_and_signs(spark):
    rng = np.random.default_rng(7)
    base = np.concatenate([rng.lognormal(8, 3, 20_000), np.zeros(3000), -rng.lognormal(2, 1, 500)])
    other = np.concatenate([rng.lognormal(8.2, 3, 9_000), np.full(2000, 5e4)])
    frame = lambda values: spark.createDataFrame([(float(v),) for v in values], "v double")
    r = drift_approx.approximate_drift(frame(base), frame(other).withColumn("batch_id", F.lit(0)), ["v"]).first()
    at = np.sort(np.concatenate([base, other]))
    gaps = np.searchsorted(np.sort(base), at, "right") / len(base) - np.searchsorted(np.sort(other), at, "right") / len(other)
    exact = (np.abs(gaps[:-1]) * np.diff(at)).sum() / base.std()
    assert abs(r["statistic"] - np.abs(gaps).max()) <= 0.01
    assert abs(r["score"] - exact) <= 0.02 + 0.05 * exact
