"""Drift, model-quality and registry jobs over the contract tables.

Each ``run_*`` takes a session and the folder of landed tables.  The drift
statistics of all batches and columns come from one ``drift_statistics``
pass over the checkpointed baseline and batch sets.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import AMOUNTS, ROLES
from sluice.operators import drift, drift_approx, monitoring, predictions, registry, served_inputs, text_drift
from sluice.plans.inputs import clean_from_source, prediction_log
from sluice.plans.monitoring_sets import MonitoringSets, sets_from_source
from sluice.session import materialize, run_folder, source_folder
from sluice.sources.tables import read_table, replace_table, table_path

MONITORED = tuple(AMOUNTS) + tuple(ROLES.categorical)


def monitored_columns(include_text: bool = False) -> dict[str, str]:
    """Monitored columns and roles; free-text columns only when they are asked for."""
    cols = drift.default_columns()
    return cols if include_text else {c: r for c, r in cols.items() if r != "text"}


def drift_table(sets: MonitoringSets, include_text: bool = False) -> DataFrame:
    """Drift statistics of every batch and monitored column, checkpointed (it is small)."""
    stats = drift.drift_statistics(sets.baseline, sets.assigned, monitored_columns(include_text))
    return materialize(drift.scored(stats))


def _drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return drift_table(sets_from_source(spark, source_dir))


def run_drift_method_select(spark: SparkSession, source_dir: str) -> DataFrame:
    stats = drift_table(sets_from_source(spark, source_dir), include_text=True)
    return stats.select("batch_id", "column_name", "role", "n_baseline", "n_levels", "method", "threshold")


def _drifted(score: str, below: bool, threshold: float):
    col = F.col(score)
    return F.coalesce(col < threshold if below else col >= threshold, F.lit(False)).alias("drifted")


def run_drift_ks(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        _drift(spark, source_dir)
        .filter(F.col("column_name").isin(*AMOUNTS))
        .select("batch_id", "column_name", F.col("ks_statistic").alias("statistic"), F.col("ks_p_value").alias("p_value"), _drifted("ks_p_value", True, 0.05))
    )


def run_drift_wasserstein(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        _drift(spark, source_dir)
        .filter(F.col("column_name").isin(*AMOUNTS))
        .select("batch_id", "column_name", F.col("wasserstein").alias("score"), _drifted("wasserstein", False, 0.1))
    )


def run_drift_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        _drift(spark, source_dir)
        .filter(F.col("column_name").isin(*ROLES.categorical))
        .select(
            "batch_id",
            "column_name",
            F.col("chi2_statistic").alias("statistic"),
            F.col("chi2_p_value").alias("p_value"),
            _drifted("chi2_p_value", True, 0.05),
        )
    )


def run_drift_z_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        _drift(spark, source_dir)
        .filter(F.col("column_name").isin(*ROLES.categorical) & (F.col("n_levels") <= 2))
        .select("batch_id", "column_name", "z", F.col("z_p_value").alias("p_value"), _drifted("z_p_value", True, 0.05))
    )


def run_drift_jensen_shannon(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        _drift(spark, source_dir)
        .filter(F.col("column_name").isin(*ROLES.categorical))
        .select("batch_id", "column_name", F.col("jensen_shannon").alias("score"), _drifted("jensen_shannon", False, 0.1))
    )


def by_column(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("column_name").isin(*MONITORED)).select(
        "batch_id", "column_name", "method", "score", "threshold", "drifted"
    )


def run_drift_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_column(_drift(spark, source_dir))


def run_drift_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return drift.dataset_drift(by_column(_drift(spark, source_dir)))


# --- served predictions ----------------------------------------------------


def run_latest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.latest_predictions(prediction_log(spark, source_dir), clean_from_source(spark, source_dir))


def run_evaluate_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.evaluate_auc(prediction_log(spark, source_dir), clean_from_source(spark, source_dir))


def quality_inputs(spark: SparkSession, source_dir: str) -> tuple[MonitoringSets, DataFrame]:
    sets = sets_from_source(spark, source_dir)
    latest = materialize(predictions.latest_predictions(prediction_log(spark, source_dir), sets.clean))
    return sets, latest


def run_model_quality_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    sets, latest = quality_inputs(spark, source_dir)
    return predictions.model_quality_by_batch(sets.assigned, latest)


def target_prediction_drift(sets: MonitoringSets, latest: DataFrame) -> DataFrame:
    """Drift of the label and of each model's prediction, per batch and model."""
    cols = {"target": "categorical", "prediction": "categorical"}
    preds = latest.select("model_name", "contract_number", F.col("is_non_profit").alias("target"), "prediction")
    base = sets.baseline.select("contract_number").join(preds, "contract_number")
    cur = sets.assigned.select("batch_id", "contract_number").join(preds, "contract_number")
    stats = drift.scored(drift.drift_statistics(base, cur, cols, group=["model_name"]))
    return stats.select("batch_id", "model_name", "column_name", "method", "score", "drifted")


def run_drift_target_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    sets, latest = quality_inputs(spark, source_dir)
    return target_prediction_drift(sets, latest)


def run_monitor_served_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Did the inputs that deployed models saw drift, or differ from the contracts' own values?"""
    sets = sets_from_source(spark, source_dir)
    served = served_inputs.served_inputs(read_table(spark, source_dir, "prediction_inputs"), prediction_log(spark, source_dir))
    return served_inputs.monitor_served_inputs(served, sets.clean, sets.baseline)


# --- registry ----------------------------------------------------------------


def _registry_tables(spark: SparkSession, source_dir: str):
    return (
        read_table(spark, source_dir, "tracking_runs"),
        read_table(spark, source_dir, "run_metrics"),
        read_table(spark, source_dir, "registered_versions"),
    )


def run_run_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.run_leaderboard(*_registry_tables(spark, source_dir))


def run_select_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry.select_best_model(*_registry_tables(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------


def _with_clean(extra: str) -> str:
    from sluice.operators.cleaning import CLEAN_CONTRACTS_CTE

    return CLEAN_CONTRACTS_CTE.rstrip() + extra


LATEST_PREDICTIONS_SQL = _with_clean(
    """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, contract_no ORDER BY scored_at DESC, pred_id DESC) AS rn
    FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score))
  WHERE rn = 1
)
SELECT l.model_name, c.contract_number, l.model_version, l.scored_at, l.score, l.prediction, c.is_non_profit
FROM latest l JOIN clean_contracts c ON l.contract_no = c.contract_number"""
)


def _auc_sql(source: str, keys: str, score: str) -> str:
    return f"""(
  SELECT {keys}, sum(pos * (cneg - neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS auc FROM (
    SELECT *, sum(neg) OVER (PARTITION BY {keys} ORDER BY s) AS cneg FROM (
      SELECT {keys}, CAST({score} AS DOUBLE) AS s, count(*) FILTER (WHERE is_non_profit = 1) AS pos,
             count(*) FILTER (WHERE is_non_profit <> 1) AS neg
      FROM {source} WHERE {score} IS NOT NULL GROUP BY ALL))
  GROUP BY ALL)"""


EVALUATE_AUC_SQL = _with_clean(
    f""",
scored AS (
  SELECT p.model_name, p.model_version, p.score, p.prediction, c.is_non_profit
  FROM (SELECT DISTINCT * FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score)) p
  JOIN clean_contracts c ON p.contract_no = c.contract_number
)
SELECT s.model_name, s.model_version, s.n, s.n_pos, a.auc, b.auc AS auc_label
FROM (SELECT model_name, model_version, count(*) AS n, count(*) FILTER (WHERE is_non_profit = 1) AS n_pos
      FROM scored GROUP BY ALL) s
LEFT JOIN {_auc_sql("scored", "model_name, model_version", "score")} a USING (model_name, model_version)
LEFT JOIN {_auc_sql("scored", "model_name, model_version", "prediction")} b USING (model_name, model_version)"""
)


def _model_quality_sql() -> str:
    from sluice.plans.monitoring_sets import _PERIOD_CTE

    return _with_clean(
        _PERIOD_CTE.rstrip()
        + f""",
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, contract_no ORDER BY scored_at DESC, pred_id DESC) AS rn
    FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score))
  WHERE rn = 1
),
joined AS (
  SELECT a.batch_id, l.model_name, l.score, l.prediction, a.is_non_profit
  FROM assigned a JOIN latest l ON l.contract_no = a.contract_number
),
counts AS (
  SELECT batch_id, model_name, count(*) AS n,
         count(*) FILTER (WHERE prediction = 1 AND is_non_profit = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND is_non_profit <> 1) AS fp,
         count(*) FILTER (WHERE prediction <> 1 AND is_non_profit <> 1) AS tn,
         count(*) FILTER (WHERE prediction <> 1 AND is_non_profit = 1) AS fn
  FROM joined GROUP BY ALL
)
SELECT c.batch_id, c.model_name, c.n, c.tp, c.fp, c.tn, c.fn,
       c.tp / nullif(c.tp + c.fn, 0) AS tpr, c.tn / nullif(c.tn + c.fp, 0) AS tnr,
       c.fp / nullif(c.fp + c.tn, 0) AS fpr, c.fn / nullif(c.fn + c.tp, 0) AS fnr, a.auc
FROM counts c LEFT JOIN {_auc_sql("joined", "batch_id, model_name", "score")} a USING (batch_id, model_name)"""
    )


SCORE_CALIBRATION_SQL = _with_clean(
    """,
scored AS (
  SELECT DISTINCT ON (pred_id) model_name, model_version, score, is_non_profit,
         len(list_filter([1, 2, 3, 4, 5, 6, 7, 8, 9], lambda k: score >= k / 10.0::DOUBLE)) AS bin
  FROM prediction_log JOIN clean_contracts ON contract_no = contract_number
  WHERE score IS NOT NULL AND NOT isnan(score)
)
SELECT model_name, model_version, CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN is_non_profit = 1 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM scored GROUP BY ALL"""
)

MODEL_QUALITY_BY_BATCH_SQL = _model_quality_sql()

_RUN_AUC_CTE = """
WITH run_auc AS (
  SELECT run_id, arg_max(metric_value, (step, logged_at, metric_value)) AS auc
  FROM run_metrics WHERE metric_key = 'AUC' AND metric_value IS NOT NULL
    AND lower(CAST(metric_value AS VARCHAR)) NOT IN ('nan', '-nan')
  GROUP BY run_id
)"""

RUN_LEADERBOARD_SQL = (
    _RUN_AUC_CTE
    + """
SELECT r.run_id, r.experiment_name, r.run_name, r.status, a.auc,
       CAST(CASE WHEN a.auc IS NOT NULL THEN
         rank() OVER (PARTITION BY r.experiment_name ORDER BY a.auc DESC NULLS LAST) END AS INTEGER) AS rank,
       (SELECT count(*) FROM registered_versions v WHERE v.run_id = r.run_id) AS n_versions
FROM tracking_runs r LEFT JOIN run_auc a USING (run_id)"""
)

SELECT_BEST_MODEL_SQL = (
    _RUN_AUC_CTE
    + """
, best_version AS (
  SELECT run_id, arg_max(model_name, (version, model_name)) AS model_name, max(version) AS version,
         arg_max(source_uri, (version, model_name)) AS source_uri
  FROM registered_versions WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT r.run_id, r.run_name, a.auc AS metric_value, v.model_name, v.version, v.source_uri
FROM tracking_runs r JOIN run_auc a USING (run_id) JOIN best_version v USING (run_id)
WHERE r.experiment_name = 'contract-classification' AND r.status = 'FINISHED'
ORDER BY a.auc DESC, r.run_id LIMIT 1"""
)


# --- monitoring tests --------------------------------------------------------


@dataclass(frozen=True)
class MonitorInputs:
    sets: MonitoringSets
    latest: DataFrame
    by_column: DataFrame
    quality: DataFrame
    base_rates: DataFrame


def monitor_inputs(spark: SparkSession, source_dir: str) -> MonitorInputs:
    sets, latest = quality_inputs(spark, source_dir)
    by_col = by_column(drift_table(sets))
    quality = materialize(predictions.model_quality_by_batch(sets.assigned, latest))
    base_rates = materialize(predictions.baseline_rates(sets.baseline, latest))
    return MonitorInputs(sets, latest, by_col, quality, base_rates)


def _data_inputs(spark: SparkSession, source_dir: str):
    sets = sets_from_source(spark, source_dir)
    return sets, by_column(drift_table(sets))


def _test(df: DataFrame, with_model: bool) -> DataFrame:
    cols = list(monitoring.TEST_COLUMNS) if with_model else [c for c in monitoring.TEST_COLUMNS if c != "model_name"]
    return df.select(*cols)


def run_monitor_drifted_count(spark: SparkSession, source_dir: str) -> DataFrame:
    _, by_col = _data_inputs(spark, source_dir)
    return _test(monitoring.drifted_count(by_col), False)


def run_monitor_drifted_share(spark: SparkSession, source_dir: str) -> DataFrame:
    _, by_col = _data_inputs(spark, source_dir)
    return _test(monitoring.drifted_share(by_col), False)


def run_monitor_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    sets = sets_from_source(spark, source_dir)
    return _test(monitoring.duplicate_rows(sets.baseline, sets.assigned), False)


def run_monitor_correlated_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    sets = sets_from_source(spark, source_dir)
    return _test(monitoring.correlated_columns(sets.baseline, sets.assigned), False)


def run_monitor_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    sets = sets_from_source(spark, source_dir)
    return _test(monitoring.missing_columns(sets.assigned), False)


def run_monitor_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    sets, latest = quality_inputs(spark, source_dir)
    return _test(monitoring.roc_auc_test(predictions.model_quality_by_batch(sets.assigned, latest)), True)


def _rate(rate: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        sets, latest = quality_inputs(spark, source_dir)
        quality = predictions.model_quality_by_batch(sets.assigned, latest)
        return _test(monitoring.rate_test(quality, predictions.baseline_rates(sets.baseline, latest), rate), True)

    run.__name__ = f"run_monitor_{rate}"
    run.__doc__ = f"The {rate} of each model on each batch against its baseline {rate}, within 20%."
    return run


run_monitor_tpr = _rate("tpr")
run_monitor_tnr = _rate("tnr")
run_monitor_fpr = _rate("fpr")
run_monitor_fnr = _rate("fnr")


def suite_of(inputs: MonitorInputs) -> DataFrame:
    s = inputs.sets
    return monitoring.monitor_suite(s.baseline, s.assigned, inputs.by_column, inputs.quality, inputs.base_rates)


def run_monitor_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return suite_of(monitor_inputs(spark, source_dir))


def batch_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_size"))


SNAPSHOT_COLUMNS = ("model_name", "batch_id", "kind", "name", "value", "status", "batch_size", "tags", "snapshot_time")


def append_snapshot(inputs: MonitorInputs, suite: DataFrame, root: str, tags=(), when=None) -> DataFrame:
    """Store this run's snapshot rows beside those of earlier runs, and return them.

    Each run has its own partition, named by its time: a run that is tried again with the
    same ``when`` replaces its own rows, and no run reads those of others.
    """
    when = when or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    run = when.strftime("%Y%m%dT%H%M%S%f")
    rows = monitoring.snapshot_rows(suite, inputs.by_column, batch_sizes(inputs.sets.assigned), when, tags).withColumn("run", F.lit(run))
    path = table_path(root, "monitoring_snapshots_by_run")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "model_name").parquet(path)
    stored = inputs.sets.clean.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.filter(F.col("run") == run).select(*SNAPSHOT_COLUMNS)


def run_monitor_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = monitor_inputs(spark, source_dir)
    return append_snapshot(inputs, materialize(suite_of(inputs)), source_folder(spark, "monitoring", source_dir))


def all_models_suite(inputs: MonitorInputs, models: DataFrame) -> DataFrame:
    """The suite with model tests for every batch and every deployed model; a batch
    without predictions of a model gets NULL values and status 'error'."""
    suite = suite_of(inputs)
    model_list = models.agg(F.collect_set("model_name")).scalar()
    grid = inputs.sets.assigned.select("batch_id").distinct().select("batch_id", F.explode(model_list).alias("model_name"))
    model_tests = ["roc_auc", "tpr", "tnr", "fpr", "fnr"]
    names = F.array(*[F.lit(t) for t in model_tests])
    expected = grid.select("batch_id", "model_name", F.explode(names).alias("test_name"))
    present = suite.filter(F.col("model_name") != "*")
    missing = expected.join(present.select("batch_id", "model_name", "test_name"), ["batch_id", "model_name", "test_name"], "left_anti")
    filler = missing.select(
        F.col("batch_id").cast("int"),
        "model_name",
        "test_name",
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
        F.lit("error").alias("status"),
    )
    return suite.unionByName(filler)


def run_monitor_batches(spark: SparkSession, source_dir: str, tags=()) -> DataFrame:
    """Monitor all batches: store drift rows, dataset drift and an appended snapshot."""
    inputs = monitor_inputs(spark, source_dir)
    root = run_folder(spark, "monitoring")
    replace_table(inputs.by_column, root, "drift_by_column")
    replace_table(drift.dataset_drift(inputs.by_column), root, "dataset_drift")
    models = prediction_log(spark, source_dir).select("model_name").distinct()
    suite = materialize(all_models_suite(inputs, models))
    append_snapshot(inputs, suite, source_folder(spark, "monitoring", source_dir), tags)
    return suite.select(*monitoring.TEST_COLUMNS)


# --- summaries for data too large to sort --------------------------------------


def run_drift_ks_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sets_from_source(spark, source_dir)
    return drift_approx.approximate_drift(s.baseline, s.assigned).select(
        "batch_id", "column_name", "statistic", "p_value", F.col("ks_drifted").alias("drifted")
    )


def run_drift_wasserstein_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sets_from_source(spark, source_dir)
    return drift_approx.approximate_drift(s.baseline, s.assigned).select(
        "batch_id", "column_name", "score", F.col("w_drifted").alias("drifted")
    )


def run_amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sets_from_source(spark, source_dir)
    return drift_approx.amount_quantiles(s.baseline, s.assigned)


def run_drift_text(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sets_from_source(spark, source_dir)
    return text_drift.text_drift(s.baseline, s.assigned).drop("n_baseline", "n_current")


def run_drift_text_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Has the text of the contracts that each deployed model scored drifted from the baseline's?"""
    sets, latest = quality_inputs(spark, source_dir)
    scored = sets.assigned.join(latest.select("model_name", "contract_number"), "contract_number")
    found = text_drift.text_drift(sets.baseline, scored, group=["batch_id", "model_name"])
    return found.withColumnRenamed("n_current", "n_scored")


def run_score_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Can the scores of each served model version be read as probabilities?"""
    return predictions.score_calibration(prediction_log(spark, source_dir), clean_from_source(spark, source_dir))


def _method_select_sql() -> str:
    from sluice.plans.monitoring_sets import _SETS

    roles = drift.default_columns()
    parts = []
    for c, role in roles.items():
        if role == "numerical":
            v = f"CAST({c} AS DOUBLE) + 0.0"
            ok = f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))"
            level = f"CAST({v} AS VARCHAR)"
        else:
            ok = f"{c} IS NOT NULL"
            level = f"CAST({c} AS VARCHAR)"
        parts.append(f"SELECT -1 AS side, '{c}' AS column_name, '{role}' AS role, {level} AS level FROM base WHERE {ok}")
        parts.append(f"SELECT batch_id, '{c}', '{role}', {level} FROM assigned WHERE {ok}")
    union = "\nUNION ALL ".join(parts)
    return (
        _SETS
        + f""", base AS (SELECT * FROM clean_contracts WHERE end_date <= (SELECT cutoff FROM period)),
vals AS ({union}),
batches AS (SELECT DISTINCT batch_id FROM assigned),
cols AS (SELECT DISTINCT column_name, role FROM vals),
sized AS (
  SELECT b.batch_id, c.column_name, c.role,
         (SELECT count(*) FROM vals v WHERE v.side = -1 AND v.column_name = c.column_name) AS n_baseline,
         (SELECT count(DISTINCT level) FROM vals v
            WHERE v.column_name = c.column_name AND (v.side = -1 OR v.side = b.batch_id)) AS n_levels
  FROM batches b, cols c
),
chosen AS (
  SELECT *, CASE
    WHEN role = 'text' THEN 'text'
    WHEN role = 'numerical' AND n_levels > 5 THEN CASE WHEN n_baseline <= 1000 THEN 'ks' ELSE 'wasserstein' END
    WHEN n_baseline <= 1000 THEN CASE WHEN n_levels > 2 THEN 'chi_square' ELSE 'z_test' END
    ELSE 'jensen_shannon' END AS method
  FROM sized
)
SELECT CAST(batch_id AS INTEGER) AS batch_id, column_name, role, CAST(n_baseline AS BIGINT) AS n_baseline,
       CAST(n_levels AS BIGINT) AS n_levels, method,
       CAST(CASE WHEN method IN ('ks', 'chi_square', 'z_test') THEN 0.05 WHEN method = 'text' THEN 0.55 ELSE 0.1 END
            AS DOUBLE) AS threshold
FROM chosen"""
    )


# Reference SQL (DuckDB) of the chosen drift method per batch and column, used by the tests.
DRIFT_METHOD_SELECT_SQL = _method_select_sql()


def _correlated_sql() -> str:
    from sluice.plans.monitoring_sets import _SETS

    amounts = list(AMOUNTS)
    pairs = [(a, b) for i, a in enumerate(amounts) for b in amounts[i + 1 :]]

    def cells(source: str, keys: str) -> str:
        out = []
        for a, b in pairs:
            den = f"regr_sxx({b}, {a}) * regr_syy({b}, {a})"
            r = f"CASE WHEN {den} > 0 THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt({den}))) END"
            out.append(f"SELECT {keys}abs({r}) AS c FROM {source}" + (" GROUP BY batch_id" if keys else ""))
        return "\nUNION ALL ".join(out)

    return (
        _SETS
        + f""", base AS (SELECT * FROM clean_contracts WHERE end_date <= (SELECT cutoff FROM period)),
ref AS (SELECT max(c) AS reference FROM ({cells("base", "")})),
val AS (SELECT batch_id, max(c) AS value FROM ({cells("assigned", "batch_id, ")}) GROUP BY batch_id)
SELECT CAST(v.batch_id AS INTEGER) AS batch_id, 'highly_correlated_columns' AS test_name, v.value,
       r.reference * 0.9 AS lower_bound, r.reference * 1.1 AS upper_bound,
       CASE WHEN v.value IS NULL OR r.reference IS NULL THEN 'error'
            WHEN v.value >= r.reference * 0.9 AND v.value <= r.reference * 1.1 THEN 'pass' ELSE 'fail' END AS status
FROM val v, ref r"""
    )


# Reference SQL (DuckDB) of the correlated-columns test, used by the tests.
MONITOR_CORRELATED_COLUMNS_SQL = _correlated_sql()


def _duplicate_rows_sql() -> str:
    from sluice.plans.monitoring_sets import _SETS

    return (
        _SETS
        + """, base AS (SELECT * FROM clean_contracts WHERE end_date <= (SELECT cutoff FROM period)),
ref AS (SELECT sum(n - 1) AS reference FROM (SELECT *, count(*) AS n FROM base GROUP BY ALL)),
val AS (SELECT batch_id, sum(n - 1) AS value FROM (SELECT *, count(*) AS n FROM assigned GROUP BY ALL) GROUP BY batch_id)
SELECT CAST(v.batch_id AS INTEGER) AS batch_id, 'number_of_duplicated_rows' AS test_name, CAST(v.value AS DOUBLE) AS value,
       r.reference * 0.9 AS lower_bound, r.reference * 1.1 AS upper_bound,
       CASE WHEN v.value >= r.reference * 0.9 AND v.value <= r.reference * 1.1 THEN 'pass' ELSE 'fail' END AS status
FROM val v, ref r"""
    )


def _missing_columns_sql() -> str:
    from sluice.contracts import CLEAN_COLUMNS, CLEAN_TEXT_COLUMNS
    from sluice.plans.monitoring_sets import _SETS

    def gap(c: str) -> str:
        if c in AMOUNTS:
            return f"{c} IS NULL OR isnan({c})"
        if c in CLEAN_TEXT_COLUMNS:
            return f"{c} IS NULL OR {c} = ''"
        return f"{c} IS NULL"

    total = " + ".join(f"max(CASE WHEN {gap(c)} THEN 1 ELSE 0 END)" for c in CLEAN_COLUMNS)
    return (
        _SETS
        + f"""SELECT CAST(batch_id AS INTEGER) AS batch_id, 'number_of_columns_with_missing_values' AS test_name,
       CAST({total} AS DOUBLE) AS value, CAST(5 AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound,
       CASE WHEN {total} > 5 THEN 'pass' ELSE 'warning' END AS status
FROM assigned GROUP BY batch_id"""
    )


# Reference SQL (DuckDB) of two data monitoring tests, used by the tests.
MONITOR_DUPLICATE_ROWS_SQL = _duplicate_rows_sql()
MONITOR_MISSING_COLUMNS_SQL = _missing_columns_sql()


def _baseline_rates_sql() -> str:
    from sluice.plans.monitoring_sets import _PERIOD_CTE

    return _with_clean(
        _PERIOD_CTE.rstrip()
        + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, contract_no ORDER BY scored_at DESC, pred_id DESC) AS rn
    FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score))
  WHERE rn = 1
),
counts AS (
  SELECT l.model_name,
         count(*) FILTER (WHERE l.prediction = 1 AND c.is_non_profit = 1) AS tp,
         count(*) FILTER (WHERE l.prediction = 1 AND c.is_non_profit <> 1) AS fp,
         count(*) FILTER (WHERE l.prediction <> 1 AND c.is_non_profit <> 1) AS tn,
         count(*) FILTER (WHERE l.prediction <> 1 AND c.is_non_profit = 1) AS fn
  FROM clean_contracts c JOIN latest l ON l.contract_no = c.contract_number
  WHERE c.end_date <= (SELECT cutoff FROM period)
  GROUP BY l.model_name
)
SELECT model_name, tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr,
       fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr
FROM counts"""
    )


def _rate_test_sql(rate: str) -> str:
    return f"""SELECT CAST(q.batch_id AS INTEGER) AS batch_id, q.model_name, '{rate}' AS test_name, q.{rate} AS value,
       b.{rate} * 0.8 AS lower_bound, b.{rate} * 1.2 AS upper_bound,
       CASE WHEN q.{rate} IS NULL OR b.{rate} IS NULL THEN 'error'
            WHEN q.{rate} >= b.{rate} * 0.8 AND q.{rate} <= b.{rate} * 1.2 THEN 'pass' ELSE 'fail' END AS status
FROM ({MODEL_QUALITY_BY_BATCH_SQL}) q LEFT JOIN ({_baseline_rates_sql()}) b USING (model_name)"""


# Reference SQL (DuckDB) of the model monitoring tests, used by the tests.
MONITOR_ROC_AUC_SQL = f"""SELECT CAST(batch_id AS INTEGER) AS batch_id, model_name, 'roc_auc' AS test_name, auc AS value,
       CAST(0.8 AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound,
       CASE WHEN auc IS NULL THEN 'error' WHEN auc > 0.8 THEN 'pass' ELSE 'fail' END AS status
FROM ({MODEL_QUALITY_BY_BATCH_SQL})"""
MONITOR_TPR_SQL = _rate_test_sql("tpr")
MONITOR_TNR_SQL = _rate_test_sql("tnr")
MONITOR_FPR_SQL = _rate_test_sql("fpr")
MONITOR_FNR_SQL = _rate_test_sql("fnr")
