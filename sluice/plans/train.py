"""Training jobs: split the baseline, build features, fit and compare classifiers,
log runs and register model versions; score monitoring batches.

Runs and versions are Parquet tables under a registry folder (single writer):
``runs`` gets one row per fitted model with its parameters and AUC, and
``model_versions`` one row per registered version with the saved model path.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import KEY, TARGET
from sluice.operators import features, predictions, training
from sluice.plans.monitoring_sets import MonitoringSets, sets_from_source
from sluice.session import materialize, run_folder, storage_root
from sluice.sources.tables import append_table, read_table, table_exists


@dataclass(frozen=True)
class Prepared:
    train: DataFrame
    test: DataFrame
    feature_model: PipelineModel
    featured_train: DataFrame


def prepare(baseline: DataFrame, test_fraction: float = 0.2, seed: int = 142) -> Prepared:
    """Split the baseline, fit the feature stages on the train rows, and checkpoint the
    scaled training features that every learner reads."""
    split = split_rows = features.split_train_test(baseline, KEY, test_fraction, seed)
    train = training.ordered(split_rows.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    feature_model = training.fit_features(train)
    featured = materialize(feature_model.transform(features.model_input(train)).select(KEY, "scaled_features", "label"))
    return Prepared(train, test, feature_model, featured)


def fit_pipeline(prepared: Prepared, name: str) -> PipelineModel:
    """Feature stages plus one fitted learner, as one savable pipeline model."""
    model = training.fit_model(name, prepared.featured_train)
    return PipelineModel(stages=list(prepared.feature_model.stages) + [model])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().save(path)
    return PipelineModel.load(path)


def _baseline(spark: SparkSession, source_dir: str) -> MonitoringSets:
    return sets_from_source(spark, source_dir)


def run_train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.split_train_test(_baseline(spark, source_dir).baseline).select(KEY, "split")


def run_index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.index_categories(_baseline(spark, source_dir).baseline)


def run_impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.impute_means(_baseline(spark, source_dir).baseline)


def run_impute_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.impute_modes(_baseline(spark, source_dir).baseline)


def feature_matrix(fit_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Feature vectors of ``rows`` with stages fitted on ``fit_rows``, as arrays."""
    model = training.fit_features(fit_rows)
    out = model.transform(features.model_input(rows))
    return out.select(KEY, vector_to_array("features").alias("features"), vector_to_array("scaled_features").alias("scaled_features"))


def run_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _baseline(spark, source_dir)
    return feature_matrix(s.baseline, s.clean)


def train_and_score(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Fit one learner on the baseline train rows, save it, reload it, score the test rows."""
    prepared = prepare(_baseline(spark, source_dir).baseline)
    model = save_and_reload(fit_pipeline(prepared, name), run_folder(spark, f"models/{name}"))
    scored = training.score(model, prepared.test)
    return scored.select(KEY, F.col("score").alias("probability"), F.col("prediction01").alias("prediction"))


def run_train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_and_score(spark, source_dir, "random_forest_classifier")


def run_train_logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_and_score(spark, source_dir, "logistic_regression")


def run_train_gbt(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_and_score(spark, source_dir, "gbt_classifier")


def score_batches(model: PipelineModel, assigned: DataFrame) -> DataFrame:
    """Score every batch row; a contract in several batches gets the same score."""
    return training.score(model, assigned).select(
        F.col("batch_id").cast("int"), KEY, "score", F.col("prediction01").alias("prediction")
    )


def run_score_batch(spark: SparkSession, source_dir: str, name: str = "gbt_classifier") -> DataFrame:
    s = _baseline(spark, source_dir)
    model = save_and_reload(fit_pipeline(prepare(s.baseline), name), run_folder(spark, f"models/{name}"))
    return score_batches(model, s.assigned)


def run_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = prepare(_baseline(spark, source_dir).baseline)
    slots = features.slot_names(prepared.feature_model)
    rows = []
    for name in ("random_forest_classifier", "gbt_classifier"):
        rows += training.feature_importance(name, training.fit_model(name, prepared.featured_train), slots)
    return spark.createDataFrame(rows, "model_name string, slot int, feature_name string, importance double")


# --- compare, log and register ------------------------------------------------

EXPERIMENT = "contract-classification"
#: Stage of the versions that replaced the best model after drift.
PROMOTED = "Production"
RUNS_SCHEMA = (
    "run_id string, experiment_name string, run_name string, status string, start_time timestamp, "
    "end_time timestamp, params map<string,string>, auc double, auc_label double, n_train bigint, n_test bigint"
)
VERSIONS_SCHEMA = "model_name string, version int, run_id string, created_at timestamp, stage string, source_uri string"


def next_version(spark: SparkSession, registry: str, name: str) -> int:
    if not table_exists(spark, registry, "model_versions"):
        return 1
    top = read_table(spark, registry, "model_versions").filter(F.col("model_name") == name).agg(F.max("version")).first()[0]
    return 1 + (top or 0)


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def aucs_of(scored: DataFrame, *scores: str) -> tuple[float | None, ...]:
    """The AUC of each of these columns, from one pass over the scored rows."""
    cells = F.array(*[F.struct(F.lit(s).alias("measure"), F.col(s).cast("double").alias("value")) for s in scores])
    found = {r["measure"]: r["auc"] for r in predictions.auc(scored.select(TARGET, F.inline(cells)), ["measure"], "value").collect()}
    return tuple(found.get(s) for s in scores)


def auc_of(scored: DataFrame, score: str = "score") -> float | None:
    return aucs_of(scored, score)[0]


def log_run(
    spark: SparkSession, registry: str, name: str, learner, start: dt.datetime, sizes: tuple[int, int],
    auc: float | None = None, auc_label: float | None = None, run_id: str | None = None, experiment: str = EXPERIMENT,
) -> str:
    """Append one finished run with the learner's settings; returns its id."""
    run_id = run_id or uuid.uuid4().hex
    params = {p.name: str(v) for p, v in learner.extractParamMap().items() if p.name not in ("featuresCol", "labelCol")}
    run = (run_id, experiment, name, "FINISHED", start, now(), params, auc, auc_label, *sizes)
    append_table(spark.createDataFrame([run], RUNS_SCHEMA), registry, "runs")
    return run_id


def save_and_register(spark: SparkSession, registry: str, name: str, model: PipelineModel, run_id: str, stage: str = "None") -> int:
    """Save a run's model and register it as the next version of its name."""
    path = f"{registry}/models/{name}/{run_id}"
    model.write().save(path)
    version = next_version(spark, registry, name)
    append_table(spark.createDataFrame([(name, version, run_id, now(), stage, path)], VERSIONS_SCHEMA), registry, "model_versions")
    return version


def train_and_compare(baseline: DataFrame, registry: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Fit the three learners on one split and one set of features; log and register each."""
    spark = baseline.sparkSession
    prepared = prepare(baseline)
    test = materialize(training.ordered(prepared.test))
    sizes = prepared.featured_train.count(), test.count()
    results = []
    for name in training.MODEL_NAMES:
        start = now()
        model = fit_pipeline(prepared, name)
        aucs = aucs_of(training.score(model, test), "score", "prediction01")
        run_id = log_run(spark, registry, name, model.stages[-1], start, sizes, *aucs, experiment=experiment)
        results.append((name, *sizes, *aucs, save_and_register(spark, registry, name, model, run_id)))
    return spark.createDataFrame(
        results, "model_name string, n_train bigint, n_test bigint, auc double, auc_label double, version int"
    )


def feed_registry(spark: SparkSession, source_dir: str) -> str:
    return f"{storage_root(spark)}/sluice/registry/{hashlib.sha1(source_dir.encode()).hexdigest()[:12]}"


def run_train_and_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and compare on this feed's baseline, registering into the feed's own registry."""
    return train_and_compare(_baseline(spark, source_dir).baseline, feed_registry(spark, source_dir))


def best_registered(spark: SparkSession, registry: str, metric: str = "auc") -> Row:
    """The version promoted last or, without any, the one whose run logged the highest ``metric``.

    Ties go by name, then to the newest version.
    """
    versions = read_table(spark, registry, "model_versions")
    promoted = versions.filter(F.col("stage") == PROMOTED).orderBy(F.desc("created_at")).first()
    runs = read_table(spark, registry, "runs").select("run_id", metric)
    return promoted or versions.join(runs, "run_id").orderBy(F.desc_nulls_last(metric), "model_name", F.desc("version")).first()


def best_or_trained(baseline: DataFrame, registry: str, metric: str = "auc") -> Row:
    """The best registered version; only a registry without any is filled by training first."""
    if not table_exists(baseline.sparkSession, registry, "model_versions"):
        train_and_compare(baseline, registry)
    return best_registered(baseline.sparkSession, registry, metric)


def run_score_with_best_model(spark: SparkSession, source_dir: str, metric: str = "auc") -> DataFrame:
    """Score the batches with the best model registered for this feed, as it was saved."""
    sets = _baseline(spark, source_dir)
    best = best_or_trained(sets.baseline, feed_registry(spark, source_dir), metric)
    scored = score_batches(PipelineModel.load(best["source_uri"]), sets.assigned)
    return scored.select(
        "batch_id", KEY, F.lit(best["model_name"]).alias("model_name"), F.lit(best["version"]).alias("version"), "score", "prediction"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the fitted feature parameters, used by the tests.
# ---------------------------------------------------------------------------


def _baseline_sql(select: str) -> str:
    from sluice.plans.monitoring_sets import _SETS

    return _SETS + ", baseline AS (SELECT * FROM clean_contracts WHERE end_date <= (SELECT cutoff FROM period))\n" + select


_CATEGORY_COUNTS = """
cats AS (
  SELECT 'project_team_lbe_status' AS column_name, project_team_lbe_status AS category FROM baseline
  UNION ALL SELECT 'has_outstanding_orders', CAST(has_outstanding_orders AS VARCHAR) FROM baseline
  UNION ALL SELECT 'is_sole_source', CAST(is_sole_source AS VARCHAR) FROM baseline
),
freq AS (
  SELECT column_name, category, count(*) AS frequency FROM cats WHERE category IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS INTEGER)
         AS category_index
  FROM freq
)"""

INDEX_CATEGORIES_SQL = _baseline_sql(
    "SELECT * FROM (WITH" + _CATEGORY_COUNTS + " SELECT column_name, category, category_index, frequency FROM ranked)"
)

IMPUTE_MODE_SQL = _baseline_sql(
    "SELECT * FROM (WITH"
    + _CATEGORY_COUNTS
    + """,
names AS (SELECT * FROM (VALUES ('project_team_lbe_status'), ('has_outstanding_orders'), ('is_sole_source')) t(column_name))
SELECT n.column_name, r.category AS mode FROM names n LEFT JOIN ranked r ON r.column_name = n.column_name AND r.category_index = 0)"""
)

IMPUTE_MEAN_SQL = _baseline_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS mean FROM baseline"
        for c in ("contract_awarded_amount", "purchase_orders_outstanding", "payments_made", "remaining_contract_award_amount")
    )
)
