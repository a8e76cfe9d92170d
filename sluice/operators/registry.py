"""Training runs, their logged metrics and registered model versions.

Works on three tables: runs (run_id, experiment_name, run_name, status, ...),
metrics (run_id, metric_key, metric_value, step, logged_at) and versions
(model_name, version, run_id, created_at, stage, source_uri).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_metric(metrics: DataFrame, key: str = "AUC") -> DataFrame:
    """A run's value of one metric: its row with the highest step, then latest logged_at.

    NaN counts as absent; exact repeats change nothing.
    """
    rows = metrics.filter((F.col("metric_key") == key) & F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
    return rows.groupBy("run_id").agg(
        F.max(F.struct("step", "logged_at", "metric_value")).getField("metric_value").alias("metric_value")
    )


def run_leaderboard(runs: DataFrame, metrics: DataFrame, versions: DataFrame, key: str = "AUC") -> DataFrame:
    """Every run with its metric, its rank within the experiment and its version count."""
    value = run_metric(metrics, key).withColumnRenamed("metric_value", "auc")
    counts = versions.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_versions"))
    board = runs.join(value, "run_id", "left").join(counts, "run_id", "left")
    by_experiment = Window.partitionBy("experiment_name").orderBy(F.desc_nulls_last("auc"))
    return board.select(
        "run_id",
        "experiment_name",
        "run_name",
        "status",
        "auc",
        F.when(F.col("auc").isNotNull(), F.rank().over(by_experiment)).cast("int").alias("rank"),
        F.coalesce(F.col("n_versions"), F.lit(0)).cast("bigint").alias("n_versions"),
    )


def select_best_model(
    runs: DataFrame, metrics: DataFrame, versions: DataFrame, experiment: str = "contract-classification", key: str = "AUC"
) -> DataFrame:
    """The finished run of an experiment with the best metric (ties by smaller run_id)
    that registered a model, with its highest registered version; no row if none."""
    value = run_metric(metrics, key)
    latest_version = versions.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.max(F.struct("version", "model_name", "source_uri")).alias("_v")
    )
    candidates = (
        runs.filter((F.col("experiment_name") == experiment) & (F.col("status") == "FINISHED"))
        .join(value, "run_id")
        .join(latest_version, "run_id")
    )
    return (
        candidates.orderBy(F.desc("metric_value"), F.asc("run_id"))
        .limit(1)
        .select(
            "run_id",
            "run_name",
            "metric_value",
            F.col("_v.model_name").alias("model_name"),
            F.col("_v.version").alias("version"),
            F.col("_v.source_uri").alias("source_uri"),
        )
    )
