"""Served predictions joined to clean contracts: latest prediction per model and
contract, ranking quality (ROC AUC) and confusion rates.

AUC is the probability that a random positive scores above a random negative,
ties counting one half.  It is computed exactly from per-score class counts and
a running count of negatives (``running_sums``), so no group's scores are ever
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contracts import KEY, TARGET
from sluice.operators.cumulative import running_sums
from sluice.session import materialize


def valid_predictions(log: DataFrame) -> DataFrame:
    """Log rows with a usable score (neither NULL nor NaN)."""
    return log.filter(F.col("score").isNotNull() & ~F.isnan("score"))


def latest_predictions(log: DataFrame, clean: DataFrame, label: str = TARGET) -> DataFrame:
    """Per (model_name, contract) the valid prediction with the latest scored_at
    (ties by larger pred_id), with the contract's true label.

    The max of a struct is combined map-side, so a contract scored many times is
    reduced before the shuffle; the join then meets at most one row per model.
    Retransmitted copies are identical and cannot change a maximum; arrival time
    plays no part.
    """
    latest = (
        valid_predictions(log)
        .groupBy("model_name", F.col("contract_no").alias(KEY))
        .agg(F.max(F.struct("scored_at", "pred_id", "model_version", "score", "prediction")).alias("_l"))
    )
    labels = clean.select(KEY, label)
    return latest.join(labels, KEY, "inner").select(
        "model_name",
        KEY,
        F.col("_l.model_version").alias("model_version"),
        F.col("_l.scored_at").alias("scored_at"),
        F.col("_l.score").alias("score"),
        F.col("_l.prediction").alias("prediction"),
        label,
    )


def scored_predictions(log: DataFrame, clean: DataFrame, label: str = TARGET) -> DataFrame:
    """Every distinct valid prediction of a clean contract, with its label.

    The join key can be very hot (one contract scored many times); adaptive
    execution splits such a partition of the log side at runtime.
    """
    preds = valid_predictions(log).dropDuplicates(["pred_id"])
    return preds.join(clean.select(F.col(KEY).alias("contract_no"), label), "contract_no", "inner")


def auc(rows: DataFrame, group: Sequence[str], score: str, label: str = TARGET, name: str = "auc") -> DataFrame:
    """Exact ROC AUC per group (NULL when a class is empty), ties counting one half.

    Rows whose ranking value is NULL cannot be compared and take no part.
    """
    group = list(group)
    counts = rows.filter(F.col(score).isNotNull()).groupBy(*group, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    # The running sums read the counts three times; the rows may come from scoring with a model.
    ranked = running_sums(materialize(counts), group, "_s", ["_neg"])
    wins = F.col("_pos") * (F.col("cum__neg") - F.col("_neg") * F.lit(0.5))
    return ranked.groupBy(*group).agg(
        F.try_divide(F.sum(wins), F.sum("_pos").cast("double") * F.sum("_neg").cast("double")).alias(name)
    )


def evaluate_auc(log: DataFrame, clean: DataFrame, label: str = TARGET) -> DataFrame:
    """Per served model version: rows, positives, AUC of the score and of the 0/1 prediction."""
    rows = scored_predictions(log, clean, label)
    keys = ["model_name", "model_version"]
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_pos"))
    return (
        sizes.join(auc(rows, keys, "score", label, "auc"), keys, "left")
        .join(auc(rows, keys, "prediction", label, "auc_label"), keys, "left")
        .select(*keys, "n", "n_pos", "auc", "auc_label")
    )


def score_calibration(log: DataFrame, clean: DataFrame, bins: int = 10, label: str = TARGET) -> DataFrame:
    """Per served model version and score bin: predictions, mean score and share of positives.

    Bins have equal widths from 0 to 1; scores outside go to the first or last bin.
    """
    # Compared with each edge, as multiplying would round scores on an edge into the wrong bin.
    place = sum((F.col("score") >= k / bins).cast("int") for k in range(1, bins))
    return scored_predictions(log, clean, label).groupBy("model_name", "model_version", place.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg((F.col(label) == 1).cast("double")).alias("positive_share")
    )


def confusion(prediction: Column, label: Column) -> list[Column]:
    return [
        F.count_if((prediction == 1) & (label == 1)).alias("tp"),
        F.count_if((prediction == 1) & (label != 1)).alias("fp"),
        F.count_if((prediction != 1) & (label != 1)).alias("tn"),
        F.count_if((prediction != 1) & (label == 1)).alias("fn"),
    ]


def rates() -> list[Column]:
    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), (F.col(a) + F.col(b)).cast("double"))

    return [ratio("tp", "fn").alias("tpr"), ratio("tn", "fp").alias("tnr"), ratio("fp", "tn").alias("fpr"), ratio("fn", "tp").alias("fnr")]


def model_quality_by_batch(assigned: DataFrame, latest: DataFrame, label: str = TARGET) -> DataFrame:
    """Per (batch, model): confusion counts, the four rates and AUC of the score."""
    rows = assigned.select("batch_id", KEY).join(latest.select("model_name", KEY, "score", "prediction", label), KEY)
    keys = ["batch_id", "model_name"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *confusion(F.col("prediction"), F.col(label)))
    return counts.join(auc(rows, keys, "score", label), keys, "left").select(
        *keys, "n", "tp", "fp", "tn", "fn", *rates(), "auc"
    )


def baseline_rates(baseline: DataFrame, latest: DataFrame, label: str = TARGET) -> DataFrame:
    """Per model: the four rates over baseline rows that have a latest prediction."""
    rows = baseline.select(KEY).join(latest.select("model_name", KEY, "prediction", label), KEY)
    return rows.groupBy("model_name").agg(*confusion(F.col("prediction"), F.col(label))).select("model_name", *rates())
