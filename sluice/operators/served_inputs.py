"""Inputs that deployed models saw: gaps, differences from the contracts, and drift by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contracts import AMOUNTS, KEY, ROLES
from sluice.functions.parsing import utc_day
from sluice.operators import drift
from sluice.session import materialize

INPUTS = {c: "numerical" for c in AMOUNTS} | {c: "categorical" for c in ROLES.model_categorical}


def month_number() -> Column:
    """Months since year 0, which number the batches: there are as many as the log has months."""
    return (12 * F.year("month") + F.month("month")).cast("int").alias("batch_id")


def served_inputs(inputs: DataFrame, log: DataFrame) -> DataFrame:
    """The inputs of each logged prediction, with its model, contract and UTC month."""
    month = F.trunc(utc_day(F.col("scored_at")), "month")
    predictions = log.select("pred_id", "model_name", F.col("contract_no").alias(KEY), month.alias("month")).dropDuplicates(["pred_id"])
    return inputs.select("pred_id", *INPUTS).join(predictions, "pred_id")


def input_gaps(served: DataFrame, clean: DataFrame) -> DataFrame:
    """Per model, month and input: predictions, missing inputs, and inputs unlike the contract's value."""
    contracts = clean.select(KEY, F.struct(*INPUTS).alias("contract"))
    cells = []
    for name, role in INPUTS.items():
        missing = F.col(name).isNull()
        if role == "numerical":
            missing = missing | F.isnan(name)
        skewed = F.col("contract").isNotNull() & ~F.col(name).eqNullSafe(F.col(f"contract.{name}"))
        cells.append(F.struct(F.lit(name).alias("column_name"), missing.alias("missing"), skewed.alias("skewed")))
    rows = served.join(contracts, KEY, "left").select("model_name", "month", F.inline(F.array(*cells)))
    return rows.groupBy("model_name", "month", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("n_missing"), F.count_if("skewed").alias("n_skewed")
    )


def monitor_served_inputs(served: DataFrame, clean: DataFrame, baseline: DataFrame) -> DataFrame:
    """``input_gaps`` with the drift of each month's inputs from the baseline contracts."""
    served = materialize(served)
    models = F.array(*(F.lit(r[0]) for r in served.select("model_name").distinct().collect())).cast("array<string>")
    per_model = baseline.select(*INPUTS, F.explode(models).alias("model_name"))
    found = drift.scored(drift.drift_statistics(per_model, served.select("*", month_number()), INPUTS, group=["model_name"]))
    gaps = input_gaps(served, clean).select("*", month_number())
    return gaps.join(found, ["model_name", "batch_id", "column_name"], "left").select(
        "model_name", "month", "column_name", "n", "n_missing", "n_skewed", "method", "score", "threshold", "drifted"
    )
