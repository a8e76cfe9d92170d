"""Monitoring tests of each batch against the baseline, and snapshots of results.

Every test yields rows (batch_id, model_name, test_name, value, lower_bound,
upper_bound, status).  Data tests carry model_name '*'; model tests one row per
model.  All batches are tested in the same aggregations (grouped by batch_id),
never in a loop over batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contracts import AMOUNTS, CLEAN_COLUMNS
from sluice.operators.profiling import correlation_matrix

TEST_COLUMNS = ("batch_id", "model_name", "test_name", "value", "lower_bound", "upper_bound", "status")


def _rows(df: DataFrame, test_name: str, value: Column, lower: Column, upper: Column, status: Column, model: Column | None = None) -> DataFrame:
    return df.select(
        F.col("batch_id").cast("int").alias("batch_id"),
        (F.lit("*") if model is None else model).alias("model_name"),
        F.lit(test_name).alias("test_name"),
        value.cast("double").alias("value"),
        lower.cast("double").alias("lower_bound"),
        upper.cast("double").alias("upper_bound"),
        status.alias("status"),
    )


def within(value: Column, reference: Column, low: float, high: float) -> tuple[Column, Column, Column]:
    """Bounds reference*low and reference*high, and the pass/fail/error status."""
    lower, upper = reference * low, reference * high
    status = (
        F.when(value.isNull() | reference.isNull(), "error")
        .when((value >= lower) & (value <= upper), "pass")
        .otherwise("fail")
    )
    return lower, upper, status


def drifted_count(by_column: DataFrame, columns: Sequence[str] = AMOUNTS, bound: float = 0.4) -> DataFrame:
    """Number of drifted columns, compared with ``bound`` (so one drifted amount fails)."""
    n = by_column.filter(F.col("column_name").isin(*columns)).groupBy("batch_id").agg(F.count_if("drifted").alias("n"))
    return _rows(n, "number_of_drifted_columns", F.col("n"), F.lit(None), F.lit(bound), F.when(F.col("n") < bound, "pass").otherwise("fail"))


def drifted_share(by_column: DataFrame, columns: Sequence[str] = AMOUNTS, bound: float = 0.4) -> DataFrame:
    share = F.col("n") / F.lit(float(len(columns)))
    n = by_column.filter(F.col("column_name").isin(*columns)).groupBy("batch_id").agg(F.count_if("drifted").alias("n"))
    return _rows(n, "share_of_drifted_columns", share, F.lit(None), F.lit(bound), F.when(share < bound, "pass").otherwise("fail"))


def surplus_copies(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Rows minus distinct rows (NULLs equal), per group: whole-row copies beyond the first."""
    counts = df.groupBy(*group, *columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*group).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("surplus"))


def duplicate_rows(baseline: DataFrame, assigned: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS, tolerance: float = 0.1) -> DataFrame:
    ref = surplus_copies(baseline, columns).select(F.col("surplus").alias("reference"))
    batch = surplus_copies(assigned, columns, ["batch_id"])
    # The baseline value is a single row (a global aggregate).
    joined = batch.join(F.broadcast(ref), how="left")
    lower, upper, _ = within(F.col("surplus"), F.col("reference"), 1 - tolerance, 1 + tolerance)
    status = F.when((F.col("surplus") >= lower) & (F.col("surplus") <= upper), "pass").otherwise("fail")
    return _rows(joined, "number_of_duplicated_rows", F.col("surplus"), lower, upper, status)


def strongest_correlation(df: DataFrame, columns: Sequence[str] = AMOUNTS, group: Sequence[str] = ()) -> DataFrame:
    """Largest |Pearson correlation| over pairs of distinct columns, ignoring NULL ones."""
    m = correlation_matrix(df, columns, group).filter(F.col("col_a") < F.col("col_b"))
    return m.groupBy(*group).agg(F.max(F.abs("corr")).alias("strongest"))


def correlated_columns(baseline: DataFrame, assigned: DataFrame, columns: Sequence[str] = AMOUNTS, tolerance: float = 0.1) -> DataFrame:
    ref = strongest_correlation(baseline, columns).select(F.col("strongest").alias("reference"))
    batch = strongest_correlation(assigned, columns, ["batch_id"])
    joined = batch.join(F.broadcast(ref), how="left")
    lower, upper, status = within(F.col("strongest"), F.col("reference"), 1 - tolerance, 1 + tolerance)
    return _rows(joined, "highly_correlated_columns", F.col("strongest"), lower, upper, status)


def missing_columns(assigned: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS, bound: float = 5) -> DataFrame:
    """Columns with any NULL, NaN or empty text per batch; a warning-only test."""
    types = dict(assigned.dtypes)

    def gap(c: str) -> Column:
        col = F.col(c)
        cond = col.isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(col)
        if types[c] == "string":
            cond = cond | (col == F.lit(""))
        return cond

    counts = assigned.groupBy("batch_id").agg(*[F.max(gap(c).cast("int")).alias(f"g{i}") for i, c in enumerate(columns)])
    value = sum((F.col(f"g{i}") for i in range(len(columns))), F.lit(0))
    status = F.when(value > bound, "pass").otherwise("warning")
    return _rows(counts, "number_of_columns_with_missing_values", value, F.lit(bound), F.lit(None), status)


def roc_auc_test(quality: DataFrame, bound: float = 0.8) -> DataFrame:
    status = F.when(F.col("auc").isNull(), "error").when(F.col("auc") > bound, "pass").otherwise("fail")
    return _rows(quality, "roc_auc", F.col("auc"), F.lit(bound), F.lit(None), status, F.col("model_name"))


def rate_test(quality: DataFrame, reference: DataFrame, rate: str, tolerance: float = 0.2) -> DataFrame:
    """A confusion rate per batch and model against the model's baseline rate."""
    ref = reference.select("model_name", F.col(rate).alias("_ref"))
    # One row per model: bounded by the number of deployed models.
    joined = quality.join(F.broadcast(ref), "model_name", "left")
    lower, upper, status = within(F.col(rate), F.col("_ref"), 1 - tolerance, 1 + tolerance)
    return _rows(joined, rate, F.col(rate), lower, upper, status, F.col("model_name"))


def monitor_suite(
    baseline: DataFrame,
    assigned: DataFrame,
    by_column: DataFrame,
    quality: DataFrame,
    base_rates: DataFrame,
) -> DataFrame:
    """All ten tests for every batch (data tests) and every batch and model (model tests)."""
    parts = [
        drifted_count(by_column),
        drifted_share(by_column),
        duplicate_rows(baseline, assigned),
        correlated_columns(baseline, assigned),
        missing_columns(assigned),
        roc_auc_test(quality),
    ] + [rate_test(quality, base_rates, r) for r in ("tpr", "tnr", "fpr", "fnr")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_rows(
    suite: DataFrame,
    by_column: DataFrame,
    batch_sizes: DataFrame,
    snapshot_time,
    tags: Sequence[str] = (),
    metadata: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of one snapshot: drift rows per model of the suite, and the test rows."""
    metadata = metadata or {"deployment": "test", "status": "production"}
    models = suite.filter(F.col("model_name") != "*").select("model_name").distinct()
    model_list = models.agg(F.collect_set("model_name")).scalar()
    drift_rows = by_column.select(
        F.explode(model_list).alias("model_name"),
        "batch_id",
        F.lit("drift").alias("kind"),
        F.col("column_name").alias("name"),
        F.col("score").alias("value"),
        F.when(F.col("drifted"), "drifted").otherwise("ok").alias("status"),
    )
    test_rows = suite.select(
        "model_name", "batch_id", F.lit("test").alias("kind"), F.col("test_name").alias("name"), "value", "status"
    )
    tag_array = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    meta = F.create_map(*[x for k, v in metadata.items() for x in (F.lit(k), F.lit(v))])
    # At most one row per batch.
    return (
        drift_rows.unionByName(test_rows)
        .join(F.broadcast(batch_sizes), "batch_id", "left")
        .select(
            "model_name",
            F.col("batch_id").cast("int"),
            "kind",
            "name",
            F.col("value").cast("double"),
            "status",
            F.coalesce(F.col("batch_size"), F.lit(0)).cast("bigint").alias("batch_size"),
            tag_array.alias("tags"),
            F.lit(snapshot_time).cast("timestamp").alias("snapshot_time"),
            meta.alias("metadata"),
        )
    )
