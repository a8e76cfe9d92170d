"""Drift of each monitored column between a baseline set and every monitoring batch.

All batches are scored in one pass.  Values of every column and side are
reduced to counts per distinct value, with one count column per side (the
baseline and each batch found in the data).  From that one table:

* numerical columns get exact empirical distribution functions through
  ``running_sums`` (Kolmogorov-Smirnov statistic, normalised Wasserstein-1);
* every column gets category statistics (chi-square, two-proportion z,
  Jensen-Shannon) from per-level counts joined to per-side totals.

A method is then chosen per column and batch from the column's role, the
baseline size and the number of levels, and p-values are attached to the
small statistics table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contracts import ROLES
from sluice.functions.parsing import is_valid_number
from sluice.functions.stats import chi2_p_value, ks_p_value, normal_two_sided_p
from sluice.operators.cumulative import running_sums
from sluice.session import materialize

BASELINE_SIDE = -1
THRESHOLDS = {"ks": 0.05, "chi_square": 0.05, "z_test": 0.05, "wasserstein": 0.1, "jensen_shannon": 0.1, "text": 0.55}
P_VALUE_METHODS = ("ks", "chi_square", "z_test")


def default_columns() -> dict[str, str]:
    """The contract monitoring roles: column -> 'numerical' | 'categorical' | 'text'."""
    cols = {c: "numerical" for c in ROLES.numerical}
    cols.update({c: "categorical" for c in ROLES.categorical})
    cols.update({c: "text" for c in ROLES.text})
    return cols


def _side(k: int) -> str:
    return "c_b" if k == BASELINE_SIDE else f"c_{k}"


def level_counts(
    baseline: DataFrame,
    current: DataFrame,
    columns: Mapping[str, str],
    batches: Sequence[int],
    group: Sequence[str] = (),
) -> DataFrame:
    """Counts per (group, column, level) with one count column per side.

    ``current`` carries ``batch_id``.  Numbers are normalised (-0.0 is 0.0) and
    NaN/infinite values dropped; categories are compared as exact text.
    """
    group = list(group)

    def cells(df: DataFrame) -> list[Column]:
        out = []
        types = dict(df.dtypes)
        for c, role in columns.items():
            numeric_type = types[c] in ("double", "float", "int", "bigint", "smallint", "tinyint") or types[c].startswith("decimal")
            if role == "numerical":
                v = F.col(c).cast("double") + F.lit(0.0)
                num = F.when(is_valid_number(v), v)
                level = num.cast("string")
            else:
                num = F.col(c).cast("double") if numeric_type else F.lit(None).cast("double")
                level = F.col(c).cast("string")
            out.append(F.struct(F.lit(c).alias("column_name"), level.alias("level"), num.alias("level_num")))
        return out

    def long(df: DataFrame, side: Column) -> DataFrame:
        return df.select(*group, side.alias("side"), F.inline(F.array(*cells(df))))

    rows = long(baseline, F.lit(BASELINE_SIDE)).unionByName(long(current, F.col("batch_id").cast("int")))
    rows = rows.filter(F.col("level").isNotNull())
    sides = [BASELINE_SIDE] + list(batches)
    return rows.groupBy(*group, "column_name", "level", "level_num").agg(
        *[F.count_if(F.col("side") == k).alias(_side(k)) for k in sides]
    )


def _per_batch(counts: DataFrame, batches: Sequence[int], group: Sequence[str]) -> DataFrame:
    """Unpivot the batch count columns: one row per level and batch present on either side."""
    parts = F.array(*[F.struct(F.lit(k).alias("batch_id"), F.col(_side(k)).alias("c_k")) for k in batches])
    return counts.select(*group, "column_name", "level", "level_num", "c_b", F.inline(parts)).filter(
        (F.col("c_b") > 0) | (F.col("c_k") > 0)
    )


def level_sizes(counts: DataFrame, batches: Sequence[int], group: Sequence[str] = ()) -> DataFrame:
    """Per (group, column, batch): baseline size n, batch size m, and levels on either side.

    One aggregation over the per-value counts, without laying them out per batch.
    """
    group = list(group)
    aggs = [F.sum("c_b").alias("n")]
    for k in batches:
        aggs += [F.sum(_side(k)).alias(f"m_{k}"), F.count_if((F.col("c_b") > 0) | (F.col(_side(k)) > 0)).alias(f"l_{k}")]
    wide = counts.groupBy(*group, "column_name").agg(*aggs)
    parts = F.array(
        *[F.struct(F.lit(k).alias("batch_id"), F.col(f"m_{k}").alias("m"), F.col(f"l_{k}").alias("n_levels")) for k in batches]
    )
    return wide.select(*group, "column_name", "n", F.inline(parts))


def category_statistics(counts: DataFrame, batches: Sequence[int], group: Sequence[str] = (), sizes: DataFrame | None = None) -> DataFrame:
    """Per (group, column, batch): sizes, levels, chi-square, new-level flag, JS distance, z.

    Sizes per side come from a first aggregate; the statistics join those few
    totals (one row per group, column and batch) back to the level rows.
    """
    group = list(group)
    keys = [*group, "column_name", "batch_id"]
    long = _per_batch(counts, batches, group)
    totals = level_sizes(counts, batches, group) if sizes is None else sizes
    # Bounded: one row per group, column and batch.
    joined = long.join(F.broadcast(totals), keys)
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    p, q = F.try_divide(F.col("c_b"), n), F.try_divide(F.col("c_k"), m)
    mid = (p + q) / 2
    expected = m * p
    stats = joined.groupBy(*keys, "n", "m", "n_levels").agg(
        F.sum(F.when(F.col("c_b") > 0, F.try_divide((F.col("c_k") - expected) ** 2, expected))).alias("chi2"),
        (F.count_if((F.col("c_b") == 0) & (F.col("c_k") > 0)) > 0).alias("new_level"),
        F.sum(F.when(F.col("c_b") > 0, p * F.log(p / mid))).alias("kl_p"),
        F.sum(F.when(F.col("c_k") > 0, q * F.log(q / mid))).alias("kl_q"),
        F.min_by(F.struct("c_b", "c_k"), F.struct("level_num", "level")).alias("_first"),
    )
    share_b = F.try_divide(F.col("_first.c_b"), n)
    share_c = F.try_divide(F.col("_first.c_k"), m)
    pooled = F.try_divide(F.col("_first.c_b") + F.col("_first.c_k"), n + m)
    z = F.when(F.col("n_levels") <= 1, F.lit(0.0)).otherwise(
        F.try_divide(share_b - share_c, F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), m))))
    )
    empty = (F.col("n") == 0) | (F.col("m") == 0)
    return stats.select(
        *keys,
        "n",
        "m",
        "n_levels",
        F.when(~empty, F.coalesce("chi2", F.lit(0.0))).alias("chi2"),
        "new_level",
        F.when(~empty, F.sqrt(F.greatest(F.lit(0.0), (F.col("kl_p") + F.col("kl_q")) / 2))).alias("js"),
        F.when(~empty & (F.col("n_levels") <= 2), z).alias("z"),
    )


def distribution_statistics(counts: DataFrame, baseline_std: DataFrame, batches: Sequence[int], group: Sequence[str] = ()) -> DataFrame:
    """Per (group, column, batch) of numerical columns: exact KS statistic and the
    normalised Wasserstein-1 distance, from running counts over distinct values."""
    group = list(group)
    by = [*group, "column_name"]
    sides = [BASELINE_SIDE] + list(batches)
    numeric = counts.filter(F.col("level_num").isNotNull())
    sizes = numeric.groupBy(*by).agg(*[F.sum(_side(k)).alias(f"t_{_side(k)}") for k in sides])
    cum = running_sums(numeric, by, "level_num", [_side(k) for k in sides])
    # Bounded: one row per group and column.
    joined = cum.join(F.broadcast(sizes), by)
    fb = F.try_divide(F.col("cum_c_b"), F.col("t_c_b"))
    gap = F.coalesce(F.col("next_level_num") - F.col("level_num"), F.lit(0.0))
    aggs = []
    for k in batches:
        diff = F.abs(fb - F.try_divide(F.col(f"cum_{_side(k)}"), F.col(f"t_{_side(k)}")))
        aggs += [F.max(diff).alias(f"d_{k}"), F.sum(diff * gap).alias(f"w_{k}")]
    wide = joined.groupBy(*by).agg(*aggs)
    long = wide.select(
        *by,
        F.inline(
            F.array(
                *[F.struct(F.lit(k).alias("batch_id"), F.col(f"d_{k}").alias("ks"), F.col(f"w_{k}").alias("w_raw")) for k in batches]
            )
        ),
    )
    return long.join(F.broadcast(baseline_std), by, "left").select(
        *by, "batch_id", "ks", F.try_divide(F.col("w_raw"), F.greatest(F.col("std_b"), F.lit(0.001))).alias("wasserstein")
    )


def baseline_spread(baseline: DataFrame, columns: Mapping[str, str], group: Sequence[str] = ()) -> DataFrame:
    """Population standard deviation of each numerical column over valid baseline values."""
    group = list(group)
    numeric = [c for c, r in columns.items() if r == "numerical"]
    if not numeric:
        return baseline.sparkSession.createDataFrame([], "column_name string, std_b double")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric]
    rows = baseline.select(*group, F.inline(F.array(*cells))).filter(is_valid_number(F.col("v")))
    return rows.groupBy(*group, "column_name").agg(F.stddev_pop("v").alias("std_b"))


def choose_method(role: Column, n_baseline: Column, n_levels: Column, small: int = 1000) -> Column:
    """The drift statistic for a column of a batch."""
    categorical = F.when(n_baseline <= small, F.when(n_levels > 2, "chi_square").otherwise("z_test")).otherwise("jensen_shannon")
    return (
        F.when(role == "text", "text")
        .when((role == "numerical") & (n_levels > 5), F.when(n_baseline <= small, "ks").otherwise("wasserstein"))
        .otherwise(categorical)
    )


def threshold_of(method: Column) -> Column:
    expr = None
    for name, value in THRESHOLDS.items():
        expr = F.when(method == name, F.lit(value)) if expr is None else expr.when(method == name, F.lit(value))
    return expr


def drift_statistics(
    baseline: DataFrame,
    current: DataFrame,
    columns: Mapping[str, str] | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Everything the drift queries need, one row per (group, batch, column).

    Batches are those present in ``current``.  Columns: role, n_baseline,
    n_current, n_levels, method, threshold and the statistics with p-values.
    """
    columns = dict(columns or default_columns())
    group = list(group)
    # One count column per batch: as many as there are windows, which are few.
    batches = sorted(r[0] for r in current.select(F.col("batch_id").cast("int")).distinct().collect() if r[0] is not None)
    # Without any batch, a side that no row belongs to stands in; it gives no rows either.
    batches = batches or [0]
    counts = materialize(level_counts(baseline, current, columns, batches, group))
    keys = [*group, "column_name", "batch_id"]
    sizes = level_sizes(counts, batches, group)
    # Category tests apply to categorical columns, and to numerical ones only when a
    # batch can have at most 5 levels, which needs at most 5 baseline levels.
    numeric_cols = [c for c, r in columns.items() if r == "numerical"]
    base_levels = counts.groupBy(*group, "column_name").agg(F.count_if(F.col("c_b") > 0).alias("_bl"))
    eligible = base_levels.filter(~F.col("column_name").isin(*numeric_cols) | (F.col("_bl") <= 5)).drop("_bl")
    # One row per group and column: bounded.
    cat_counts = counts.join(F.broadcast(eligible), [*group, "column_name"], "left_semi")
    cat = category_statistics(cat_counts, batches, group, sizes).drop("n", "m", "n_levels")
    stats = sizes.join(cat, keys, "left")
    if numeric_cols:
        dist = distribution_statistics(counts, baseline_spread(baseline, columns, group), batches, group)
        stats = stats.join(dist, keys, "left")
    else:
        stats = stats.withColumn("ks", F.lit(None).cast("double")).withColumn("wasserstein", F.lit(None).cast("double"))
    present = current.select(*group, F.col("batch_id").cast("int").alias("batch_id")).distinct()
    # Every (batch, column) pair, also those where one side has no values.
    role_cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("role")) for c, r in columns.items()])
    frame = present.select(*group, "batch_id", F.inline(role_cells))
    full = frame.join(stats, keys, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
    n_levels = F.coalesce(F.col("n_levels"), F.lit(0)).cast("bigint")
    method = choose_method(F.col("role"), n, n_levels)
    empty = (n == 0) | (m == 0)
    chi_p = F.when(F.col("new_level"), F.lit(0.0)).when(n_levels <= 1, F.lit(1.0)).otherwise(
        chi2_p_value(F.col("chi2"), (n_levels - 1).cast("double"))
    )
    z_p = F.when(n_levels <= 1, F.lit(1.0)).otherwise(normal_two_sided_p(F.col("z")))
    out = full.select(
        *group,
        F.col("batch_id").cast("int").alias("batch_id"),
        "column_name",
        "role",
        n.alias("n_baseline"),
        m.alias("n_current"),
        n_levels.alias("n_levels"),
        method.alias("method"),
        threshold_of(method).alias("threshold"),
        F.when(~empty, F.col("ks")).alias("ks_statistic"),
        F.when(~empty, ks_p_value(F.col("ks"), n.cast("double"), m.cast("double"))).alias("ks_p_value"),
        F.when(~empty, F.col("wasserstein")).alias("wasserstein"),
        F.when(~empty, F.col("chi2")).alias("chi2_statistic"),
        F.when(~empty, chi_p).alias("chi2_p_value"),
        F.when(~empty & (n_levels <= 2), F.col("z")).alias("z"),
        F.when(~empty & (n_levels <= 2), z_p).alias("z_p_value"),
        F.when(~empty, F.col("js")).alias("jensen_shannon"),
    )
    return out


def scored(stats: DataFrame) -> DataFrame:
    """Attach the chosen method's score and the drift decision."""
    score = (
        F.when(F.col("method") == "ks", F.col("ks_p_value"))
        .when(F.col("method") == "wasserstein", F.col("wasserstein"))
        .when(F.col("method") == "chi_square", F.col("chi2_p_value"))
        .when(F.col("method") == "z_test", F.col("z_p_value"))
        .when(F.col("method") == "jensen_shannon", F.col("jensen_shannon"))
    )
    drifted = F.coalesce(
        F.when(F.col("method").isin(*P_VALUE_METHODS), score < F.col("threshold")).otherwise(score >= F.col("threshold")),
        F.lit(False),
    )
    return stats.withColumn("score", score).withColumn("drifted", drifted)


def dataset_drift(by_column: DataFrame, share: float = 0.4, group: Sequence[str] = ()) -> DataFrame:
    """A batch has drifted when at least ``share`` of its monitored columns drifted."""
    group = list(group)
    return by_column.groupBy(*group, "batch_id").agg(
        F.count(F.lit(1)).alias("n_columns"), F.count_if("drifted").alias("n_drifted")
    ).select(
        *group,
        "batch_id",
        "n_columns",
        "n_drifted",
        F.try_divide(F.col("n_drifted"), F.col("n_columns")).alias("share"),
        (F.try_divide(F.col("n_drifted"), F.col("n_columns")) >= share).alias("dataset_drift"),
    )
