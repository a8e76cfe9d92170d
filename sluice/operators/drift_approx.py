"""Drift of the amounts from compact summaries, for data too large to sort.

Each set (the baseline, or a batch) is reduced to a KLL sketch of every amount and to the
count and total of narrow value ranges.  The Kolmogorov-Smirnov statistic comes from the
sketches.  The Wasserstein distance comes from the ranges, since a sketch knows ranks, not
how far out the outliers are.  Summaries can be stored and merged, so that a new batch is
scored by reading its own rows and the stored summary of the baseline only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.contracts import AMOUNTS
from sluice.functions.parsing import is_valid_number
from sluice.functions.stats import ks_p_value

BASELINE = -1


def _long(baseline: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]
    base = baseline.select(F.lit(BASELINE).alias("batch_id"), F.inline(F.array(*cells)))
    cur = current.select(F.col("batch_id").cast("int").alias("batch_id"), F.inline(F.array(*cells)))
    return base.unionByName(cur).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def quantiles(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = AMOUNTS, probs=(0.25, 0.5, 0.75, 0.95), accuracy: int = 100_000) -> DataFrame:
    """Per set (batch_id -1 is the baseline) and column: n and approximate quantiles."""
    rows = _long(baseline, current, columns)
    q = rows.groupBy("batch_id", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(probs), accuracy).alias("q")
    )
    return q.select("batch_id", "column_name", "n", *[F.col("q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)])


def amount_quantiles(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = AMOUNTS) -> DataFrame:
    """Quartiles and the 95th percentile per set and amount; every (set, amount) has a row."""
    sets = current.select(F.col("batch_id").cast("int").alias("batch_id")).distinct().unionByName(
        baseline.sparkSession.range(1).select(F.lit(BASELINE).alias("batch_id"))
    )
    grid = sets.select("batch_id", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    q = quantiles(baseline, current, columns)
    return grid.join(q, ["batch_id", "column_name"], "left").select(
        "batch_id", "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "q25", "q50", "q75", "q95"
    )


#: Accuracy of the sketches: ranks are off by 0.2% at most, in all but about one case in a hundred.
SKETCH_SIZE = 4096
#: Quantiles read from a sketch to compare two distributions.
POINTS = [k / 2000 for k in range(2001)]
#: Relative width of the value ranges whose counts and totals are kept, and the number of the one above size 1.
WIDTH, ONE = 0.005, 200_000


def value_range(v: Column) -> Column:
    """The number of a value's range; numbers rise with the values, and zero has its own."""
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v) * (F.floor(F.log(F.abs(v)) / WIDTH) + ONE)).cast("long")


def summarize(df: DataFrame, columns: Sequence[str] = AMOUNTS, by: Sequence[str] = ()) -> DataFrame:
    """Per set (values of ``by``) and column: what a drift score needs, small enough to store.

    n, mean and squares (sum of squared distances from the mean), a KLL sketch of the
    values, and the count and total of each value range.  Summaries of parts of a set can
    be merged.  NULL, NaN and infinite values are left out.
    """
    keys = [*by, "column_name"]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]
    rows = df.select(*by, F.inline(F.array(*cells))).filter(is_valid_number(F.col("v")))
    ranges = rows.groupBy(*keys, value_range(F.col("v")).alias("at")).agg(F.count("*").alias("n"), F.sum("v").alias("total"))
    ranges = ranges.groupBy(*keys).agg(F.collect_list(F.struct("at", "n", "total")).alias("ranges"))
    whole = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg("v").alias("mean"), F.regr_sxx("v", "v").alias("squares"), F.kll_sketch_agg_double("v", SKETCH_SIZE).alias("sketch")
    )
    return whole.join(ranges, keys)


def merge_summaries(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One summary per set and column, from those of its parts."""
    keys = [*by, "column_name"]
    ranges = parts.select(*keys, F.inline("ranges")).groupBy(*keys, "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    ranges = ranges.groupBy(*keys).agg(F.collect_list(F.struct("at", "n", "total")).alias("ranges"))
    means = parts.groupBy(*keys).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("all"))
    off = F.col("mean") - F.col("all")
    whole = parts.drop("ranges").join(means, keys).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("all").alias("mean"), F.sum(F.col("squares") + F.col("n") * off * off).alias("squares"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    return whole.join(ranges, keys)


def edges(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper ends of value ranges."""
    size = np.abs(at) - ONE
    near, far = np.exp(size * WIDTH), np.exp((size + 1) * WIDTH)
    low = np.where(at > 0, near, np.where(at < 0, -far, 0.0))
    return low, np.where(at > 0, far, np.where(at < 0, -near, 0.0))


def area_between(one: list, other: list) -> float:
    """The area between two distribution functions, each given by (range, count, total) rows.

    Between ranges both functions are flat; inside one, the signed area is exact, and only
    where the functions cross there does their distance come out too small.
    """
    sides = [np.array(side, float).T for side in (one, other)]
    at = np.unique(np.concatenate([side[0] for side in sides]))
    low, high = edges(at)
    below, inside = [], []
    for place, n, total in sides:
        k = np.searchsorted(at, place)
        share, mean = np.bincount(k, n, len(at)) / n.sum(), np.bincount(k, total, len(at)) / n.sum()
        below.append(np.cumsum(share))
        inside.append((below[-1] - share) * (high - low) + share * high - mean)
    flat = np.abs(below[0] - below[1])[:-1] * np.maximum(low[1:] - high[:-1], 0)
    return float(np.abs(inside[0] - inside[1]).sum() + flat.sum())


def largest_gap(one: np.ndarray, other: np.ndarray) -> float:
    """The largest distance between two distribution functions, from their quantiles at POINTS."""
    at = np.concatenate([one, other])
    points = np.array(POINTS)
    return float(np.abs(points[np.searchsorted(one, at, "right") - 1] * (at >= one[0]) - points[np.searchsorted(other, at, "right") - 1] * (at >= other[0])).max())


SCORES = T.StructType([T.StructField("ks", T.DoubleType()), T.StructField("w_raw", T.DoubleType())])


@F.pandas_udf(SCORES)
def compare_summaries(one: pd.Series, other: pd.Series, ranges: pd.Series, others: pd.Series) -> pd.DataFrame:
    """KS statistic and unnormalised W1 distance; null where a side has no values."""
    found = [
        (None, None) if a is None or b is None else (largest_gap(np.asarray(a), np.asarray(b)), area_between([tuple(x.values()) for x in r], [tuple(x.values()) for x in s]))
        for a, b, r, s in zip(one, other, ranges, others)
    ]
    return pd.DataFrame(found, columns=["ks", "w_raw"], dtype="float64")


def drift_from_summaries(baseline: DataFrame, batches: DataFrame, grid: DataFrame) -> DataFrame:
    """Per row of ``grid`` (batch_id, column_name): approximate KS statistic with its p-value, and normalised W1.

    ``baseline`` and ``batches`` are summaries, the latter with a batch_id.  No other rows are read.
    """
    def side(summaries: DataFrame, name: str) -> DataFrame:
        points = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p) for p in POINTS]))
        kept = summaries.withColumn("points", points).drop("sketch", "mean")
        return kept.select(*[F.col(c).alias(c if c in ("batch_id", "column_name") else f"{name}_{c}") for c in kept.columns])

    both = grid.join(side(batches, "c"), ["batch_id", "column_name"], "left").join(side(baseline, "b"), "column_name", "left")
    compared = both.withColumn("_c", compare_summaries("b_points", "c_points", "b_ranges", "c_ranges"))
    ks = F.col("_c.ks")
    p = ks_p_value(ks, F.col("b_n").cast("double"), F.col("c_n").cast("double"))
    spread = F.sqrt(F.col("b_squares") / F.col("b_n"))
    w = F.try_divide(F.col("_c.w_raw"), F.greatest(spread, F.lit(0.001)))
    return compared.select(
        F.col("batch_id").cast("int"), "column_name", ks.alias("statistic"), p.alias("p_value"), F.coalesce(p < 0.05, F.lit(False)).alias("ks_drifted"),
        w.alias("score"), F.coalesce(w >= 0.1, F.lit(False)).alias("w_drifted"),
    )


def approximate_drift(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = AMOUNTS) -> DataFrame:
    """Per (batch, column): approximate KS statistic with its p-value, and normalised W1."""
    current = current.withColumn("batch_id", F.col("batch_id").cast("int"))
    grid = current.select("batch_id").distinct().select("batch_id", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return drift_from_summaries(summarize(baseline, columns), summarize(current, columns, ["batch_id"]), grid)
