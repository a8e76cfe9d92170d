"""Running sums over an ordered key without gathering a group into one task.

Empirical distribution functions (KS, Wasserstein) and rank statistics (AUC)
need, for each distinct value, the count of values at or below it.  A window
partitioned only by column would send every distinct value of a column to one
task.  Here each group's order values are cut into ranges at approximate
quantiles; ranges are summed, their offsets computed over the small table of
range totals, and the window runs within a range with that offset added.  The
result is exact; only the cut points are approximate, which affects balance,
never values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cuts_below(cuts: str, x: Column, most: int) -> Column:
    """How many of the sorted ``cuts`` (at most ``most``) are less than ``x``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(F.col(cuts), at + step - 1) < x, at + step).otherwise(at))


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    sums: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add ``cum_<s>`` (sum of ``s`` over rows with order value <= this row's, within
    ``by``) and ``next_<order>`` (the next larger order value within ``by``, NULL for
    the last).  Order values must be distinct within a ``by`` group.

    Each group is cut into ``ranges`` ranges; by default as many as the session's
    shuffle partitions (at least 8), which a large cluster sets in
    proportion to its data, so one range stays a task-sized slice of a group.
    """
    by = list(by)
    if not by:
        df = df.withColumn("_all", F.lit(0))
        return running_sums(df, ["_all"], order, sums, ranges).drop("_all")
    if ranges is None:
        ranges = max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 10 * ranges)
    cuts = df.groupBy(*by).agg(F.percentile_approx(F.col(order).cast("double"), probs, accuracy).alias("_cuts"))
    cut = df.join(cuts, by, "inner")
    x = F.col(order).cast("double")
    bucketed = cut.withColumn("_range", cuts_below("_cuts", x, ranges)).drop("_cuts")
    totals = bucketed.groupBy(*by, "_range").agg(
        *[F.sum(s).alias(f"_t_{s}") for s in sums], F.min(order).alias("_first")
    )
    across = Window.partitionBy(*by).orderBy("_range")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_range",
        *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        F.lead("_first").over(across).alias("_next_first"),
    )
    joined = bucketed.join(offsets, [*by, "_range"], "inner")
    within = Window.partitionBy(*by, "_range").orderBy(order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *df.columns,
        *[(F.sum(s).over(upto) + F.col(f"_off_{s}")).alias(f"cum_{s}") for s in sums],
        F.coalesce(F.lead(order).over(within), F.col("_next_first")).alias(f"next_{order}"),
    )
