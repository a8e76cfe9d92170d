"""Time slicing of clean contracts into a baseline set and monitoring batches.

The cutoff is three calendar years before the latest start date.  The baseline
holds contracts whose term *ended* by the cutoff; monitoring windows start at
the earliest start date of each month of year (years pooled) after the cutoff
and last six months.  A contract joins every window that holds its whole term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import period_text

WINDOW_SCHEMA_COLUMNS = ("batch_id", "window_start", "window_end", "window_start_text", "window_end_text")


def baseline_period(clean: DataFrame, date_col: str = "start_date", years_back: int = 3) -> DataFrame:
    """One row: period_start (earliest start) and cutoff (latest start minus the years).

    ``add_months`` keeps the day and clamps to the month's end (29 Feb -> 28 Feb).
    An empty input gives one row of NULLs.
    """
    return clean.agg(
        F.min(date_col).alias("period_start"), F.add_months(F.max(date_col), -12 * years_back).alias("cutoff")
    ).select(
        "period_start",
        "cutoff",
        period_text(F.col("period_start")).alias("period_start_text"),
        period_text(F.col("cutoff")).alias("cutoff_text"),
    )


def cutoff_value(period: DataFrame):
    """The cutoff as a scalar subquery column (evaluated once, then used as a literal)."""
    return period.select("cutoff").scalar()


def baseline_dataset(clean: DataFrame, period: DataFrame | None = None) -> DataFrame:
    """Rows whose end_date is on or before the cutoff (the cutoff comes from start dates)."""
    period = baseline_period(clean) if period is None else period
    return clean.filter(F.col("end_date") <= cutoff_value(period))


def after_cutoff(clean: DataFrame, period: DataFrame | None = None) -> DataFrame:
    period = baseline_period(clean) if period is None else period
    return clean.filter(F.col("start_date") > cutoff_value(period))


def month_rank(clean: DataFrame, period: DataFrame | None = None) -> DataFrame:
    """Rows started after the cutoff with their month of year and rank by month.

    rank = 1 + rows with a smaller month.  Counted on the 12 month totals and
    broadcast back, so no window spans the rows themselves.
    """
    rows = after_cutoff(clean, period).withColumn("month", F.month("start_date"))
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    ranks = per_month.select(
        "month",
        (F.lit(1) + F.coalesce(F.sum("_n").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .cast("bigint")
        .alias("rank"),
    )
    # At most 12 rows: one per month of year.
    return rows.join(F.broadcast(ranks), "month").select(*clean.columns, "month", "rank")


def batch_windows(clean: DataFrame, period: DataFrame | None = None, max_batches: int = 10, months: int = 6) -> DataFrame:
    """Up to ``max_batches`` windows: per month of year, the earliest start after the cutoff
    plus ``months`` calendar months; numbered 0, 1, ... by start."""
    starts = (
        after_cutoff(clean, period)
        .groupBy(F.month("start_date").alias("month"))
        .agg(F.min("start_date").alias("window_start"))
    )
    numbered = starts.withColumn("batch_id", (F.row_number().over(Window.orderBy("window_start", "month")) - 1).cast("int"))
    return numbered.filter(F.col("batch_id") < max_batches).select(
        "batch_id",
        "window_start",
        F.add_months("window_start", months).alias("window_end"),
        period_text(F.col("window_start")).alias("window_start_text"),
        period_text(F.add_months("window_start", months)).alias("window_end_text"),
    )


def batch_assign(clean: DataFrame, windows: DataFrame) -> DataFrame:
    """Every (window, row) with the row's whole term inside the window, bounds inclusive.

    The window table holds at most ``max_batches`` rows, so it is broadcast and the
    range condition is checked row by row (no shuffle of the contracts).
    """
    w = windows.select("batch_id", "window_start", "window_end")
    joined = clean.join(
        F.broadcast(w),
        (clean["start_date"] >= w["window_start"]) & (clean["end_date"] <= w["window_end"]),
        "inner",
    )
    return joined.select("batch_id", *clean.columns)


def production_union(assigned: DataFrame) -> DataFrame:
    """All batches as one bag: a contract in three windows appears three times."""
    return assigned.drop("batch_id")
