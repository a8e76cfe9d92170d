"""Slicing jobs: baseline period, baseline set, monitoring windows and batch membership.

``monitoring_sets`` computes the clean table once (stored in the shared
folder) and derives every slice from it; the small period and window tables
become scalar subqueries and broadcast sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import KEY
from sluice.operators import periods
from sluice.operators.cleaning import CLEAN_CONTRACTS_CTE
from sluice.plans.inputs import clean_from_source
from sluice.session import materialize, run_folder, store
from sluice.sources.tables import append_table, read_table, replace_table


@dataclass(frozen=True)
class MonitoringSets:
    clean: DataFrame
    period: DataFrame
    baseline: DataFrame
    windows: DataFrame
    assigned: DataFrame


def monitoring_sets(clean: DataFrame, max_batches: int = 10, months: int = 6, years_back: int = 3) -> MonitoringSets:
    """Baseline and batches of a clean table, each derived from one stored copy."""
    return slices(store(clean, "clean-contracts"), max_batches, months, years_back)


def slices(clean: DataFrame, max_batches: int = 10, months: int = 6, years_back: int = 3) -> MonitoringSets:
    """Baseline and batches of a clean table that is stored already."""
    period = materialize(periods.baseline_period(clean, years_back=years_back))
    windows = materialize(periods.batch_windows(clean, period, max_batches, months))
    return MonitoringSets(
        clean=clean,
        period=period,
        baseline=periods.baseline_dataset(clean, period),
        windows=windows,
        assigned=periods.batch_assign(clean, windows),
    )


def sets_from_source(spark: SparkSession, source_dir: str) -> MonitoringSets:
    return monitoring_sets(clean_from_source(spark, source_dir))


def run_baseline_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.baseline_period(clean_from_source(spark, source_dir))


def run_baseline_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.baseline_dataset(clean_from_source(spark, source_dir)).select(KEY, "start_date", "end_date", "is_non_profit")


def run_month_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.month_rank(clean_from_source(spark, source_dir)).select(KEY, "start_date", "month", "rank")


def run_batch_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.batch_windows(clean_from_source(spark, source_dir))


def run_batch_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sets_from_source(spark, source_dir)
    return s.assigned.select("batch_id", KEY, "start_date", "end_date", "is_non_profit")


def write_production(assigned: DataFrame, root: str) -> DataFrame:
    """Append every batch once to the production table (partitioned by batch) and read it back."""
    append_table(assigned, root, "production", partition_by=("batch_id",))
    return read_table(assigned.sparkSession, root, "production")


def run_production_union(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sets_from_source(spark, source_dir)
    production = write_production(s.assigned, run_folder(spark, "production"))
    return periods.production_union(production).select(KEY, "start_date", "end_date")


def store_monitoring_sets(s: MonitoringSets, root: str) -> DataFrame:
    """Write the baseline, batch and window tables; return the membership rows."""
    replace_table(s.baseline, root, "baseline")
    replace_table(s.windows, root, "batch_windows")
    replace_table(s.assigned, root, "batches")
    spark = s.clean.sparkSession
    baseline = read_table(spark, root, "baseline").select(
        F.lit("baseline").alias("set_name"),
        F.lit(-1).alias("batch_id"),
        F.lit(None).cast("date").alias("window_start"),
        F.lit(None).cast("date").alias("window_end"),
        KEY,
    )
    windows = read_table(spark, root, "batch_windows").select("batch_id", "window_start", "window_end")
    batches = read_table(spark, root, "batches").join(F.broadcast(windows), "batch_id").select(
        F.lit("batch").alias("set_name"), F.col("batch_id").cast("int"), "window_start", "window_end", KEY
    )
    return baseline.unionByName(batches)


def run_build_monitoring_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_monitoring_sets(sets_from_source(spark, source_dir), run_folder(spark, "monitoring-sets"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

_PERIOD_CTE = """,
period AS (
  SELECT min(start_date) AS period_start, CAST(max(start_date) - INTERVAL 3 YEAR AS DATE) AS cutoff
  FROM clean_contracts
),
after_cut AS (
  SELECT c.*, CAST(month(c.start_date) AS INTEGER) AS month
  FROM clean_contracts c, period p WHERE c.start_date > p.cutoff
),
windows AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY window_start, month) - 1 AS INTEGER) AS batch_id,
           window_start, CAST(window_start + INTERVAL 6 MONTH AS DATE) AS window_end
    FROM (SELECT month, min(start_date) AS window_start FROM after_cut GROUP BY month))
  WHERE batch_id < 10
),
assigned AS (
  SELECT w.batch_id, c.* FROM clean_contracts c JOIN windows w
    ON c.start_date >= w.window_start AND c.end_date <= w.window_end
)
"""

_SETS = CLEAN_CONTRACTS_CTE.rstrip() + _PERIOD_CTE

BASELINE_PERIOD_SQL = (
    _SETS
    + """SELECT period_start, cutoff, strftime(period_start, '%Y-%m-%d 00:00:00') AS period_start_text,
       strftime(cutoff, '%Y-%m-%d 00:00:00') AS cutoff_text FROM period"""
)
BASELINE_DATASET_SQL = (
    _SETS
    + """SELECT contract_number, start_date, end_date, is_non_profit
FROM clean_contracts WHERE end_date <= (SELECT cutoff FROM period)"""
)
MONTH_RANK_SQL = (
    _SETS + "SELECT contract_number, start_date, month, CAST(rank() OVER (ORDER BY month) AS BIGINT) AS rank FROM after_cut"
)
BATCH_WINDOWS_SQL = (
    _SETS
    + """SELECT batch_id, window_start, window_end, strftime(window_start, '%Y-%m-%d 00:00:00') AS window_start_text,
       strftime(window_end, '%Y-%m-%d 00:00:00') AS window_end_text FROM windows"""
)
BATCH_ASSIGN_SQL = _SETS + "SELECT batch_id, contract_number, start_date, end_date, is_non_profit FROM assigned"
PRODUCTION_UNION_SQL = _SETS + "SELECT contract_number, start_date, end_date FROM assigned"
BUILD_MONITORING_SETS_SQL = (
    _SETS
    + """SELECT 'baseline' AS set_name, -1 AS batch_id, CAST(NULL AS DATE) AS window_start, CAST(NULL AS DATE) AS window_end,
       contract_number FROM clean_contracts WHERE end_date <= (SELECT cutoff FROM period)
UNION ALL
SELECT 'batch', a.batch_id, w.window_start, w.window_end, a.contract_number
FROM assigned a JOIN windows w USING (batch_id)"""
)
