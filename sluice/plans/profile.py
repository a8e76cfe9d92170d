"""Cleaning and profiling jobs over a folder of landed tables.

Each ``run_*`` function takes a Spark session and the folder holding the
tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import KEY, RAW_COLUMNS
from sluice.operators import cleaning, profiling
from sluice.plans.inputs import clean_from_source, raw_contracts
from sluice.session import materialize, run_folder
from sluice.sources.tables import describe, read_table, replace_table


def run_clean_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_from_source(spark, source_dir)


def run_dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    kept = cleaning.dedup_raw(raw_contracts(spark, source_dir).select(*RAW_COLUMNS, "landed_at"))
    return kept.select(
        "contract_no", "project_team_constituent", "project_team_supplier", "agreed_amt", "pmt_amt", "remaining_amt", "landed_at"
    )


def run_cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(raw_contracts(spark, source_dir))


def run_quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected rows to a quarantine table and return that table."""
    rejects = cleaning.quarantine_rejects(raw_contracts(spark, source_dir))
    root = run_folder(spark, "quarantine")
    replace_table(rejects, root, "contract_rejects")
    return read_table(spark, root, "contract_rejects")


def run_raw_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_contracts(spark, source_dir).agg(F.count(F.lit(1)).alias("rows"))


def run_describe_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return describe(spark, raw, "contract_records").unionByName(
        describe(spark, cleaning.clean_contracts(raw), "clean_contracts")
    )


def run_preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    clean = clean_from_source(spark, source_dir)
    return profiling.preview_rows(clean, n).select(
        KEY, "contract_title", "start_date", "end_date", "contract_awarded_amount", "is_non_profit"
    )


def _top(column: str):
    def run(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
        return profiling.top_values(clean_from_source(spark, source_dir), column, k)

    run.__name__ = f"run_top_{column}"
    run.__doc__ = f"The k values of {column} with the most clean contracts."
    return run


run_top_contract_types = _top("contract_type")
run_top_purchasing_authorities = _top("purchasing_authority")
run_top_departments = _top("department")
run_top_prime_suppliers = _top("supplier_name_prime_contractor")


def _flag(chart: str):
    flag, yes, no = profiling.FLAG_CHARTS[chart]

    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return profiling.count_by_flag(clean_from_source(spark, source_dir), flag, yes, no)

    run.__name__ = f"run_{chart}"
    run.__doc__ = f"Clean contracts counted by {flag}."
    return run


run_contracts_by_source_type = _flag("contracts_by_source_type")
run_contracts_by_profit_status = _flag("contracts_by_profit_status")
run_contracts_by_outstanding = _flag("contracts_by_outstanding")


def run_contracts_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.contracts_over_time(clean_from_source(spark, source_dir))


def run_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.correlation_matrix(clean_from_source(spark, source_dir))


def run_profile_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All nine charts from one checkpointed copy of the clean contracts."""
    return profiling.profile_contracts(materialize(clean_from_source(spark, source_dir)))


def run_spend_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much was awarded, paid and left open per department and year?"""
    return profiling.spend_by_department(clean_from_source(spark, source_dir))


def run_profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """What does each column of the landed feed hold before cleaning?"""
    return profiling.profile_raw_columns(raw_contracts(spark, source_dir))
