"""Landing, gating and publishing jobs for the contract feed.

``etl_gated`` is the scheduled ETL: raw gate, clean, stage once, staging gate
on exactly the staged rows, then publish the staged rows.  A failed gate stops
the run before anything is published, so the previously published table stays.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import quality
from sluice.operators.cleaning import clean_contracts
from sluice.operators.merging import contract_changes, merge_contracts
from sluice.plans.inputs import clean_from_source, raw_contracts
from sluice.session import materialize, run_folder, storage_root
from sluice.sources.api_pages import first_fetches, parse_pages, parsing_tasks, quarantined, records_of
from sluice.sources.json_files import parse_json_files, rows_of, unreadable_files
from sluice.sources.tables import append_table, create_if_absent, publish_version, read_table, replace_table


def _source_key(source_dir: str) -> str:
    return hashlib.sha1(source_dir.encode()).hexdigest()[:12]


def _only(results: DataFrame, table: str) -> DataFrame:
    return results.filter(F.col("table_name") == table)


# --- single checks over the contract tables ---------------------------------


def _clean_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.staging_checks(clean_from_source(spark, source_dir))


def run_check_row_count(spark: SparkSession, source_dir: str, raw_min_rows: int = 10_000, staging_min_rows: int = 100) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return quality.evaluate(raw, quality.RAW_TABLE, [quality.row_count(raw_min_rows, "fail")]).unionByName(
        quality.evaluate(clean_contracts(raw), quality.CLEAN_TABLE, [quality.row_count(staging_min_rows, "warn")])
    )


def run_check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return quality.required_columns(spark, raw, quality.RAW_TABLE, quality.RAW_COLUMNS).unionByName(
        quality.required_columns(spark, clean_contracts(raw), quality.CLEAN_TABLE, quality.CLEAN_REQUIRED)
    )


def run_check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return quality.column_types(spark, raw, quality.RAW_TABLE, quality.RAW_TYPES).unionByName(
        quality.column_types(spark, clean_contracts(raw), quality.CLEAN_TABLE, quality.CLEAN_TYPES)
    )


def _row_checks(checks):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return quality.evaluate(clean_from_source(spark, source_dir), quality.CLEAN_TABLE, checks())

    return run


run_check_missing = _row_checks(lambda: [quality.missing_count("contract_number")])
run_check_regex = _row_checks(lambda: [quality.invalid_percent(c) for c in ("start_date", "end_date")])
run_check_allowed_values = _row_checks(
    lambda: [quality.invalid_values(c, (0, 1)) for c in ("has_outstanding_orders", "is_sole_source")]
)
run_check_range = _row_checks(
    lambda: [quality.invalid_range(c, 1, 12) for c in ("start_month", "end_month")]
    + [quality.invalid_range(c, 0, None) for c in quality.AMOUNTS]
)
run_check_amount_limit = _row_checks(
    lambda: [
        quality.custom_count(
            "exceeds_limit",
            (F.col("payments_made") + F.col("remaining_contract_award_amount")) > F.col("contract_awarded_amount"),
        )
    ]
)
run_check_date_order = _row_checks(lambda: [quality.custom_count("exceeds_date", F.col("start_date") > F.col("end_date"))])


def run_check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_count(clean_from_source(spark, source_dir), quality.CLEAN_TABLE, "contract_number")


# --- gates -------------------------------------------------------------------


def quality_gate_raw(raw: DataFrame, raw_min_rows: int = 10_000, raise_on_fail: bool = True) -> DataFrame:
    """Raw gate rows; raises GateFailed (carrying the rows) when a check fails."""
    results = quality.raw_checks(raw, raw_min_rows)
    return quality.enforce("raw", results) if raise_on_fail else results


def quality_gate_staging(
    clean: DataFrame, staging_min_rows: int = 100, strict: bool = False, raise_on_fail: bool = True
) -> DataFrame:
    """The sixteen staging checks; raises on 'fail', and on 'warn' when strict."""
    results = quality.staging_checks(clean, staging_min_rows)
    return quality.enforce("staging", results, strict) if raise_on_fail else results


def run_quality_gate_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw gate result rows (a scheduler calls ``quality_gate_raw`` to stop on failure)."""
    return quality_gate_raw(raw_contracts(spark, source_dir), raise_on_fail=False)


def run_quality_gate_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging gate result rows (a scheduler calls ``quality_gate_staging`` to stop on failure)."""
    return quality_gate_staging(clean_from_source(spark, source_dir), raise_on_fail=False)


# --- gated ETL ----------------------------------------------------------------


def etl_gated(
    raw: DataFrame,
    work_dir: str,
    publish_dir: str,
    raw_min_rows: int = 10_000,
    staging_min_rows: int = 100,
    strict: bool = False,
    raise_on_stop: bool = True,
) -> DataFrame:
    """Gate, clean, stage, gate again and publish; returns one row per check that ran.

    The clean rows are written once to a new staging table, and their row checks are
    counted while they are written.  Only the search for repeated keys and the publish
    read the staged copy, so what is checked is what is published.  Publishing adds a new version of the clean table (see
    ``read_published``); a stopped run publishes nothing.
    """
    spark = raw.sparkSession
    raw_rows = quality.raw_checks(raw, raw_min_rows)
    raw_results = materialize(raw_rows.select(F.lit("raw").alias("gate"), "*"))
    stopped = quality.gate_failures(raw_results, strict=False)
    results = raw_results
    if not stopped:
        stage_dir = f"{work_dir.rstrip('/')}/{uuid.uuid4().hex}"
        clean = clean_contracts(raw)
        row_checks = quality.staging_row_checks(clean.columns, staging_min_rows)
        of_rows = quality.evaluate_while(clean, quality.CLEAN_TABLE, row_checks, lambda rows: replace_table(rows, stage_dir, "clean_contracts_staged"))
        staged = read_table(spark, stage_dir, "clean_contracts_staged")
        staging_rows = quality.staging_checks(staged, staging_min_rows, of_rows)
        staging_results = materialize(staging_rows.select(F.lit("staging").alias("gate"), "*"))
        results = raw_results.unionByName(staging_results)
        stopped = quality.gate_failures(staging_results, strict)
        if not stopped:
            publish_version(staged, publish_dir, "clean_contracts")
    if stopped and raise_on_stop:
        raise quality.GateFailed("etl", results, stopped)
    return results


def run_etl_gated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gated ETL of the landed feed into this feed's published clean table.

    Returns the gate rows; a stopped run is visible as 'fail' rows and leaves the
    published table as it was (``etl_gated`` raises in scheduled use).
    """
    root = storage_root(spark)
    publish_dir = f"{root}/sluice/published/{_source_key(source_dir)}"
    return etl_gated(raw_contracts(spark, source_dir), run_folder(spark, "etl"), publish_dir, raise_on_stop=False)


def run_check_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How old was the newest landed row at each landing run?"""
    return quality.check_freshness(raw_contracts(spark, source_dir), read_table(spark, source_dir, "landing_runs"))


# --- landing -----------------------------------------------------------------


def run_ingest_if_absent(spark: SparkSession, source_dir: str, table_name: str = "contract_records") -> DataFrame:
    """Land the raw feed as this feed's named table unless it was landed before."""
    root = f"{storage_root(spark)}/sluice/landing/{_source_key(source_dir)}"
    return create_if_absent(spark, raw_contracts(spark, source_dir), root, table_name)


def ingest_pages_to(pages: DataFrame, raw_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse pages once, append their records to the raw table, quarantine unreadable pages.

    Returns the rows appended by this call.
    """
    spark = pages.sparkSession
    tasks = parsing_tasks(pages)
    parsed = materialize(parse_pages(first_fetches(pages), tasks))
    append_table(quarantined(parse_pages(pages, tasks)), quarantine_dir, "api_page_quarantine")
    batch = run_folder(spark, "api-batch")
    replace_table(records_of(parsed), batch, "records")
    appended = read_table(spark, batch, "records")
    append_table(appended, raw_dir, "contract_records_api")
    return appended


def run_ingest_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = read_table(spark, source_dir, "api_pages")
    out = run_folder(spark, "api-ingest")
    return ingest_pages_to(pages, out, out)


def ingest_json_files(spark: SparkSession, files: str, root: str) -> DataFrame:
    """Read a folder of landed JSON files into the raw table under ``root``; returns that table.

    Files that cannot be read go to ``json_file_quarantine`` with their name and the reason.
    """
    parsed = materialize(parse_json_files(spark, files))
    append_table(unreadable_files(parsed), root, "json_file_quarantine")
    replace_table(rows_of(parsed), root, "contract_records_json")
    return read_table(spark, root, "contract_records_json")


def refresh_from_api(clean: DataFrame, pages: DataFrame, work_dir: str, publish_dir: str) -> DataFrame:
    """Merge the contracts of fetched pages into the clean table and publish the result.

    Returns what changed for each fetched contract; unreadable pages are quarantined.
    """
    fetched = materialize(clean_contracts(ingest_pages_to(pages, work_dir, work_dir)))
    clean = materialize(clean)
    publish_version(merge_contracts(clean, fetched), publish_dir, "clean_contracts")
    return contract_changes(clean, fetched)


def run_refresh_from_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which contracts did the API pages add or change?"""
    publish_dir = f"{storage_root(spark)}/sluice/published/{_source_key(source_dir)}"
    pages = read_table(spark, source_dir, "api_pages")
    return refresh_from_api(clean_from_source(spark, source_dir), pages, run_folder(spark, "api-refresh"), publish_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the row-level checks, used by the tests.
# ---------------------------------------------------------------------------


def _check_sql(select_rows: str) -> str:
    from sluice.operators.cleaning import CLEAN_CONTRACTS_CTE

    return CLEAN_CONTRACTS_CTE + select_rows


def _status(value: str, rule: str) -> str:
    return f"CASE WHEN {rule.format(v=value)} THEN 'fail' ELSE 'pass' END"


CHECK_ROW_COUNT_SQL = _check_sql(
    """SELECT 'contract_records' AS table_name, 'row_count' AS check_name, '*' AS column_name,
       CAST(count(*) AS DOUBLE) AS value, CASE WHEN count(*) < 10000 THEN 'fail' ELSE 'pass' END AS status
FROM contract_records
UNION ALL
SELECT 'clean_contracts', 'row_count', '*', CAST(count(*) AS DOUBLE), CASE WHEN count(*) < 100 THEN 'warn' ELSE 'pass' END
FROM clean_contracts"""
)

CHECK_MISSING_SQL = _check_sql(
    """SELECT 'clean_contracts' AS table_name, 'missing_count' AS check_name, 'contract_number' AS column_name,
       CAST(count(*) FILTER (WHERE contract_number IS NULL) AS DOUBLE) AS value,
       CASE WHEN count(*) FILTER (WHERE contract_number IS NULL) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM clean_contracts"""
)

CHECK_DUPLICATES_SQL = _check_sql(
    """SELECT 'clean_contracts' AS table_name, 'duplicate_count' AS check_name, 'contract_number' AS column_name,
       CAST(count(*) AS DOUBLE) AS value, CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT contract_number FROM clean_contracts WHERE contract_number IS NOT NULL
      GROUP BY contract_number HAVING count(*) > 1)"""
)

CHECK_REGEX_SQL = _check_sql(
    "\nUNION ALL\n".join(
        f"""SELECT 'clean_contracts' AS table_name, 'invalid_percent' AS check_name, '{c}' AS column_name,
       100.0 * count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches(strftime({c}, '%Y-%m-%d'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$'))
         / nullif(count(*), 0) AS value,
       CASE WHEN 100.0 * count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches(strftime({c}, '%Y-%m-%d'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$'))
         / nullif(count(*), 0) >= 20 THEN 'fail' ELSE 'pass' END AS status
FROM clean_contracts"""
        for c in ("start_date", "end_date")
    )
)

CHECK_ALLOWED_VALUES_SQL = _check_sql(
    "\nUNION ALL\n".join(
        f"""SELECT 'clean_contracts' AS table_name, 'invalid_count' AS check_name, '{c}' AS column_name,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1)) AS DOUBLE) AS value,
       CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1)) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM clean_contracts"""
        for c in ("has_outstanding_orders", "is_sole_source")
    )
)


def _range_sql(c: str, lo, hi) -> str:
    cond = f"isnan(CAST({c} AS DOUBLE)) OR {c} < {lo}" + (f" OR {c} > {hi}" if hi is not None else "")
    n = f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({cond}))"
    return f"""SELECT 'clean_contracts' AS table_name, 'invalid_count' AS check_name, '{c}' AS column_name,
       CAST({n} AS DOUBLE) AS value, CASE WHEN {n} > 0 THEN 'fail' ELSE 'pass' END AS status
FROM clean_contracts"""


CHECK_RANGE_SQL = _check_sql(
    "\nUNION ALL\n".join(
        [_range_sql(c, 1, 12) for c in ("start_month", "end_month")] + [_range_sql(c, 0, None) for c in quality.AMOUNTS]
    )
)

CHECK_AMOUNT_LIMIT_SQL = _check_sql(
    """SELECT 'clean_contracts' AS table_name, 'exceeds_limit' AS check_name, '*' AS column_name,
       CAST(count(*) FILTER (WHERE payments_made + remaining_contract_award_amount > contract_awarded_amount) AS DOUBLE) AS value,
       CASE WHEN count(*) FILTER (WHERE payments_made + remaining_contract_award_amount > contract_awarded_amount) > 0
            THEN 'fail' ELSE 'pass' END AS status
FROM clean_contracts"""
)

CHECK_DATE_ORDER_SQL = _check_sql(
    """SELECT 'clean_contracts' AS table_name, 'exceeds_date' AS check_name, '*' AS column_name,
       CAST(count(*) FILTER (WHERE start_date > end_date) AS DOUBLE) AS value,
       CASE WHEN count(*) FILTER (WHERE start_date > end_date) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM clean_contracts"""
)

INGEST_API_PAGES_COLUMNS = ("page_id", "record_index") + quality.RAW_COLUMNS
