"""Cleaning of raw contract rows into one typed, validated row per contract.

Order matters and is kept: rename, keep one row per contract, then parse and
validate.  A contract whose kept row is invalid is dropped even when another of
its team rows would have been valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.contracts import (
    AMOUNTS,
    AWARDED,
    CLEAN_COLUMNS,
    DEDUP_ORDER,
    KEY,
    OUTSTANDING,
    PAID,
    RAW_COLUMNS,
    REMAINING,
    RENAMES,
)
from sluice.functions.parsing import flag_exact, flag_positive, parse_amount, parse_date

# Raw dedup order: the team member's role first, so the prime contractor's row wins.
RAW_DEDUP_ORDER = ("project_team_constituent",) + tuple(
    c for c in RAW_COLUMNS if c not in ("contract_no", "project_team_constituent")
) + ("landed_at",)


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """Rename feed columns to their clean names, keeping every other column."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def least_row(columns: Sequence[str], key: str, order: Sequence[str]) -> Column:
    """Aggregate: the least row of a group under ``order`` (ascending, NULLs last), as a struct.

    Each order column contributes an is-NULL flag ahead of its value, which puts
    NULLs last; the remaining columns ride along.
    """
    order = [c for c in order if c != key]
    rest = [c for c in columns if c != key and c not in order]
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    fields += [F.col(c).alias(c) for c in rest]
    return F.min(F.struct(*fields))


def keep_least_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the least row under ``order`` (ascending, NULLs last).

    Expressed as ``min`` of a struct so Spark combines map-side before the
    shuffle: a key holding a third of all rows is reduced to one row per map
    partition, never gathered into one task.  Each order column contributes an
    is-NULL flag ahead of its value, which puts NULLs last.  Text compares by
    code point (Spark compares UTF-8 bytes).
    """
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(least_row(df.columns, key, order).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def dedup_raw(raw: DataFrame) -> DataFrame:
    """Keep one raw row per contract_no, preferring the prime contractor row; nothing parsed."""
    return keep_least_per_key(raw, "contract_no", RAW_DEDUP_ORDER)


def parse_contract_fields(df: DataFrame) -> DataFrame:
    """Amounts to doubles in place; start_date and end_date added; text originals kept."""
    return df.withColumns({c: parse_amount(F.col(c)) for c in AMOUNTS}).withColumns(
        {"start_date": parse_date(F.col("term_start_date")), "end_date": parse_date(F.col("term_end_date"))}
    )


def add_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "start_day": F.dayofmonth("start_date"),
            "start_month": F.month("start_date"),
            "start_year": F.year("start_date"),
            "end_day": F.dayofmonth("end_date"),
            "end_month": F.month("end_date"),
            "end_year": F.year("end_date"),
        }
    )


def add_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "is_sole_source": flag_exact(F.col("sole_source_flg")),
            "is_non_profit": flag_exact(F.col("non_profit")),
            "has_outstanding_orders": flag_positive(F.col(OUTSTANDING)),
        }
    )


def both_dates(df: DataFrame) -> Column:
    return F.col("start_date").isNotNull() & F.col("end_date").isNotNull()


def amount_parsed(c: str) -> Column:
    return F.col(c).isNotNull()


def amount_non_negative(c: str) -> Column:
    """Parsed, not NaN and at least zero (Spark orders NaN above every number)."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0)


def all_non_negative() -> Column:
    cond = F.lit(True)
    for c in AMOUNTS:
        cond = cond & amount_non_negative(c)
    return cond


def paid_within_award() -> Column:
    return F.col(PAID) <= F.col(AWARDED)


def remaining_within_award() -> Column:
    return F.col(REMAINING) <= F.col(AWARDED)


def sum_within_award(tolerance: float = 0.0) -> Column:
    """Paid plus remaining at most the award, compared in double arithmetic."""
    return (F.col(PAID) + F.col(REMAINING)) <= (F.col(AWARDED) + F.lit(tolerance))


def consistent_amounts(tolerance: float = 0.0) -> Column:
    return paid_within_award() & remaining_within_award() & sum_within_award(tolerance)


def deduplicated_contracts(raw: DataFrame) -> DataFrame:
    """Raw rows renamed and reduced to one row per contract_number, before any validation."""
    renamed = rename_columns(raw.select(*RAW_COLUMNS))
    return keep_least_per_key(renamed, KEY, DEDUP_ORDER)


def validate_contracts(kept: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Parse and validate the kept row of each contract (renamed raw columns) into clean rows."""
    parsed = parse_contract_fields(kept)
    dated = add_date_parts(parsed).filter(both_dates(parsed))
    flagged = add_flags(dated)
    valid = flagged.filter(all_non_negative()).filter(consistent_amounts(tolerance))
    return valid.select(*CLEAN_COLUMNS)


def clean_contracts(raw: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """One typed, validated row per contract with date parts and 0/1 flags (30 columns)."""
    return validate_contracts(deduplicated_contracts(raw), tolerance)


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning step and rows each step dropped.

    Two aggregates (raw rows, and the four later steps as conditional counts over
    the deduplicated rows) give five rows; ``dropped`` is the difference to the
    previous step over those five rows.
    """
    parsed = parse_contract_fields(deduplicated_contracts(raw))
    dated = both_dates(parsed)
    non_neg = dated & all_non_negative()
    consistent = non_neg & consistent_amounts()
    later = [
        (2, "dedup_and_key", F.count(F.lit(1))),
        (3, "both_dates", F.count_if(dated)),
        (4, "non_negative", F.count_if(non_neg)),
        (5, "consistent", F.count_if(consistent)),
    ]
    steps = parsed.agg(*[agg.alias(name) for _, name, agg in later]).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("step_name"), F.col(name).alias("rows"))
                    for no, name, _ in later
                ]
            )
        )
    )
    first = raw.agg(F.lit(1).alias("step_no"), F.lit("raw").alias("step_name"), F.count(F.lit(1)).alias("rows"))
    by_step = Window.orderBy("step_no")  # five rows
    return (
        first.unionByName(steps)
        .withColumn("dropped", F.coalesce(F.lag("rows").over(by_step) - F.col("rows"), F.lit(0)))
        .select(
            F.col("step_no").cast("int"),
            "step_name",
            F.col("rows").cast("bigint"),
            F.col("dropped").cast("bigint"),
        )
    )


# Rejection reasons, in the order the rules are checked.
REJECT_REASONS = (
    "start_date",
    "end_date",
    "amount_parse",
    "amount_negative",
    "paid_over_award",
    "remaining_over_award",
    "sum_over_award",
)


def quarantine_rejects(raw: DataFrame) -> DataFrame:
    """Rows cleaning drops, each with the first rule it broke.

    Rows without a contract number are rejected once per raw row as 'missing_key';
    of the rest only the row kept per contract is judged.
    """
    text_cols = ["term_start_date", "term_end_date", "agreed_amt", "consumed_amt", "pmt_amt", "remaining_amt"]
    missing = raw.filter(F.col("contract_no").isNull()).select(
        "contract_no", F.lit("missing_key").alias("reason"), *text_cols
    )
    kept = dedup_raw(raw.select(*RAW_COLUMNS, "landed_at")) if "landed_at" in raw.columns else keep_least_per_key(
        raw.select(*RAW_COLUMNS), "contract_no", RAW_DEDUP_ORDER[:-1]
    )
    amounts = {RENAMES[r]: parse_amount(F.col(r)) for r in ("agreed_amt", "consumed_amt", "pmt_amt", "remaining_amt")}
    judged = kept.withColumns(amounts).withColumns(
        {"start_date": parse_date(F.col("term_start_date")), "end_date": parse_date(F.col("term_end_date"))}
    )
    any_unparsed = F.lit(False)
    for c in AMOUNTS:
        any_unparsed = any_unparsed | ~amount_parsed(c)
    reason = (
        F.when(F.col("start_date").isNull(), "start_date")
        .when(F.col("end_date").isNull(), "end_date")
        .when(any_unparsed, "amount_parse")
        .when(~all_non_negative(), "amount_negative")
        .when(~paid_within_award(), "paid_over_award")
        .when(~remaining_within_award(), "remaining_over_award")
        .when(~sum_within_award(), "sum_over_award")
    )
    rejected = judged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return missing.unionByName(rejected.select("contract_no", "reason", *text_cols))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names), used by the tests.
# ---------------------------------------------------------------------------

_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"
_DATE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?'"


def _sql_amount(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, {_DECIMAL}) THEN CAST({c} AS DOUBLE) "
        f"WHEN {c} = 'NaN' THEN CAST('NaN' AS DOUBLE) END"
    )


def _sql_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DATE}) THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"


# One raw row per contract_no: least by team role, then every other raw column, NULLs last.
DEDUP_BY_KEY_CTE = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY contract_no
      ORDER BY project_team_constituent NULLS LAST, contract_title NULLS LAST, term_start_date NULLS LAST,
               term_end_date NULLS LAST, contract_type NULLS LAST, purchasing_authority NULLS LAST,
               department_code NULLS LAST, department NULLS LAST, prime_contractor NULLS LAST,
               project_team_supplier NULLS LAST, project_team_lbe_status NULLS LAST, scope_of_work NULLS LAST,
               agreed_amt NULLS LAST, consumed_amt NULLS LAST, pmt_amt NULLS LAST, remaining_amt NULLS LAST,
               non_profit NULLS LAST, sole_source_flg NULLS LAST, landed_at NULLS LAST) AS rn
    FROM contract_records WHERE contract_no IS NOT NULL)
  WHERE rn = 1
)"""

PARSED_CONTRACTS_CTE = f"""
parsed AS (
  SELECT contract_no AS contract_number, contract_title, term_start_date, term_end_date, contract_type,
         purchasing_authority, department_code, department,
         prime_contractor AS supplier_name_prime_contractor, project_team_supplier AS supplier_name,
         project_team_lbe_status, project_team_constituent AS supplier_type, scope_of_work,
         {_sql_amount('agreed_amt')} AS contract_awarded_amount,
         {_sql_amount('consumed_amt')} AS purchase_orders_outstanding,
         {_sql_amount('pmt_amt')} AS payments_made,
         {_sql_amount('remaining_amt')} AS remaining_contract_award_amount,
         non_profit, sole_source_flg,
         {_sql_date('term_start_date')} AS start_date,
         {_sql_date('term_end_date')} AS end_date
  FROM kept
)"""

_NON_NEGATIVE_SQL = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 0" for c in AMOUNTS
)

CLEAN_CONTRACTS_CTE = (
    "WITH"
    + DEDUP_BY_KEY_CTE
    + ","
    + PARSED_CONTRACTS_CTE
    + f""",
clean_contracts AS (
  SELECT *,
         CAST(day(start_date) AS INTEGER) AS start_day, CAST(month(start_date) AS INTEGER) AS start_month,
         CAST(year(start_date) AS INTEGER) AS start_year, CAST(day(end_date) AS INTEGER) AS end_day,
         CAST(month(end_date) AS INTEGER) AS end_month, CAST(year(end_date) AS INTEGER) AS end_year,
         CASE WHEN sole_source_flg = 'X' THEN 1 ELSE 0 END AS is_sole_source,
         CASE WHEN non_profit = 'X' THEN 1 ELSE 0 END AS is_non_profit,
         CASE WHEN purchase_orders_outstanding > 0 THEN 1 ELSE 0 END AS has_outstanding_orders
  FROM parsed
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND {_NON_NEGATIVE_SQL}
    AND payments_made <= contract_awarded_amount
    AND remaining_contract_award_amount <= contract_awarded_amount
    AND payments_made + remaining_contract_award_amount <= contract_awarded_amount
)
"""
)

CLEAN_CONTRACTS_SQL = CLEAN_CONTRACTS_CTE + "SELECT * FROM clean_contracts"

DEDUP_BY_KEY_SQL = (
    "WITH"
    + DEDUP_BY_KEY_CTE
    + """
SELECT contract_no, project_team_constituent, project_team_supplier, agreed_amt, pmt_amt, remaining_amt, landed_at
FROM kept"""
)

RAW_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM contract_records"

CLEANING_FUNNEL_SQL = (
    "WITH"
    + DEDUP_BY_KEY_CTE
    + ","
    + PARSED_CONTRACTS_CTE
    + f""",
counts AS (
  SELECT 1 AS step_no, 'raw' AS step_name, (SELECT count(*) FROM contract_records) AS rows
  UNION ALL SELECT 2, 'dedup_and_key', count(*) FROM parsed
  UNION ALL SELECT 3, 'both_dates', count(*) FROM parsed WHERE start_date IS NOT NULL AND end_date IS NOT NULL
  UNION ALL SELECT 4, 'non_negative', count(*) FROM parsed
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND {_NON_NEGATIVE_SQL}
  UNION ALL SELECT 5, 'consistent', count(*) FROM parsed
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND {_NON_NEGATIVE_SQL}
      AND payments_made <= contract_awarded_amount
      AND remaining_contract_award_amount <= contract_awarded_amount
      AND payments_made + remaining_contract_award_amount <= contract_awarded_amount
)
SELECT CAST(step_no AS INTEGER) AS step_no, step_name, CAST(rows AS BIGINT) AS rows,
       CAST(coalesce(lag(rows) OVER (ORDER BY step_no) - rows, 0) AS BIGINT) AS dropped
FROM counts"""
)

QUARANTINE_REJECTS_SQL = (
    "WITH"
    + DEDUP_BY_KEY_CTE
    + f""",
judged AS (
  SELECT *, {_sql_date('term_start_date')} AS sd, {_sql_date('term_end_date')} AS ed,
         {_sql_amount('agreed_amt')} AS aw, {_sql_amount('consumed_amt')} AS po,
         {_sql_amount('pmt_amt')} AS pm, {_sql_amount('remaining_amt')} AS rm
  FROM kept
),
reasons AS (
  SELECT *, CASE
    WHEN sd IS NULL THEN 'start_date'
    WHEN ed IS NULL THEN 'end_date'
    WHEN aw IS NULL OR po IS NULL OR pm IS NULL OR rm IS NULL THEN 'amount_parse'
    WHEN isnan(aw) OR isnan(po) OR isnan(pm) OR isnan(rm) OR aw < 0 OR po < 0 OR pm < 0 OR rm < 0
      THEN 'amount_negative'
    WHEN NOT pm <= aw THEN 'paid_over_award'
    WHEN NOT rm <= aw THEN 'remaining_over_award'
    WHEN NOT pm + rm <= aw THEN 'sum_over_award'
  END AS reason
  FROM judged
)
SELECT contract_no, 'missing_key' AS reason, term_start_date, term_end_date, agreed_amt, consumed_amt, pmt_amt, remaining_amt
FROM contract_records WHERE contract_no IS NULL
UNION ALL
SELECT contract_no, reason, term_start_date, term_end_date, agreed_amt, consumed_amt, pmt_amt, remaining_amt
FROM reasons WHERE reason IS NOT NULL"""
)

PREVIEW_ROWS_SQL = (
    CLEAN_CONTRACTS_CTE
    + """SELECT contract_number, contract_title, start_date, end_date, contract_awarded_amount, is_non_profit
FROM clean_contracts ORDER BY contract_number LIMIT 5"""
)
