"""Declarative data-quality checks evaluated as Spark aggregates.

A check turns a table into one result row (table_name, check_name, column_name,
value, status) with status 'pass', 'warn' or 'fail'.  Row-level checks of one
table are fused into a single aggregation pass; schema checks read only the
table's schema.  A gate runs a set of checks and raises when any fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sluice.contracts import AMOUNTS, CLEAN_COLUMNS, DATE_PARTS, FLAGS, KEY, RAW_COLUMNS
from sluice.functions.parsing import ISO_DATE_TEXT

RESULT_SCHEMA = "table_name string, check_name string, column_name string, value double, status string"

Status = Callable[[Column], Column]


def fail_above(limit: float = 0.0) -> Status:
    return lambda v: F.when(v > limit, "fail").otherwise("pass")


def fail_at_or_above(limit: float) -> Status:
    return lambda v: F.when(v >= limit, "fail").otherwise("pass")


def below(minimum: float, level: str) -> Status:
    return lambda v: F.when(v < minimum, level).otherwise("pass")


@dataclass(frozen=True)
class Check:
    """One row-level check: an aggregate metric of the table and its status rule."""

    check_name: str
    column_name: str
    metric: Column
    status: Status


def row_count(minimum: int, level: str = "fail") -> Check:
    return Check("row_count", "*", F.count(F.lit(1)), below(minimum, level))


def missing_count(column: str) -> Check:
    return Check("missing_count", column, F.count_if(F.col(column).isNull()), fail_above(0))


def invalid_percent(column: str, pattern: str = ISO_DATE_TEXT, max_percent: float = 20.0) -> Check:
    """Percent of all rows whose non-NULL value, as text, does not match ``pattern``.

    A date's text form is yyyy-MM-dd with a four-digit year.
    """
    c = F.col(column)
    text = F.date_format(c, "yyyy-MM-dd") if column.endswith("_date") else c.cast("string")
    bad = F.count_if(c.isNotNull() & ~text.rlike(pattern))
    return Check("invalid_percent", column, F.try_divide(bad * F.lit(100.0), F.count(F.lit(1))), fail_at_or_above(max_percent))


def invalid_values(column: str, allowed: Sequence) -> Check:
    c = F.col(column)
    return Check("invalid_count", column, F.count_if(c.isNotNull() & ~c.isin(*allowed)), fail_above(0))


def invalid_range(column: str, minimum: float | None = None, maximum: float | None = None) -> Check:
    """Non-NULL values outside [minimum, maximum]; NaN counts as outside."""
    c = F.col(column).cast("double")
    outside = F.isnan(c)
    if minimum is not None:
        outside = outside | (c < minimum)
    if maximum is not None:
        outside = outside | (c > maximum)
    return Check("invalid_count", column, F.count_if(c.isNotNull() & outside), fail_above(0))


def custom_count(name: str, predicate: Column) -> Check:
    """Rows matching a predicate (rows where it is NULL do not count); fails above zero."""
    return Check(name, "*", F.count_if(F.coalesce(predicate, F.lit(False))), fail_above(0))


def _metrics(checks: Sequence[Check]) -> list[Column]:
    return [c.metric.cast("double").alias(f"m{i}") for i, c in enumerate(checks)]


def _result_rows(metrics: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c.check_name).alias("check_name"),
            F.lit(c.column_name).alias("column_name"),
            F.col(f"m{i}").alias("value"),
            c.status(F.col(f"m{i}")).alias("status"),
        )
        for i, c in enumerate(checks)
    ]
    return metrics.select(F.inline(F.array(*rows)))


def evaluate(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """All row-level checks of one table in one aggregation pass, as result rows."""
    if not checks:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return _result_rows(df.agg(*_metrics(checks)), table_name, checks)


def evaluate_while(df: DataFrame, table_name: str, checks: Sequence[Check], write: Callable[[DataFrame], object]) -> DataFrame:
    """The result rows of ``evaluate``, collected while ``write`` stores ``df``: no pass of their own.

    ``write`` must store the rows as they come.  A shuffle in between could run a task
    twice and count its rows twice.
    """
    seen = Observation()
    write(df.observe(seen, *_metrics(checks)))
    found = seen.get
    schema = ", ".join(f"m{i} double" for i in range(len(checks)))
    return _result_rows(df.sparkSession.createDataFrame([tuple(found[f"m{i}"] for i in range(len(checks)))], schema), table_name, checks)


def duplicate_count(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Distinct non-NULL values seen on more than one row (partial counts combine map-side)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    value = F.count_if(F.col("n") > 1).cast("double")
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit("duplicate_count").alias("check_name"),
        F.lit(column).alias("column_name"),
        value.alias("value"),
        fail_above(0)(value).alias("status"),
    )


def required_columns(spark: SparkSession, df: DataFrame, table_name: str, required: Iterable[str]) -> DataFrame:
    """One row per required name: 0/pass when a column of exactly that name exists, else 1/fail."""
    present = set(df.columns)
    rows = [(table_name, "required_column", c, 0.0 if c in present else 1.0, "pass" if c in present else "fail") for c in required]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def column_types(spark: SparkSession, df: DataFrame, table_name: str, expected: Mapping[str, str]) -> DataFrame:
    """0/pass for the expected type, 1/fail for another type, NULL/fail when absent."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for c, t in expected.items():
        if c not in types:
            rows.append((table_name, "column_type", c, None, "fail"))
        elif types[c] == t:
            rows.append((table_name, "column_type", c, 0.0, "pass"))
        else:
            rows.append((table_name, "column_type", c, 1.0, "fail"))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


# ---------------------------------------------------------------------------
# The contract tables' check sets.
# ---------------------------------------------------------------------------

RAW_TABLE = "contract_records"
CLEAN_TABLE = "clean_contracts"

RAW_TYPES = {c: "string" for c in RAW_COLUMNS}
# sole_source_flg is not part of the staging schema check.
CLEAN_REQUIRED = tuple(c for c in CLEAN_COLUMNS if c != "sole_source_flg")
CLEAN_TYPES = {
    c: ("double" if c in AMOUNTS else "date" if c in ("start_date", "end_date") else "int" if c in DATE_PARTS + FLAGS else "string")
    for c in CLEAN_REQUIRED
}


def staging_row_checks(columns: Sequence[str], staging_min_rows: int = 100) -> list[Check]:
    """The row-level staging checks whose columns are present."""
    have = set(columns)
    checks = [row_count(staging_min_rows, "warn")]
    if KEY in have:
        checks.append(missing_count(KEY))
    checks += [invalid_percent(c) for c in ("start_date", "end_date") if c in have]
    checks += [invalid_values(c, (0, 1)) for c in ("has_outstanding_orders", "is_sole_source") if c in have]
    checks += [invalid_range(c, 1, 12) for c in ("start_month", "end_month") if c in have]
    checks += [invalid_range(c, 0, None) for c in AMOUNTS if c in have]
    if {"payments_made", "remaining_contract_award_amount", "contract_awarded_amount"} <= have:
        checks.append(
            custom_count(
                "exceeds_limit",
                (F.col("payments_made") + F.col("remaining_contract_award_amount")) > F.col("contract_awarded_amount"),
            )
        )
    if {"start_date", "end_date"} <= have:
        checks.append(custom_count("exceeds_date", F.col("start_date") > F.col("end_date")))
    return checks


def raw_checks(raw: DataFrame, raw_min_rows: int = 10_000) -> DataFrame:
    """Raw gate rows: volume, the 19 required columns, and that they are text."""
    spark = raw.sparkSession
    return (
        evaluate(raw, RAW_TABLE, [row_count(raw_min_rows, "fail")])
        .unionByName(required_columns(spark, raw, RAW_TABLE, RAW_COLUMNS))
        .unionByName(column_types(spark, raw, RAW_TABLE, RAW_TYPES))
    )


def staging_checks(clean: DataFrame, staging_min_rows: int = 100, of_rows: DataFrame | None = None) -> DataFrame:
    """The sixteen staging checks on clean contract rows; ``of_rows`` are results of the row checks, if they exist already."""
    spark = clean.sparkSession
    out = evaluate(clean, CLEAN_TABLE, staging_row_checks(clean.columns, staging_min_rows)) if of_rows is None else of_rows
    if KEY in clean.columns:
        out = out.unionByName(duplicate_count(clean, CLEAN_TABLE, KEY))
    return out.unionByName(required_columns(spark, clean, CLEAN_TABLE, CLEAN_REQUIRED)).unionByName(
        column_types(spark, clean, CLEAN_TABLE, CLEAN_TYPES)
    )


class GateFailed(RuntimeError):
    """A quality gate found a failing check; ``results`` holds every check row."""

    def __init__(self, gate: str, results: DataFrame, failures: list):
        self.gate = gate
        self.results = results
        self.failures = failures
        names = ", ".join(f"{r.check_name}({r.column_name})={r.value}" for r in failures[:10])
        super().__init__(f"{gate} quality gate failed: {names}")


def gate_failures(results: DataFrame, strict: bool = False) -> list:
    """Failing rows of a gate (warnings too when strict); only check rows reach the driver."""
    levels = ["fail", "warn"] if strict else ["fail"]
    return results.filter(F.col("status").isin(*levels)).collect()


def enforce(gate: str, results: DataFrame, strict: bool = False) -> DataFrame:
    """Return the gate's rows, or raise GateFailed carrying them when a check fails."""
    failures = gate_failures(results, strict)
    if failures:
        raise GateFailed(gate, results, failures)
    return results


def check_freshness(raw: DataFrame, runs: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Per landing run: the newest row landed by its end, that row's age, and whether it is too old.

    Moments are reduced to distinct ones, then to the last of each day; a run looks up its own
    day's moments and the last of all earlier days.
    """
    runs = runs.distinct().select("run_id", F.coalesce("finished_at", "started_at").alias("checked_at")).withColumn("day", F.to_date("checked_at"))
    landed = raw.filter("landed_at is not null").select("landed_at").distinct().withColumn("day", F.to_date("landed_at"))
    same_day = runs.join(landed, "day").filter("landed_at <= checked_at").groupBy("run_id").agg(F.max("landed_at").alias("today"))
    last = landed.groupBy("day").agg(F.max("landed_at").alias("last"))
    # One row per calendar day, so one task suffices at any size.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.select("day").distinct().join(last, "day", "full").select("day", F.max("last").over(earlier).alias("before"))
    newest = F.coalesce("today", "before")
    age = (F.unix_micros("checked_at") - F.unix_micros(newest)) / 3.6e9
    return runs.join(days, "day", "left").join(same_day, "run_id", "left").select(
        "run_id", "checked_at", newest.alias("newest_landed_at"), age.alias("age_hours"), F.when(age <= max_hours, "pass").otherwise("fail").alias("status")
    )


CHECK_FRESHNESS_SQL = """
SELECT run_id, checked_at, landed_at AS newest_landed_at, (epoch_us(checked_at) - epoch_us(landed_at)) / 3.6e9 AS age_hours,
       CASE WHEN epoch_us(checked_at) - epoch_us(landed_at) <= 24 * 3.6e9 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT DISTINCT run_id, coalesce(finished_at, started_at) AS checked_at FROM landing_runs) r
ASOF LEFT JOIN (SELECT DISTINCT landed_at FROM contract_records WHERE landed_at IS NOT NULL) c ON r.checked_at >= c.landed_at"""
