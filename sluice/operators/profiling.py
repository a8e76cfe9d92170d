"""Descriptive profiles of the clean contracts: top-k values, flag counts, volume over
time and the correlation matrix, plus one job that computes all nine charts' data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.contracts import KEY, NUMERIC_COLUMNS, RAW_COLUMNS
from sluice.operators.cleaning import CLEAN_CONTRACTS_CTE
from sluice.operators.comoments import comoments


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL values of a column (ties by value, code point order).

    Partial counts are combined map-side, and the limit runs as a per-partition
    top-k (TakeOrderedAndProject), so no task ever holds all distinct values.
    """
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc(column))
        .limit(k)
    )


def count_by_flag(df: DataFrame, flag: str, yes_label: str, no_label: str) -> DataFrame:
    """Rows per non-NULL flag value, labelled ``yes_label`` for 1 and ``no_label`` otherwise."""
    return (
        df.filter(F.col(flag).isNotNull())
        .groupBy(flag)
        .agg(F.count(F.lit(1)).alias("contracts"))
        .select(F.when(F.col(flag) == 1, yes_label).otherwise(no_label).alias("label"), "contracts")
    )


# Labels of the three flag charts: (flag, label for 1, label for anything else).
FLAG_CHARTS = {
    "contracts_by_source_type": ("is_sole_source", "Sole Source", "Not Sole Source"),
    "contracts_by_profit_status": ("is_non_profit", "Non Profit", "Profit"),
    "contracts_by_outstanding": ("has_outstanding_orders", "Has Outstanding Orders", "No Outstanding Orders"),
}

# Top-k charts: chart name -> profiled column.
TOP_CHARTS = {
    "top_contract_types": "contract_type",
    "top_purchasing_authorities": "purchasing_authority",
    "top_departments": "department",
    "top_prime_suppliers": "supplier_name_prime_contractor",
}


def contracts_over_time(df: DataFrame, date_col: str = "start_date", key: str = KEY) -> DataFrame:
    """Contracts (non-NULL keys) per start date, in date order; gaps are not filled."""
    return df.groupBy(date_col).agg(F.count(key).alias("contracts")).orderBy(date_col)


def spend_by_department(clean: DataFrame) -> DataFrame:
    """Awarded, paid and outstanding money by department and start year, with subtotals and a total."""
    level = F.element_at(F.array(*map(F.lit, ("department_year", "department", "year", "total"))), (F.grouping_id() + 1).cast("int"))
    sums = {"awarded": "contract_awarded_amount", "paid": "payments_made", "outstanding": "purchase_orders_outstanding"}
    found = clean.cube("department_code", "start_year").agg(
        level.alias("level"), F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double")).alias(name) for name, c in sums.items()]
    )
    return found.select("level", "department_code", "start_year", "n", *sums, F.try_divide("paid", "awarded").alias("paid_share"))


def profile_raw_columns(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Gaps, distinct values, text lengths and the most common value of each text column.

    Rows are first counted per distinct value, so a value that most rows share costs no more than any other.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = raw.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    some, length = F.col("value").isNotNull(), F.length("value")
    top = F.min(F.when(some, F.struct((-F.col("n")).alias("n"), "value")))
    profile = values.groupBy("column_name").agg(
        F.sum(F.when(~some, F.col("n"))).alias("n_null"), F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("n_blank"),
        F.count("value").alias("n_distinct"), F.min(length).alias("min_length"), F.max(length).alias("max_length"), top.alias("top"),
    )
    every = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")

    def counted(name: str, value: Column | str) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long").alias(name)

    return every.join(profile, "column_name", "left").select(
        "column_name", *[counted(c, c) for c in ("n_null", "n_blank", "n_distinct")], "min_length", "max_length",
        F.col("top.value").alias("top_value"), counted("top_count", -F.col("top.n")),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, group: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (diagonal included).

    Computed from the co-moments of all pairs, which take one pass and one small matrix
    per partition.  Missing values are left out pair by pair.  A pair is NULL for fewer
    than two rows or a constant column, the diagonal is exactly 1, and the matrix is
    symmetric and within [-1, 1].
    """
    def constant(side: str) -> Column:
        """No spread but what rounding leaves of equal values."""
        return F.coalesce(F.col(f"s{side}{side}") <= F.col("n") * F.pow(1e-13 * F.col(f"mean_{side}"), F.lit(2)), F.lit(True))

    spread = F.sqrt("saa") * F.sqrt("sbb")
    r = F.when(constant("a") | constant("b"), None).when(F.col("col_a") == F.col("col_b"), 1.0)
    r = r.otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide("sab", spread))))
    return comoments(df, columns, group).select(*group, "col_a", "col_b", r.cast("double").alias("corr"))


def preview_rows(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """The n rows with the smallest key: a small sample that repeats run after run."""
    return df.orderBy(key).limit(n)


def profile_contracts(clean: DataFrame, k: int = 10) -> DataFrame:
    """The data behind all nine profile charts in one long table (chart, label, label2, value).

    Every count chart comes from one unpivot and one aggregation, so the clean
    table is scanned once for them; top-k charts are cut per chart with a
    row_number window that Spark limits per partition before the shuffle.  The
    correlation matrix is a second aggregate of the same clean rows.
    """
    dims: list[Column] = []
    for chart, col in TOP_CHARTS.items():
        dims.append(F.struct(F.lit(chart).alias("chart"), F.col(col).cast("string").alias("label"), F.lit(1).alias("w")))
    dims.append(
        F.struct(
            F.lit("contracts_over_time").alias("chart"),
            F.date_format("start_date", "yyyy-MM-dd").alias("label"),
            F.when(F.col(KEY).isNotNull(), 1).otherwise(0).alias("w"),
        )
    )
    for chart, (flag, yes, no) in FLAG_CHARTS.items():
        dims.append(
            F.struct(
                F.lit(chart).alias("chart"),
                F.when(F.col(flag).isNull(), None).when(F.col(flag) == 1, yes).otherwise(no).alias("label"),
                F.lit(1).alias("w"),
            )
        )
    long = clean.select(F.inline(F.array(*dims)))
    # Over time keeps a date even when only NULL keys started on it; other charts drop NULL labels.
    counts = (
        long.filter(F.col("label").isNotNull())
        .groupBy("chart", "label")
        .agg(F.sum("w").cast("double").alias("value"))
    )
    top = (
        counts.filter(F.col("chart").isin(*TOP_CHARTS))
        .withColumn("rn", F.row_number().over(Window.partitionBy("chart").orderBy(F.desc("value"), F.asc("label"))))
        .filter(F.col("rn") <= k)
    )
    charts = (
        top.drop("rn")
        .unionByName(counts.filter(~F.col("chart").isin(*TOP_CHARTS)))
        .select("chart", "label", F.lit("").alias("label2"), "value")
    )
    corr = correlation_matrix(clean).select(
        F.lit("correlation_matrix").alias("chart"),
        F.col("col_a").alias("label"),
        F.col("col_b").alias("label2"),
        F.col("corr").alias("value"),
    )
    return charts.unionByName(corr)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the clean contracts CTE, used by the tests.
# ---------------------------------------------------------------------------


def top_values_sql(column: str, k: int = 10) -> str:
    return CLEAN_CONTRACTS_CTE + (
        f"SELECT {column}, count(*) AS total FROM clean_contracts WHERE {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY total DESC, {column} LIMIT {k}"
    )


def count_by_flag_sql(chart: str) -> str:
    flag, yes, no = FLAG_CHARTS[chart]
    return CLEAN_CONTRACTS_CTE + (
        f"SELECT CASE WHEN {flag} = 1 THEN '{yes}' ELSE '{no}' END AS label, count(*) AS contracts "
        f"FROM clean_contracts WHERE {flag} IS NOT NULL GROUP BY {flag}"
    )


def _corr_sql_cells(columns: Sequence[str]) -> str:
    parts = []
    for a in columns:
        for b in columns:
            if a == b:
                expr = f"CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
            else:
                x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
                den = f"regr_sxx({y}, {x}) * regr_syy({y}, {x})"
                expr = f"CASE WHEN {den} > 0 THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt({den}))) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({expr} AS DOUBLE) AS corr FROM clean_contracts")
    return "\nUNION ALL ".join(parts)


def _sql_constants():
    over_time = (
        "SELECT start_date, count(contract_number) AS contracts FROM clean_contracts "
        "GROUP BY start_date ORDER BY start_date"
    )
    corr = _corr_sql_cells(NUMERIC_COLUMNS)
    top_parts = [
        f"SELECT '{chart}' AS chart, label, '' AS label2, CAST(total AS DOUBLE) AS value FROM ("
        f"SELECT {col} AS label, count(*) AS total FROM clean_contracts WHERE {col} IS NOT NULL "
        f"GROUP BY {col} ORDER BY total DESC, {col} LIMIT 10)"
        for chart, col in TOP_CHARTS.items()
    ]
    flag_parts = [
        f"SELECT '{chart}', CASE WHEN {flag} = 1 THEN '{yes}' ELSE '{no}' END, '', CAST(count(*) AS DOUBLE) "
        f"FROM clean_contracts WHERE {flag} IS NOT NULL GROUP BY {flag}"
        for chart, (flag, yes, no) in FLAG_CHARTS.items()
    ]
    profile = (
        CLEAN_CONTRACTS_CTE
        + "\nUNION ALL ".join(
            top_parts
            + [
                "SELECT 'contracts_over_time', strftime(start_date, '%Y-%m-%d'), '', "
                "CAST(count(contract_number) AS DOUBLE) FROM clean_contracts GROUP BY start_date"
            ]
            + flag_parts
            + [f"SELECT 'correlation_matrix', col_a, col_b, corr FROM ({corr})"]
        )
    )
    return CLEAN_CONTRACTS_CTE + over_time, CLEAN_CONTRACTS_CTE + corr, profile


CONTRACTS_OVER_TIME_SQL, CORRELATION_MATRIX_SQL, PROFILE_CONTRACTS_SQL = _sql_constants()
TOP_CONTRACT_TYPES_SQL = top_values_sql("contract_type")
TOP_PURCHASING_AUTHORITIES_SQL = top_values_sql("purchasing_authority")
TOP_DEPARTMENTS_SQL = top_values_sql("department")
TOP_PRIME_SUPPLIERS_SQL = top_values_sql("supplier_name_prime_contractor")
CONTRACTS_BY_SOURCE_TYPE_SQL = count_by_flag_sql("contracts_by_source_type")
CONTRACTS_BY_PROFIT_STATUS_SQL = count_by_flag_sql("contracts_by_profit_status")
CONTRACTS_BY_OUTSTANDING_SQL = count_by_flag_sql("contracts_by_outstanding")

SPEND_BY_DEPARTMENT_SQL = CLEAN_CONTRACTS_CTE + """
SELECT ['department_year', 'department', 'year', 'total'][1 + grouping(department_code, start_year)] AS level,
       department_code, start_year, count(*) AS n, sum(CAST(contract_awarded_amount AS DOUBLE)) AS awarded,
       sum(CAST(payments_made AS DOUBLE)) AS paid, sum(CAST(purchase_orders_outstanding AS DOUBLE)) AS outstanding,
       sum(CAST(payments_made AS DOUBLE)) / nullif(sum(CAST(contract_awarded_amount AS DOUBLE)), 0) AS paid_share
FROM clean_contracts GROUP BY CUBE (department_code, start_year) HAVING count(*) > 0"""

PROFILE_RAW_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, count(*) FILTER (WHERE trim({c}, ' ') = '') AS n_blank,
       count(DISTINCT {c}) AS n_distinct, min(length({c})) AS min_length, max(length({c})) AS max_length,
       (SELECT {c} FROM contract_records WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM contract_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0) AS top_count
FROM contract_records"""
    for c in RAW_COLUMNS
)
