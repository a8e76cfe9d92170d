import pytest

from sluice.operators import profiling
from sluice.plans import profile as jobs

from tabletest import assert_same_rows

CASES = [
    ("top_contract_types", jobs.run_top_contract_types, profiling.TOP_CONTRACT_TYPES_SQL),
    ("top_purchasing_authorities", jobs.run_top_purchasing_authorities, profiling.TOP_PURCHASING_AUTHORITIES_SQL),
    ("top_departments", jobs.run_top_departments, profiling.TOP_DEPARTMENTS_SQL),
    ("top_prime_suppliers", jobs.run_top_prime_suppliers, profiling.TOP_PRIME_SUPPLIERS_SQL),
    ("contracts_by_source_type", jobs.run_contracts_by_source_type, profiling.CONTRACTS_BY_SOURCE_TYPE_SQL),
    ("contracts_by_profit_status", jobs.run_contracts_by_profit_status, profiling.CONTRACTS_BY_PROFIT_STATUS_SQL),
    ("contracts_by_outstanding", jobs.run_contracts_by_outstanding, profiling.CONTRACTS_BY_OUTSTANDING_SQL),
    ("contracts_over_time", jobs.run_contracts_over_time, profiling.CONTRACTS_OVER_TIME_SQL),
    ("correlation_matrix", jobs.run_correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    ("spend_by_department", jobs.run_spend_by_department, profiling.SPEND_BY_DEPARTMENT_SQL),
    ("profile_raw_columns", jobs.run_profile_raw_columns, profiling.PROFILE_RAW_COLUMNS_SQL),
    ("profile_contracts", jobs.run_profile_contracts, profiling.PROFILE_CONTRACTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_queries_match_sql(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_top_values_ties_and_k(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("B",)], "v string")
    got = [tuple(r) for r in profiling.top_values(df, "v", 3).collect()]
    assert got == [("c", 2), ("B", 1), ("a", 1)]


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (1.0, 3.0, 4.0), (1.0, 5.0, 1.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None
    assert got[("b", "b")] == 1.0
    assert got[("b", "c")] == got[("c", "b")]
    assert -1.0 <= got[("b", "c")] < -0.9
