import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.contracts import RAW_COLUMNS
from sluice.operators import quality
from sluice.plans import etl, profile
from sluice.sources import api_pages
from sluice.sources.tables import read_published, table_exists

from tabletest import assert_same_rows, data_dir
from test_cleaning import RAW_SCHEMA, raw_row

SQL_CASES = [
    ("check_row_count", etl.run_check_row_count, etl.CHECK_ROW_COUNT_SQL),
    ("check_missing", etl.run_check_missing, etl.CHECK_MISSING_SQL),
    ("check_duplicates", etl.run_check_duplicates, etl.CHECK_DUPLICATES_SQL),
    ("check_regex", etl.run_check_regex, etl.CHECK_REGEX_SQL),
    ("check_allowed_values", etl.run_check_allowed_values, etl.CHECK_ALLOWED_VALUES_SQL),
    ("check_range", etl.run_check_range, etl.CHECK_RANGE_SQL),
    ("check_amount_limit", etl.run_check_amount_limit, etl.CHECK_AMOUNT_LIMIT_SQL),
    ("check_date_order", etl.run_check_date_order, etl.CHECK_DATE_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_checks_match_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_schema_checks_report_missing_and_wrong_types(spark):
    df = spark.createDataFrame([("a", 1)], "contract_no string, agreed_amt int")
    req = {r.column_name: (r.value, r.status) for r in quality.required_columns(spark, df, "t", ["contract_no", "x"]).collect()}
    assert req == {"contract_no": (0.0, "pass"), "x": (1.0, "fail")}
    types = {
        r.column_name: (r.value, r.status)
        for r in quality.column_types(spark, df, "t", {"contract_no": "string", "agreed_amt": "string", "y": "int"}).collect()
    }
    assert types == {"contract_no": (0.0, "pass"), "agreed_amt": (1.0, "fail"), "y": (None, "fail")}


def test_regex_check_fails_at_exactly_twenty_percent(spark):
    df = spark.createDataFrame([(str(i),) for i in range(5)], "s string").select(
        F.when(F.col("s") == "0", "2020-1-01").otherwise("2020-01-01").alias("s")
    )
    row = quality.evaluate(df, "t", [quality.invalid_percent("s", r"^\d{4}-\d{2}-\d{2}$")]).first()
    assert row.value == 20.0 and row.status == "fail"


def test_range_counts_nan_and_ignores_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-1.0,), (13.0,)], "m double")
    row = quality.evaluate(df, "t", [quality.invalid_range("m", 1, 12)]).first()
    assert row.value == 3.0 and row.status == "fail"


def test_staging_gate_raises_on_inverted_terms_and_warns_small(spark):
    rows = [raw_row(contract_no=str(i)) for i in range(3)] + [
        raw_row(contract_no="inv", term_start_date="2021-06-01", term_end_date="2020-06-01")
    ]
    from sluice.operators.cleaning import clean_contracts

    clean = clean_contracts(spark.createDataFrame(rows, RAW_SCHEMA))
    with pytest.raises(quality.GateFailed) as err:
        etl.quality_gate_staging(clean)
    statuses = {(r.check_name, r.column_name): r.status for r in err.value.results.collect()}
    assert statuses[("exceeds_date", "*")] == "fail"
    assert statuses[("row_count", "*")] == "warn"
    # 15 row-level checks (duplicates included), 29 required columns, 29 column types
    assert len(statuses) == 15 + 29 + 29
    ok = clean_contracts(spark.createDataFrame(rows[:3], RAW_SCHEMA))
    assert etl.quality_gate_staging(ok).count() == 15 + 29 + 29
    with pytest.raises(quality.GateFailed):
        etl.quality_gate_staging(ok, strict=True)


def test_etl_gated_publishes_only_after_both_gates(spark):
    good = spark.createDataFrame([raw_row(contract_no=str(i)) for i in range(120)], RAW_SCHEMA)
    work, pub = tempfile.mkdtemp(), tempfile.mkdtemp()
    res = etl.etl_gated(good, work, pub, raw_min_rows=100)
    assert set(r.gate for r in res.collect()) == {"raw", "staging"}
    assert read_published(spark, pub, "clean_contracts").count() == 120
    # an inverted term fails the staging gate: the published table keeps its rows
    bad = spark.createDataFrame(
        [raw_row(contract_no=str(i)) for i in range(200)]
        + [raw_row(contract_no="inv", term_start_date="2021-06-01", term_end_date="2020-06-01")],
        RAW_SCHEMA,
    )
    with pytest.raises(quality.GateFailed):
        etl.etl_gated(bad, tempfile.mkdtemp(), pub, raw_min_rows=100)
    assert read_published(spark, pub, "clean_contracts").count() == 120
    # a failed raw gate stops before cleaning
    res = etl.etl_gated(good, tempfile.mkdtemp(), pub, raise_on_stop=False)
    assert set(r.gate for r in res.collect()) == {"raw"}


def test_etl_gated_on_tables_stops_at_staging(spark, sf001):
    rows = etl.run_etl_gated(spark, sf001).collect()
    by = {(r.gate, r.check_name, r.column_name): r.status for r in rows}
    assert by[("raw", "row_count", "*")] == "pass"
    assert by[("staging", "exceeds_date", "*")] == "fail"


def test_ingest_if_absent_skips_second_time(spark):
    df = spark.createDataFrame([raw_row(contract_no=str(i)) for i in range(7)], RAW_SCHEMA)
    from sluice.sources.tables import create_if_absent

    root = tempfile.mkdtemp()
    assert not table_exists(spark, root, "raw")
    first = create_if_absent(spark, df, root, "raw").first()
    assert (first.action, first.rows) == ("created", 7)
    second = create_if_absent(spark, df.limit(2), root, "raw").first()
    assert (second.action, second.rows) == ("skipped", 7)


def test_page_parsing_keeps_number_text_and_quarantines(spark):
    # made-up page bodies for the test
    bodies = [
        (1, 0, 200, '[{"contract_no":"1","agreed_amt":123.50,"_revision":{"pmt_amt":"9"}},{"contract_no":null}]'),
        (2, 0, 200, '[{"contract_no":"1","agreed_amt":123.50,"_revision":{"pmt_amt":"9"}},{"contract_no":null}]'),
        (3, 100, 200, '[{"contract_no":"2"'),
        (4, 200, 503, "<html>unavailable</html>"),
        (5, 300, 200, "[]"),
        (6, 400, 200, '{"contract_no":"3"}'),
    ]
    pages = spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1), o, s, b) for p, o, s, b in bodies],
        "page_id bigint, requested_at timestamp, request_offset bigint, http_status int, body string",
    )
    records, quarantine = api_pages.ingest_api_pages(pages)
    got = sorted((r.page_id, r.record_index, r.contract_no, r.agreed_amt, r.pmt_amt) for r in records.collect())
    assert got == [(1, 0, "1", "123.50", None), (1, 1, None, None, None)]
    assert sorted(tuple(r) for r in quarantine.collect()) == [(3, "invalid_json"), (4, "http_status"), (6, "not_array_of_objects")]
    assert records.columns == list(etl.INGEST_API_PAGES_COLUMNS)


def test_ingest_api_pages_job_on_tables(spark, odd):
    out = etl.run_ingest_api_pages(spark, odd)
    assert out.columns == list(etl.INGEST_API_PAGES_COLUMNS)
    assert out.count() > 0
    assert out.groupBy("page_id", "record_index").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_freshness_matches_sql(spark, scale):
    assert_same_rows(etl.run_check_freshness(spark, data_dir(scale)), data_dir(scale), quality.CHECK_FRESHNESS_SQL)


def test_freshness_before_any_row_has_landed(spark):
    runs = spark.sql("SELECT 1L AS run_id, timestamp'2020-01-02 03:00' AS started_at, CAST(NULL AS timestamp) AS finished_at")
    later = spark.sql("SELECT timestamp'2020-01-02 04:00' AS landed_at")
    r = quality.check_freshness(later, runs).first()
    assert r.newest_landed_at is None and r.age_hours is None and r.status == "fail"


def test_row_checks_collected_while_writing_equal_their_own_pass(spark, odd, tmp_path):
    clean = profile.run_clean_contracts(spark, odd)
    checks = quality.staging_row_checks(clean.columns)
    seen = quality.evaluate_while(clean, "t", checks, lambda rows: rows.write.parquet(f"{tmp_path}/clean"))
    stored = spark.read.parquet(f"{tmp_path}/clean")
    assert seen.collect() == quality.evaluate(stored, "t", checks).collect()
    empty = quality.evaluate_while(clean.filter("false"), "t", checks, lambda rows: rows.write.parquet(f"{tmp_path}/none")).collect()
    assert empty == quality.evaluate(clean.filter("false"), "t", checks).collect()
