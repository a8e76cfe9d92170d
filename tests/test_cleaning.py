import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions import parsing
from sluice.contracts import CLEAN_COLUMNS, RAW_COLUMNS
from sluice.operators import cleaning
from sluice.plans import profile as jobs

from tabletest import assert_same_rows

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", landed_at timestamp"


def raw_row(**over):
    base = dict.fromkeys(RAW_COLUMNS)
    base.update(
        contract_no="1",
        contract_title="t",
        term_start_date="2020-01-01T00:00:00.000",
        term_end_date="2020-06-01",
        project_team_constituent="Prime Contractor",
        agreed_amt="100",
        consumed_amt="10",
        pmt_amt="40",
        remaining_amt="50",
    )
    base.update(over)
    return tuple(base[c] for c in RAW_COLUMNS) + (dt.datetime(2020, 2, 1),)


def clean_of(spark, rows):
    return cleaning.clean_contracts(spark.createDataFrame(rows, RAW_SCHEMA))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_contracts_matches_sql(spark, scale):
    from tabletest import data_dir

    src = data_dir(scale)
    df = jobs.run_clean_contracts(spark, src)
    assert tuple(df.columns) == CLEAN_COLUMNS
    assert_same_rows(df, src, cleaning.CLEAN_CONTRACTS_SQL)


def test_dedup_funnel_rejects_match_sql(spark, odd):
    assert_same_rows(jobs.run_dedup_by_key(spark, odd), odd, cleaning.DEDUP_BY_KEY_SQL)
    assert_same_rows(jobs.run_cleaning_funnel(spark, odd), odd, cleaning.CLEANING_FUNNEL_SQL)
    assert_same_rows(jobs.run_quarantine_rejects(spark, odd), odd, cleaning.QUARANTINE_REJECTS_SQL)
    assert_same_rows(jobs.run_raw_row_count(spark, odd), odd, cleaning.RAW_ROW_COUNT_SQL)
    assert_same_rows(jobs.run_preview_rows(spark, odd), odd, cleaning.PREVIEW_ROWS_SQL)


def test_prime_row_wins_and_invalid_kept_row_drops_contract(spark):
    rows = [
        raw_row(contract_no="1", project_team_constituent="Sub-Contractor"),
        raw_row(contract_no="1", project_team_constituent="Prime Contractor", contract_title="prime"),
        # only the subcontractor row is valid, but the prime row is the one kept
        raw_row(contract_no="2", project_team_constituent="Prime Contractor", pmt_amt="n/a"),
        raw_row(contract_no="2", project_team_constituent="Sub-Contractor"),
    ]
    out = clean_of(spark, rows).collect()
    assert [(r.contract_number, r.contract_title) for r in out] == [("1", "prime")]


@pytest.mark.parametrize(
    "over",
    [
        {"contract_no": None},
        {"term_start_date": None},
        {"term_end_date": "unknown"},
        {"term_start_date": "2011-02-30"},
        {"term_start_date": "07/01/2014"},
        {"agreed_amt": None},
        {"agreed_amt": "n/a"},
        {"agreed_amt": "1,000"},
        {"consumed_amt": "NaN"},
        {"pmt_amt": "-1"},
        {"pmt_amt": "51"},
        {"agreed_amt": "0.3", "pmt_amt": "0.1", "remaining_amt": "0.2"},
        {"agreed_amt": "100\n"},
    ],
)
def test_invalid_rows_drop_without_error(spark, over):
    assert clean_of(spark, [raw_row(**over)]).count() == 0


def test_edge_rows_kept(spark):
    rows = [
        raw_row(contract_no="z", agreed_amt="0", consumed_amt="0", pmt_amt="0", remaining_amt="0"),
        raw_row(contract_no="p", pmt_amt="50"),
        raw_row(contract_no="o", consumed_amt="500"),
        raw_row(contract_no="e", term_start_date="2020-06-01", term_end_date="2020-06-01"),
        raw_row(contract_no="i", term_start_date="2021-06-01", term_end_date="2020-06-01"),
    ]
    out = {r.contract_number: r for r in clean_of(spark, rows).collect()}
    assert set(out) == {"z", "p", "o", "e", "i"}
    assert out["z"].has_outstanding_orders == 0
    assert out["o"].has_outstanding_orders == 1
    assert out["e"].start_day == 1 and out["e"].start_month == 6 and out["e"].start_year == 2020


def test_flags_match_exact_marker(spark):
    rows = [raw_row(contract_no=str(i), sole_source_flg=m, non_profit=m) for i, m in enumerate(["X", "x", "", None])]
    got = sorted((r.contract_number, r.is_sole_source, r.is_non_profit) for r in clean_of(spark, rows).collect())
    assert got == [("0", 1, 1), ("1", 0, 0), ("2", 0, 0), ("3", 0, 0)]


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        raw_row(contract_no=None),
        raw_row(contract_no=None),
        raw_row(contract_no="a", term_start_date="TBD", pmt_amt="n/a"),
        raw_row(contract_no="b", term_end_date=None),
        raw_row(contract_no="c", pmt_amt="n/a", consumed_amt="-5"),
        raw_row(contract_no="d", consumed_amt="NaN"),
        raw_row(contract_no="e", pmt_amt="101", remaining_amt="0"),
        raw_row(contract_no="f", remaining_amt="101", pmt_amt="0"),
        raw_row(contract_no="g", remaining_amt="61"),
        raw_row(contract_no="ok"),
    ]
    out = cleaning.quarantine_rejects(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    got = sorted((r.contract_no or "", r.reason) for r in out)
    assert got == [
        ("", "missing_key"),
        ("", "missing_key"),
        ("a", "start_date"),
        ("b", "end_date"),
        ("c", "amount_parse"),
        ("d", "amount_negative"),
        ("e", "paid_over_award"),
        ("f", "remaining_over_award"),
        ("g", "sum_over_award"),
    ]


def test_dedup_is_independent_of_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/contract_records.parquet")
    a = cleaning.clean_contracts(raw).select(F.bit_xor(F.xxhash64(*CLEAN_COLUMNS))).first()[0]
    b = cleaning.clean_contracts(raw.repartition(13)).select(F.bit_xor(F.xxhash64(*CLEAN_COLUMNS))).first()[0]
    assert a == b


def test_impossible_times_are_no_dates(spark):
    texts = ["2024-01-01", "2024-01-01T23:59:59.9", "2024-01-01T00:00", "2024-01-01T24:00", "2024-01-01T99:99", "2024-01-01T10:60", "2024-01-01T10:00:60"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").orderBy("k")
    assert [r[0] is not None for r in rows.select(parsing.parse_date(F.col("text"))).collect()] == [True] * 3 + [False] * 4
