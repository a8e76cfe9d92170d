import datetime as dt

import pytest

from sluice.operators import periods
from sluice.plans import monitoring_sets as ms

from tabletest import assert_same_rows

CASES = [
    ("baseline_period", ms.run_baseline_period, ms.BASELINE_PERIOD_SQL),
    ("baseline_dataset", ms.run_baseline_dataset, ms.BASELINE_DATASET_SQL),
    ("month_rank", ms.run_month_rank, ms.MONTH_RANK_SQL),
    ("batch_windows", ms.run_batch_windows, ms.BATCH_WINDOWS_SQL),
    ("batch_assign", ms.run_batch_assign, ms.BATCH_ASSIGN_SQL),
    ("production_union", ms.run_production_union, ms.PRODUCTION_UNION_SQL),
    ("build_monitoring_sets", ms.run_build_monitoring_sets, ms.BUILD_MONITORING_SETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_slices_match_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def dates(spark, rows):
    return spark.createDataFrame(
        [(str(i), dt.date.fromisoformat(s), dt.date.fromisoformat(e)) for i, (s, e) in enumerate(rows)],
        "contract_number string, start_date date, end_date date",
    )


def test_cutoff_clamps_leap_day_and_spanning_terms_are_in_no_set(spark):
    df = dates(spark, [("2000-01-01", "2001-01-01"), ("2024-02-29", "2024-03-01"), ("2020-01-01", "2022-01-01")])
    p = periods.baseline_period(df).first()
    assert p.cutoff == dt.date(2021, 2, 28) and p.cutoff_text == "2021-02-28 00:00:00"
    base = {r.contract_number for r in periods.baseline_dataset(df).collect()}
    assert base == {"0"}  # "2" spans the cutoff: not baseline, and no window holds it
    windows = periods.batch_windows(df)
    assigned = {r.contract_number for r in periods.batch_assign(df, windows).collect()}
    assert "2" not in assigned


def test_windows_pool_years_and_add_six_months(spark):
    df = dates(
        spark,
        [
            ("2018-01-01", "2018-02-01"),
            ("2022-01-03", "2022-01-04"),
            ("2023-01-05", "2023-01-06"),
            ("2022-02-01", "2022-02-02"),
            ("2022-03-01", "2022-03-02"),
            ("2021-08-31", "2021-09-01"),
            ("2024-01-01", "2024-01-02"),
        ],
    )
    w = [(r.batch_id, r.window_start, r.window_end) for r in periods.batch_windows(df).orderBy("batch_id").collect()]
    assert w == [
        (0, dt.date(2021, 8, 31), dt.date(2022, 2, 28)),
        (1, dt.date(2022, 1, 3), dt.date(2022, 7, 3)),
        (2, dt.date(2022, 2, 1), dt.date(2022, 8, 1)),
        (3, dt.date(2022, 3, 1), dt.date(2022, 9, 1)),
    ]


def test_empty_input_gives_one_null_period_row(spark):
    df = dates(spark, []) if False else spark.createDataFrame([], "contract_number string, start_date date, end_date date")
    rows = periods.baseline_period(df).collect()
    assert len(rows) == 1 and rows[0].cutoff is None
