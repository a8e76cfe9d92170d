"""Merged co-moments against pandas, with missing values and large, close numbers."""

import numpy as np
import pandas as pd
import pytest

from sluice.operators import comoments, profiling

COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    a = rng.normal(1e9, 1, 3000)
    frame = pd.DataFrame({"g": rng.integers(0, 3, 3000), "a": a, "b": 2 * a + rng.normal(0, 1, 3000), "c": rng.exponential(1e5, 3000), "d": 0.1})
    for column in ("a", "c"):
        frame.loc[rng.random(3000) < 0.3, column] = None
    frame.loc[frame["g"] == 2, "c"] = None  # a column without values in one group
    return frame


def spark_rows(spark, table):
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in table.itertuples(index=False)]
    return spark.createDataFrame(rows, "g int, a double, b double, c double, d double").repartition(7)


def test_merged_moments_equal_those_of_all_rows(table):
    values = table[COLUMNS].to_numpy(float)
    whole, parts = comoments.moments_of(values), comoments.moments_of(values[:1])
    for at in range(1, len(values), 500):
        parts = comoments.merged(parts, comoments.moments_of(values[at : at + 500]))
    assert np.allclose(whole, parts, rtol=1e-6, atol=1e-6)


def test_correlations_per_group_equal_pandas(spark, table):
    df = spark_rows(spark, table)
    found = {(r["g"], r["col_a"], r["col_b"]): r["corr"] for r in profiling.correlation_matrix(df, COLUMNS, ["g"]).collect()}
    assert len(found) == 3 * len(COLUMNS) ** 2
    for group, rows in table.groupby("g"):
        for x in COLUMNS:
            for y in COLUMNS:
                both = rows[[x, y]].dropna().to_numpy() if x != y else rows[[x, x]].dropna().to_numpy()
                got = found[group, x, y]
                if "d" in (x, y) or len(both) < 2:
                    assert got is None
                else:
                    assert got == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-6)


def test_no_rows_and_values_that_are_no_numbers(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (float("nan"), 1.0), (float("inf"), 1.0), (None, 9.0)], "a double, b double")
    assert [r["corr"] for r in profiling.correlation_matrix(rows, ["a", "b"]).collect()] == pytest.approx([1.0] * 4)
    empty = profiling.correlation_matrix(rows.filter("false"), ["a", "b"]).collect()
    assert len(empty) == 4 and {r["corr"] for r in empty} == {None}
