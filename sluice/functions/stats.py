"""Statistical tail functions for drift tests.

The Kolmogorov tail is a JVM-side higher-order ``aggregate`` expression.  Spark
SQL has no incomplete gamma or erfc, so the chi-square and normal tails are
Arrow-batched pandas UDFs; they run only on the small per-batch, per-column
statistics table, never on data rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ks_p_value(statistic: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value: 2 * sum_{j=1..terms} (-1)^(j-1) exp(-2 j^2 lambda^2).

    lambda = D * sqrt(nm / (n + m)); clipped to [0, 1]; 1 when lambda < 0.2.
    """
    lam = statistic * F.sqrt(F.try_divide(n * m, n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * lam * lam),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(lam.isNull(), None).when(lam < 0.2, F.lit(1.0)).otherwise(p)


def _log_gamma_prefix(a: float, x: float) -> float:
    return math.exp(-x + a * math.log(x) - math.lgamma(a))


def _lower_series(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * _log_gamma_prefix(a, x)


def _upper_fraction(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by a continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h * _log_gamma_prefix(a, x)


def chi2_survival(statistic: float, dof: float) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or math.isnan(statistic) or dof <= 0:
        return None
    if statistic <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    if x < a + 1.0:
        return min(1.0, max(0.0, 1.0 - _lower_series(a, x)))
    return min(1.0, max(0.0, _upper_fraction(a, x)))


@F.pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(s) or pd.isna(d) else chi2_survival(float(s), float(d)) for s, d in zip(statistic, dof)],
        dtype="float64",
    )


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """erfc(|z| / sqrt(2)): the two-sided normal tail of a z statistic."""
    return pd.Series([None if pd.isna(v) else math.erfc(abs(float(v)) / math.sqrt(2.0)) for v in z], dtype="float64")
