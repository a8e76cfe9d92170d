"""Pairwise counts, means and co-moments of many columns, reduced to one matrix per partition.

Each task reads its rows in Arrow batches and multiplies whole matrices, so a row costs no
shuffle and no expansion into pairs.  What leaves a task is one small matrix per group; the
matrices are merged around the overall means, which keeps sums of large, close values exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.parsing import is_valid_number

#: n rows with both values, their means, and the sums of squares and products around those.
MOMENTS = ("n", "mean_a", "mean_b", "saa", "sbb", "sab")


def moments_of(values: np.ndarray) -> np.ndarray:
    """The six moments for every pair of columns, as an array (moment, a, b); NaN is missing."""
    there = ~np.isnan(values)
    shift = np.divide(np.where(there, values, 0).sum(0), np.maximum(there.sum(0), 1))
    centred, there = np.where(there, values - shift, 0), there.astype(float)
    n = there.T @ there
    sums, squares = centred.T @ there, (centred**2).T @ there
    mean = np.divide(sums, n, out=np.zeros_like(sums), where=n > 0)
    saa = np.maximum(squares - mean * sums, 0)
    return np.stack([n, mean + shift[:, None], mean.T + shift, saa, saa.T, centred.T @ centred - mean * sums.T])


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n = one[0] + other[0]
    weight = np.divide(other[0], n, out=np.zeros_like(n), where=n > 0)
    a, b = other[1] - one[1], other[2] - one[2]
    cross = one[0] * weight
    return np.stack([
        n, one[1] + weight * a, one[2] + weight * b,
        one[3] + other[3] + cross * a * a, one[4] + other[4] + cross * b * b, one[5] + other[5] + cross * a * b,
    ])


def comoments(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Per group and ordered pair (col_a, col_b): the MOMENTS over rows that have both values.

    NULL, NaN and infinite values are missing.  ``group`` has few distinct values, such as
    a batch id; without it, a table without rows still has one row per pair, with n = 0.
    """
    columns, group = list(columns), list(group)
    number = {c: F.col(c).cast("double") for c in columns}
    rows = df.select(*group, *[F.when(is_valid_number(v), v).alias(f"_{k}") for k, v in enumerate(number.values())])
    keys = [rows.schema[g] for g in group]
    fields = [T.StructField("col_a", T.StringType()), T.StructField("col_b", T.StringType()), *[T.StructField(m, T.DoubleType()) for m in MOMENTS]]
    pairs = pd.DataFrame({"col_a": np.repeat(columns, len(columns)), "col_b": np.tile(columns, len(columns))})

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            values = batch.iloc[:, len(group) :].to_numpy(float)
            places = batch.groupby(group, dropna=False).indices if group else {(): slice(None)}
            for key, at in places.items():
                key = key if isinstance(key, tuple) else (key,)
                part = moments_of(values[at])
                found[key] = merged(found[key], part) if key in found else part
        for key, moments in found.items():
            cells = pairs.assign(**dict(zip(MOMENTS, moments.reshape(len(MOMENTS), -1), strict=True)))
            for place, (name, value) in enumerate(zip(group, key)):
                cells.insert(place, name, value)
            yield cells

    parts = rows.mapInPandas(matrices, T.StructType([*keys, *fields]))
    cell = Window.partitionBy(*group, "col_a", "col_b")
    for side in ("a", "b"):
        parts = parts.withColumn(f"all_{side}", F.try_divide(F.sum(F.col("n") * F.col(f"mean_{side}")).over(cell), F.sum("n").over(cell)))
    off = {side: F.coalesce(F.col(f"mean_{side}") - F.col(f"all_{side}"), F.lit(0.0)) for side in ("a", "b")}
    sums = [F.sum(F.col(f"s{x}{y}") + F.col("n") * off[x] * off[y]).alias(f"s{x}{y}") for x, y in ("aa", "bb", "ab")]
    whole = parts.groupBy(*group, "col_a", "col_b").agg(F.sum("n").cast("long").alias("n"), F.first("all_a").alias("mean_a"), F.first("all_b").alias("mean_b"), *sums)
    if group:
        return whole
    every = df.sparkSession.createDataFrame(pairs)
    return every.join(F.broadcast(whole), ["col_a", "col_b"], "left").fillna(0, ["n"])
