"""Model inputs: a repeatable train/test split and the feature pipeline.

Features are the four amounts (missing values filled with the training mean)
followed by one indicator slot per known category of each categorical input,
scaled by the training standard deviations without centring.  Unknown or
NULL categories encode as all zeros, so scoring accepts categories never seen
in training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.contracts import AMOUNTS, KEY, ROLES

CATEGORICAL = ROLES.model_categorical


def split_train_test(df: DataFrame, key: str = KEY, test_fraction: float = 0.2, seed: int = 142) -> DataFrame:
    """Add ``split`` ('train' or 'test'), a fixed function of the seed and the key.

    Independent of partitioning and row order, so reruns give the same split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(bucket < test_fraction, "test").otherwise("train"))


def category_text(df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Categorical inputs as text (integer flags become '0' / '1')."""
    return df.withColumns({f"{c}__text": F.col(c).cast("string") for c in columns})


def index_categories(fit_rows: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Category -> index per column: most frequent first, ties by value (code point)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns])
    counts = (
        fit_rows.select(F.inline(cells))
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("category"))
    return counts.select(
        "column_name", "category", (F.row_number().over(order) - 1).cast("int").alias("category_index"), "frequency"
    )


def impute_means(fit_rows: DataFrame, columns: Sequence[str] = AMOUNTS) -> DataFrame:
    """Mean of each amount over values that are neither NULL nor NaN."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    rows = fit_rows.select(F.inline(cells)).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    names = fit_rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(rows.groupBy("column_name").agg(F.avg("v").alias("mean")), "column_name", "left")


def impute_modes(fit_rows: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Most frequent non-NULL value of each categorical input as text, ties by value."""
    idx = index_categories(fit_rows, columns).filter(F.col("category_index") == 0)
    names = fit_rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(idx.select("column_name", F.col("category").alias("mode")), "column_name", "left")


def feature_stages(amounts: Sequence[str] = AMOUNTS, categorical: Sequence[str] = CATEGORICAL) -> list:
    """Impute -> index -> one-hot -> assemble -> scale, as Spark ML stages."""
    imputed = [f"{c}__imputed" for c in amounts]
    text = [f"{c}__text" for c in categorical]
    index = [f"{c}__index" for c in categorical]
    onehot = [f"{c}__onehot" for c in categorical]
    return [
        Imputer(strategy="mean", inputCols=list(amounts), outputCols=imputed),
        StringIndexer(inputCols=text, outputCols=index, handleInvalid="keep", stringOrderType="frequencyDesc"),
        # The indexer's metadata lists an extra 'unknown' label last; dropping the last
        # slot leaves one slot per known category and encodes unknown/NULL as zeros.
        OneHotEncoder(inputCols=index, outputCols=onehot, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=imputed + onehot, outputCol="features", handleInvalid="keep"),
        StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True),
    ]


def model_input(df: DataFrame, label: str = "is_non_profit") -> DataFrame:
    """Clean rows prepared for the feature stages (typed amounts, text categories, label)."""
    return category_text(df.withColumns({c: F.col(c).cast("double") for c in AMOUNTS})).withColumn(
        "label", F.col(label).cast("double")
    )


def feature_pipeline(estimator=None) -> Pipeline:
    stages = feature_stages()
    return Pipeline(stages=stages + ([estimator] if estimator is not None else []))


def slot_names(model, amounts: Sequence[str] = AMOUNTS, categorical: Sequence[str] = CATEGORICAL) -> list[str]:
    """Name of every feature slot, read from a fitted pipeline's indexer labels."""
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    names = list(amounts)
    for col, labels in zip(categorical, indexer.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names
