"""Merging newly fetched contracts into the clean table, with a report of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contracts import CLEAN_COLUMNS, KEY


def merge_contracts(clean: DataFrame, fetched: DataFrame) -> DataFrame:
    """``clean`` with each fetched contract in place of the row of the same number, or added."""
    return clean.join(fetched.select(KEY), KEY, "left_anti").select(*CLEAN_COLUMNS).unionByName(fetched.select(*CLEAN_COLUMNS))


def contract_changes(clean: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per fetched contract: 'new', 'changed' or 'same', and the columns that differ.

    Missing values equal only each other; case and white space count.
    """
    old = clean.select(KEY, F.struct(*CLEAN_COLUMNS).alias("old"))
    both = fetched.select(KEY, F.struct(*CLEAN_COLUMNS).alias("new")).join(old, KEY, "left")
    differs = F.array(*(F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in CLEAN_COLUMNS))
    changed = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differs))
    change = F.when(F.col("old").isNull(), "new").when(F.size("changed_columns") == 0, "same").otherwise("changed")
    return both.withColumn("changed_columns", changed).select(KEY, change.alias("change"), "changed_columns")
