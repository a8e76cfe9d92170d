"""The contract tables by name: raw, clean, baseline, one per monitoring window, and all windows together."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import CLEAN_COLUMNS, KEY
from sluice.plans.inputs import raw_contracts
from sluice.plans.monitoring_sets import slices
from sluice.operators.cleaning import clean_contracts
from sluice.session import source_folder
from sluice.sources.catalog import drop_named, save_named, saved_tables

WINDOW_TABLE = "production_table_{}"


def publish_tables(raw: DataFrame, root: str) -> DataFrame:
    """Save the tables, replacing those of the last run; one row per table with its rows.

    All but the raw table are in buckets of the contract number.  The table of a window
    that no longer exists is dropped.
    """
    spark = raw.sparkSession
    rows = [("supplier_raw_table", save_named(raw, root, "supplier_raw_table"))]
    rows.append(("supplier_transformed_table", save_named(clean_contracts(raw), root, "supplier_transformed_table", KEY)))
    # The slices are cut from the stored clean table.
    sets = slices(spark.table("supplier_transformed_table"))
    rows.append(("reference_table", save_named(sets.baseline.select(*CLEAN_COLUMNS), root, "reference_table", KEY)))
    windows = [r["batch_id"] for r in sets.windows.select("batch_id").orderBy("batch_id").collect()]
    for window in windows:
        name = WINDOW_TABLE.format(window)
        rows.append((name, save_named(sets.assigned.filter(F.col("batch_id") == window).select(*CLEAN_COLUMNS), root, name, KEY)))
    rows.append(("production_table", save_named(sets.assigned.select(*CLEAN_COLUMNS), root, "production_table", KEY)))
    written = {name for name, _ in rows}
    for old in saved_tables(spark, root).select("name").collect():
        if re.fullmatch(WINDOW_TABLE.format(r"\d+"), old["name"]) and old["name"] not in written:
            drop_named(spark, root, old["name"])
    return spark.createDataFrame(rows, "table_name string, n_rows long")


def run_publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_tables(raw_contracts(spark, source_dir), source_folder(spark, "named-tables", source_dir))
