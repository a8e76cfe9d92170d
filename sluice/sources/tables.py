"""Named Parquet tables under a folder: scan, replace, append, create-if-absent, describe.

A table is the Parquet dataset at ``<root>/<name>.parquet``.  A table exists
once a write to it has committed (Spark writes ``_SUCCESS`` last), so a run
stopped mid-write does not count as having landed it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a whole named table (filters and projections are pushed into the scan)."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when a committed write of the table is present."""
    try:
        spark.read.text(table_path(root, name) + "/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


def partitioned_table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when a table written partition by partition has at least one committed partition.

    Partition writes commit through Spark's output committer, so only finished
    partitions are visible.
    """
    try:
        spark.read.parquet(table_path(root, name)).schema
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Create or replace a named table with the rows of ``df``."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def append_table(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Append rows to a named table, creating it on first use."""
    path = table_path(root, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def create_if_absent(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Land ``df`` as a table only when the table does not exist yet.

    Returns one row (table_name, action, rows): 'created' with the rows written,
    or 'skipped' with the rows the existing table holds, whatever they are.
    """
    if table_exists(spark, root, name):
        action = "skipped"
    else:
        df.write.mode("errorifexists").parquet(table_path(root, name))
        action = "created"
    return read_table(spark, root, name).agg(
        F.lit(name).alias("table_name"),
        F.lit(action).alias("action"),
        F.count(F.lit(1)).alias("rows"),
    )


def describe(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """Column names and SQL type names of a DataFrame, one row per column in order."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def publish_version(df: DataFrame, root: str, name: str) -> str:
    """Publish ``df`` as a new version of a named table; earlier versions stay untouched.

    Each publish writes a fresh ``version=...`` folder whose name sorts by time, so
    publishing never deletes anything and readers switch to the new rows only once
    the write has committed.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path(root, name)}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    # Readers go by this list, which names a version only once all its rows are written.
    append_table(df.sparkSession.createDataFrame([(version,)], "version string"), root, f"{name}_versions")
    return version


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest finished version of a published table, also if it has no rows."""
    latest = read_table(spark, root, f"{name}_versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table_path(root, name)}/version={latest}")
