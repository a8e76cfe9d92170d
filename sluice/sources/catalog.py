"""Tables by name in the session's catalog, stored in buckets of their key.

Every save writes a new folder and then points the name at it, so readers that have
started keep their files and nothing is deleted.  A list beside the folders says where
each table is now: a later session whose catalog does not outlast it opens them from there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import append_table, partitioned_table_exists, read_table

SAVED = "saved_tables"
SAVED_SCHEMA = "name string, saved_at timestamp, path string, columns string, key string, buckets int"


def save_named(df: DataFrame, root: str, name: str, key: str | None = None) -> int:
    """Store ``df`` as table ``name``, replacing an earlier one whole; returns its rows.

    With a ``key``, rows are stored in buckets by it, as many as a shuffle has partitions:
    joins and groupings on the key then read the table without shuffling it.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) if key else 0
    if key:
        # One task per bucket, so that a bucket is one file.
        df.repartition(buckets, key).write.option("path", path).bucketBy(buckets, key).sortBy(key).format("parquet").mode("overwrite").saveAsTable(name)
    else:
        df.write.option("path", path).format("parquet").mode("overwrite").saveAsTable(name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    saved = [(name, dt.datetime.now(dt.timezone.utc), path, columns, key, buckets)]
    append_table(spark.createDataFrame(saved, SAVED_SCHEMA), root, SAVED)
    return spark.table(name).count()


def drop_named(spark: SparkSession, root: str, name: str) -> None:
    """Take a name out of the catalog and the list; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    gone = [(name, dt.datetime.now(dt.timezone.utc), None, None, None, 0)]
    append_table(spark.createDataFrame(gone, SAVED_SCHEMA), root, SAVED)


def saved_tables(spark: SparkSession, root: str) -> DataFrame:
    """The latest save of every table that was not dropped since."""
    if not partitioned_table_exists(spark, root, SAVED):
        return spark.createDataFrame([], SAVED_SCHEMA)
    latest = read_table(spark, root, SAVED).groupBy("name").agg(F.max_by(F.struct("saved_at", "path", "columns", "key", "buckets"), "saved_at").alias("s"))
    return latest.select("name", "s.*").filter("path is not null")


def open_named(spark: SparkSession, root: str) -> list[str]:
    """Make the saved tables readable by name in this session; returns their names."""
    tables = saved_tables(spark, root).orderBy("name").collect()
    for t in tables:
        buckets = f"CLUSTERED BY (`{t['key']}`) SORTED BY (`{t['key']}`) INTO {t['buckets']} BUCKETS" if t["key"] else ""
        spark.sql(f"DROP TABLE IF EXISTS `{t['name']}`")
        spark.sql(f"CREATE TABLE `{t['name']}` ({t['columns']}) USING parquet {buckets} LOCATION '{t['path']}'")
    return [t["name"] for t in tables]
