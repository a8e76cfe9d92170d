"""Spark session and shared storage helpers.

Jobs that must cut lineage or keep results (staged tables, quarantine tables,
model stores) write under the folder named by ``spark.checkpoint.dir``: on a
cluster that is the shared, fault-tolerant storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "sluice", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints written by the jobs.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context).  Only
    a local-mode session, where the one machine is the whole cluster, may fall
    back to a fresh temporary folder; a cluster session without a shared folder
    is an error rather than a silent write to one node's disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        # Spark adds a folder of its own; asking it back gives the same path as every later call.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sluice jobs")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/sluice/{purpose}/{uuid.uuid4().hex}"


def source_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The one folder under the storage root where a job keeps what outlasts its runs over a source."""
    return f"{storage_root(spark)}/sluice/{purpose}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the storage root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(spark) + "/sluice/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a result feeds several later stages (or an iterative learner), so
    a lost executor re-reads the checkpoint instead of recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but as compressed columns: for large results of which readers take some columns."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
