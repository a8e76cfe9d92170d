"""Continuous ingest of landed API pages into raw contract rows.

Of pages with the same (request_offset, body), the one with the smallest id counts,
in whatever order they arrive.  Each micro-batch drops pages of which it or an earlier
batch has a smaller one (a table of seen page keys tells), parses the rest, and writes
records, quarantined pages and seen keys to the batch's own partition.  Readers leave out
the records of pages for which a smaller one came later.  A replayed batch rewrites its
partitions and ignores its own earlier keys, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import source_folder
from sluice.sources.api_pages import first_fetches, parse_pages, parsing_tasks, quarantined, records_of
from sluice.sources.tables import partitioned_table_exists, read_table
from sluice.streaming.common import landing_stream, run_to_end, table_files, write_batch_partition

SEEN = "api_seen_pages"
RECORDS = "contract_records_api"
QUARANTINE = "api_page_quarantine"


def smallest_pages(seen: DataFrame) -> DataFrame:
    return seen.groupBy("request_offset", "body_hash").agg(F.min("page_id").alias("smallest"))


def ingest_batch(pages: DataFrame, batch_id: int, out_root: str) -> None:
    spark = pages.sparkSession
    keyed = first_fetches(pages).withColumn("body_hash", F.sha2("body", 256))
    if partitioned_table_exists(spark, out_root, SEEN):
        seen = smallest_pages(read_table(spark, out_root, SEEN).filter(F.col("batch_id") < batch_id))
        keyed = keyed.join(seen, ["request_offset", "body_hash"], "left").filter("smallest is null or page_id < smallest").drop("smallest")
    keyed = keyed.persist()
    tasks = parsing_tasks(pages)
    parsed = parse_pages(keyed.drop("body_hash"), tasks).persist()
    write_batch_partition(records_of(parsed), f"{out_root}/{RECORDS}.parquet", batch_id)
    write_batch_partition(quarantined(parse_pages(pages, tasks)), f"{out_root}/{QUARANTINE}.parquet", batch_id)
    write_batch_partition(keyed.select("request_offset", "body_hash", "page_id"), f"{out_root}/{SEEN}.parquet", batch_id)
    parsed.unpersist()
    keyed.unpersist()


def start(pages: DataFrame, out_root: str, checkpoint: str):
    return (
        pages.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The records of each page that counts."""
    pages = smallest_pages(read_table(spark, out_root, SEEN)).select(F.col("smallest").alias("page_id"))
    return read_table(spark, out_root, RECORDS).drop("batch_id").join(pages, "page_id", "left_semi")


def run_stream_api_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = spark.read.parquet(f"{source_dir}/api_pages.parquet").schema
    root = source_folder(spark, "api-stream", source_dir)
    run_to_end(start(landing_stream(spark, table_files(source_dir, "api_pages"), schema), root, f"{root}/_checkpoint"))
    return ingested(spark, root).select("page_id", "record_index", "contract_no", "agreed_amt", "term_start_date")
