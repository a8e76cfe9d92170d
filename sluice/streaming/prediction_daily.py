"""Daily summary of served predictions per model, kept current as the log streams in.

Each micro-batch adds its rows to a table, however late they come, and the summary
counts each prediction of that table once.  So nothing is dropped for its age, no state
builds up in the stream, and any split into micro-batches gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import utc_day
from sluice.session import source_folder
from sluice.sources.tables import partitioned_table_exists, read_table
from sluice.streaming.common import landing_stream, run_to_end, table_files, write_batch_partition

LATE_AFTER_MICROS = 86_400_000_000  # one day
ROWS = "prediction_daily_rows"
USED = ("pred_id", "model_name", "scored_at", "received_at", "score", "prediction")


def contributions(batch: DataFrame) -> DataFrame:
    """Counts and sums per model and UTC day of scoring."""
    valid = F.col("score").isNotNull() & ~F.isnan("score")
    late = (F.unix_micros("received_at") - F.unix_micros("scored_at")) > F.lit(LATE_AFTER_MICROS)
    return batch.groupBy("model_name", utc_day(F.col("scored_at")).alias("day")).agg(
        F.count_if(valid).alias("n"),
        F.sum(F.when(valid, F.col("score"))).alias("sum_score"),
        F.count_if(valid & (F.col("prediction") == 1)).alias("n_positive"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(late).alias("n_late"),
    )


def start(log: DataFrame, out_root: str, checkpoint: str):
    """Start collecting a stream of prediction log rows for the summary."""
    rows = f"{out_root}/{ROWS}.parquet"
    return (
        log.select(*USED).writeStream.foreachBatch(lambda df, batch_id: write_batch_partition(df.distinct(), rows, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """The current summary over the rows of every committed micro-batch."""
    if not partitioned_table_exists(spark, out_root, ROWS):
        return spark.createDataFrame(
            [], "model_name string, day date, n bigint, mean_score double, positive_share double, n_invalid bigint, n_late bigint"
        )
    totals = contributions(read_table(spark, out_root, ROWS).dropDuplicates(["pred_id", "scored_at"]))
    return totals.select(
        "model_name",
        "day",
        "n",
        F.try_divide(F.col("sum_score"), F.col("n")).alias("mean_score"),
        F.try_divide(F.col("n_positive").cast("double"), F.col("n")).alias("positive_share"),
        "n_invalid",
        "n_late",
    )


def run_stream_prediction_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed prediction log through the summary and return the result."""
    schema = spark.read.parquet(f"{source_dir}/prediction_log.parquet").schema
    root = source_folder(spark, "prediction-daily", source_dir)
    log = landing_stream(spark, table_files(source_dir, "prediction_log"), schema)
    run_to_end(start(log, root, f"{root}/_checkpoint"))
    return daily_summary(spark, root)


# Reference SQL (DuckDB) of the final summary, used by the tests.
STREAM_PREDICTION_DAILY_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log),
v AS (
  SELECT *, score IS NOT NULL AND NOT isnan(score) AS valid,
         CAST(timezone('UTC', scored_at) AS DATE) AS day
  FROM p
)
SELECT model_name, day,
       count(*) FILTER (WHERE valid) AS n,
       avg(score) FILTER (WHERE valid) AS mean_score,
       CAST(count(*) FILTER (WHERE valid AND prediction = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE valid), 0)
         AS positive_share,
       count(*) FILTER (WHERE NOT valid) AS n_invalid,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(scored_at) > 86400000000) AS n_late
FROM v GROUP BY model_name, day"""
