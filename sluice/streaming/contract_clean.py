"""Keep the clean contracts table current as raw rows land.

The per-contract choice of kept row is a streaming aggregation: the state store
holds, for every contract, the least raw row seen so far (combined map-side
within each micro-batch, so a hot contract never gathers in one task).  Each
micro-batch appends the contracts whose kept row changed to a change log; the
clean table is the latest kept row per contract, validated.  Late rows of any
delay are applied (there is no watermark), and a contract whose kept row is
invalid is absent from the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contracts import DEDUP_ORDER, KEY, RAW_COLUMNS, RENAMES
from sluice.operators.cleaning import least_row, rename_columns, validate_contracts
from sluice.session import source_folder
from sluice.sources.tables import publish_version, read_published, read_table
from sluice.streaming.common import landing_stream, run_to_end, table_files, write_batch_partition

KEPT_COLUMNS = tuple(RENAMES.get(c, c) for c in RAW_COLUMNS)


def start(raw: DataFrame, out_root: str, checkpoint: str):
    renamed = rename_columns(raw.select(*RAW_COLUMNS)).filter(F.col(KEY).isNotNull())
    kept = renamed.groupBy(KEY).agg(least_row(KEPT_COLUMNS, KEY, DEDUP_ORDER).alias("_best"))
    changes = f"{out_root}/contract_changes.parquet"
    return (
        kept.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch_partition(df, changes, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_kept_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest kept row of every contract in the change log."""
    log = read_table(spark, out_root, "contract_changes")
    latest = log.groupBy(KEY).agg(F.max(F.struct("batch_id", "_best")).alias("_l"))
    return latest.select(KEY, *[F.col(f"_l._best.{c}").alias(c) for c in KEPT_COLUMNS if c != KEY])


def publish_clean(spark: SparkSession, out_root: str) -> DataFrame:
    """Publish the validated latest kept rows as the new clean table version and return it."""
    publish_version(validate_contracts(current_kept_rows(spark, out_root)), out_root, "clean_contracts")
    return read_published(spark, out_root, "clean_contracts")


def run_stream_contract_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = spark.read.parquet(f"{source_dir}/contract_records.parquet").schema
    root = source_folder(spark, "contract-clean", source_dir)
    run_to_end(start(landing_stream(spark, table_files(source_dir, "contract_records"), schema), root, f"{root}/_checkpoint"))
    return publish_clean(spark, root).select(
        KEY, "supplier_type", "contract_awarded_amount", "payments_made", "start_date", "end_date", "is_non_profit"
    )


def _reference_sql() -> str:
    from sluice.operators.cleaning import CLEAN_CONTRACTS_CTE

    return CLEAN_CONTRACTS_CTE + (
        "SELECT contract_number, supplier_type, contract_awarded_amount, payments_made, start_date, end_date, "
        "is_non_profit FROM clean_contracts"
    )


# Reference SQL (DuckDB) of the final clean table, used by the tests.
STREAM_CONTRACT_CLEAN_SQL = _reference_sql()
