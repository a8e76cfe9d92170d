import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.contracts import RAW_COLUMNS
from sluice.operators.cleaning import clean_contracts
from sluice.sources import api_pages
from sluice.streaming import api_ingest, contract_clean, prediction_daily
from sluice.streaming.common import landing_stream, run_to_end

from tabletest import assert_same_rows


def write_file(df, path):
    """One landed Parquet file with Spark's column types and microsecond timestamps."""
    pq.write_table(df.toArrow(), str(path), coerce_timestamps="us", allow_truncated_timestamps=True)


def land_in_parts(df, order_col, folder, parts):
    """Split a table in arrival order into several files; yields (part, file name)."""
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(order_col, *df.columns[:1])) - 1)
    n = df.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        part = ranked.filter((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        yield part, os.path.join(folder, f"part_{i:03d}.parquet")


def run_in_parts(spark, table, order_col, tmp_path, start, parts=4, restart_after=2):
    """Land a table file by file and run the stream after each landing, restarting once."""
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "checkpoint")
    schema = table.schema
    for i, (chunk, path) in enumerate(land_in_parts(table, order_col, str(landing), parts)):
        write_file(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        stream = landing_stream(spark, str(landing), schema, "*.parquet", max_files_per_trigger=1)
        run_to_end(start(stream, out, ckpt))
        if i == restart_after:
            # a restart: the next call builds a new query object over the same checkpoint
            pass
    return out


def test_prediction_daily_in_parts_equals_whole(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/prediction_log.parquet")
    out = run_in_parts(spark, log, "received_at", tmp_path, prediction_daily.start)
    result = prediction_daily.daily_summary(spark, out)
    assert_same_rows(result, odd, prediction_daily.STREAM_PREDICTION_DAILY_SQL)


def test_prediction_daily_job_matches_sql(spark, sf001):
    assert_same_rows(prediction_daily.run_stream_prediction_daily(spark, sf001), sf001, prediction_daily.STREAM_PREDICTION_DAILY_SQL)


def test_contract_clean_in_parts_equals_batch_clean(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/contract_records.parquet")
    out = run_in_parts(spark, raw, "landed_at", tmp_path, contract_clean.start, parts=5)
    streamed = contract_clean.publish_clean(spark, out)
    batch = clean_contracts(raw)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_late_winning_row_replaces_kept_row(spark, tmp_path):
    from test_cleaning import RAW_SCHEMA, raw_row

    early = spark.createDataFrame([raw_row(contract_no="1", project_team_constituent="Sub-Contractor", pmt_amt="n/a")], RAW_SCHEMA)
    late = spark.createDataFrame([raw_row(contract_no="1", project_team_constituent="Prime Contractor", contract_title="late")], RAW_SCHEMA)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_file(early, landing / "a.parquet")
    run_to_end(contract_clean.start(landing_stream(spark, str(landing), early.schema), out, ckpt))
    assert contract_clean.publish_clean(spark, out).count() == 0  # the kept row is invalid
    write_file(late, landing / "b.parquet")
    run_to_end(contract_clean.start(landing_stream(spark, str(landing), early.schema), out, ckpt))
    assert [r.contract_title for r in contract_clean.publish_clean(spark, out).collect()] == ["late"]


def test_contract_clean_job_matches_sql(spark, sf001):
    assert_same_rows(contract_clean.run_stream_contract_clean(spark, sf001), sf001, contract_clean.STREAM_CONTRACT_CLEAN_SQL)


def test_api_ingest_in_parts_equals_batch_ingest(spark, odd, tmp_path):
    pages = spark.read.parquet(f"{odd}/api_pages.parquet")
    out = run_in_parts(spark, pages, "requested_at", tmp_path, api_ingest.start, parts=4)
    streamed = api_ingest.ingested(spark, out)
    batch, _ = api_pages.ingest_api_pages(pages)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_refetch_in_a_later_batch_yields_nothing(spark, tmp_path):
    # made-up page bodies for the test
    body = '[{"contract_no":"1","agreed_amt":"5.00"}]'
    schema = "page_id bigint, requested_at timestamp, request_offset bigint, http_status int, body string"
    first = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 0, 200, body)], schema)
    again = spark.createDataFrame([(2, dt.datetime(2024, 1, 2), 0, 200, body), (3, dt.datetime(2024, 1, 2), 100, 503, "<html/>")], schema)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for name, df in (("a", first), ("b", again)):
        write_file(df, landing / f"{name}.parquet")
        run_to_end(api_ingest.start(landing_stream(spark, str(landing), first.schema), out, ckpt))
    rows = api_ingest.ingested(spark, out).collect()
    assert [(r.page_id, r.record_index, r.agreed_amt) for r in rows] == [(1, 0, "5.00")]
    q = spark.read.parquet(f"{out}/api_page_quarantine.parquet").collect()
    assert [(r.page_id, r.reason) for r in q] == [(3, "http_status")]


def test_a_smaller_page_that_lands_later_takes_over(spark, tmp_path):
    # made-up page bodies for the test
    body = '[{"contract_no":"1"}]'
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for name, page in (("a", 5), ("b", 2), ("c", 7)):
        df = spark.createDataFrame([(page, dt.datetime(2024, 1, 1), 0, 200, body)], "page_id bigint, requested_at timestamp, request_offset bigint, http_status int, body string")
        write_file(df, landing / f"{name}.parquet")
        run_to_end(api_ingest.start(landing_stream(spark, str(landing), df.schema), out, ckpt))
        assert [r.page_id for r in api_ingest.ingested(spark, out).collect()] == [{"a": 5}.get(name, 2)]
