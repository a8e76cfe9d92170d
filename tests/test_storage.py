"""What jobs keep between runs, and tables of several files."""

from pyspark.sql import functions as F

from sluice.plans import etl
from sluice.session import storage_root
from sluice.sources.api_pages import ingest_api_pages
from sluice.sources.tables import describe, publish_version, read_published
from sluice.streaming import prediction_daily
from tabletest import data_dir


def test_storage_root_stays(spark):
    assert storage_root(spark) == storage_root(spark)


def test_landing_twice_skips(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/contract_records.parquet").write.parquet(f"{tmp_path}/contract_records.parquet")
    actions = [etl.run_ingest_if_absent(spark, str(tmp_path)).first()["action"] for _ in range(2)]
    assert actions == ["created", "skipped"]


def test_stream_reads_every_file_and_resumes(spark, tmp_path):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/prediction_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/prediction_log.parquet")
    whole = prediction_daily.run_stream_prediction_daily(spark, data_dir("sf0.001")).select("model_name", "day", "n")
    for _ in range(2):
        parts = prediction_daily.run_stream_prediction_daily(spark, str(tmp_path)).select("model_name", "day", "n")
        assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    assert whole.count() > 0


def test_empty_publish_replaces_the_table(spark, tmp_path):
    rows = spark.range(5)
    publish_version(rows, str(tmp_path), "t")
    assert read_published(spark, str(tmp_path), "t").count() == 5
    rows.write.parquet(f"{tmp_path}/t.parquet/version=99999999-unfinished")
    publish_version(rows.filter("id < 0"), str(tmp_path), "t")
    assert read_published(spark, str(tmp_path), "t").count() == 0


def test_unreadable_pages_are_all_quarantined(spark):
    # Made-up pages: three equal failures, a constant that is no JSON, and a body nested too deeply.
    bodies = [(503, "down")] * 3 + [(200, '[{"agreed_amt": NaN}]'), (200, "[" * 100_000)]
    pages = spark.createDataFrame([(k, 0, status, body) for k, (status, body) in enumerate(bodies)], "page_id long, request_offset long, http_status int, body string")
    records, quarantine = ingest_api_pages(pages)
    assert records.count() == 0
    assert sorted(r["page_id"] for r in quarantine.collect()) == [0, 1, 2, 3, 4]


def test_describe_lists_columns_in_order(spark):
    rows = describe(spark, spark.range(1).withColumn("x", F.lit("a")), "t").orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("t", 1, "id", "bigint"), ("t", 2, "x", "string")]
